"""Helpers for running Python text UDFs on size-limited Arrow batches."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = "2m"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Text takes many times more memory as Python objects or token ids, so Spark's default of 64 MB
    would use most of a gigabyte per worker.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)


def make_batched_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that processes rows in batches."""
    limit_batch_bytes(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return F.arrow_udf(apply, return_type)


def split_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words on ASCII whitespace and punctuation."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
