"""Read `.warc.zst` archives into a DataFrame. Spark assigns files to tasks, which stream them."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bankloom.llm.rows import pack_rows, unpack_rows
from bankloom.llm.warc.files import locate
from bankloom.llm.warc.frames import Frame, read_frames
from bankloom.llm.warc.records import REVISIT, InvalidRecordError, parse
from bankloom.operators.skew import salted_join

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_BUFFER_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    paths: str | Sequence[str],
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Return one `RECORD_SCHEMA` row per record in the `*.warc.zst` files at the given paths.

    A file's optional dictionary, raw or compressed, is loaded from its leading skippable frame.
    Every other frame must contain exactly one record, whose required fields, length and digests
    are validated. `offset` and `frame_bytes` locate the frame for random access.

    A record that is invalid or exceeds `max_record_bytes` fails the read. With `strict=False` it
    becomes a row with `error` set, and reading continues if the next frame can be located. Empty
    files and directories produce no rows, and records are not deduplicated.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(paths)
    )
    read_partition = partial(_read_files, strict=strict, max_bytes=max_record_bytes)
    return files_df.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with the given columns of the record that each revisit refers to.

    The struct is null for non-revisits and for revisits whose original is not in the input. If
    several records share the referenced id, the smallest struct is used. The input is scanned more
    than once, so materialize it first. Any number of revisits may refer to the same original.
    """
    is_revisit = F.col("record_type") == REVISIT
    originals_df = records_df.where(~is_revisit).groupBy(
        F.col("record_id").alias("wanted")
    )
    originals_df = originals_df.agg(F.min(F.struct(*columns)).alias("original"))
    join_key = F.when(is_revisit, F.col("refers_to_record"))
    packed_df = pack_rows(records_df, wanted=join_key, own="record_id")
    return unpack_rows(
        salted_join(packed_df, originals_df, ["wanted"], ["own"], "left"),
        original="original",
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        filesystem, path = locate(uri)
        with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as file:
            for frame in read_frames(file, max_bytes):
                row = {"file": uri, "offset": frame.offset, "frame_bytes": frame.length}
                row |= _frame_to_row(frame)
                if strict and "error" in row:
                    raise ValueError(f"{uri}, at byte {frame.offset}: {row['error']}")
                rows.append(row)
                buffered_bytes += len(frame.content or frame.error or "") + len(uri)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _frame_to_row(frame: Frame) -> dict:
    if frame.content is None:
        return {"error": frame.error}
    try:
        fields, payload = parse(frame.content)
    except InvalidRecordError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
    }
