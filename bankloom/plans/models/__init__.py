"""Models fitted with Spark on full tables. Every input row gets a result, even with dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 20210401

# One in this many labelled rows is held out for evaluation.
HOLDOUT_MODULUS = 5


def data_split(label_column: str) -> Column:
    """Assign each row to the `train`, `test` or `unlabelled` split."""
    return (
        F.when(F.isnull(label_column), "unlabelled")
        .when(F.col("line_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("data_split")
    )
