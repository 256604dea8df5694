"""Top-N, row numbers and running totals, without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.storage.scratch import materialize

_WINDOW_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame, n: int, order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Return the first `n` rows in the given order, numbered from 1.

    Each task keeps only its local top `n`, which avoids a full sort.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group in the given order, numbered from 1.

    Spark pushes a window group limit of up to 1,000 (by default) below the shuffle, so each task
    emits at most `n` rows per group regardless of group size. For a larger `n`, rows are numbered
    using range partitioning instead.
    """
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONFIG_KEY)):
        numbered_df = running_total(df, F.lit(1), group_by, order_by)
        top_df = numbered_df.filter(F.col("running_total") <= n)
        return top_df.select(
            *df.columns, F.col("running_total").cast("int").alias(row_number_col)
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(F.col(row_number_col) <= n)


def running_total(
    df: DataFrame,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add each group's cumulative sum (`running_total`) and total (`group_total`) of `weight`.

    A plain window would sort each group in one task. Instead, the data is range partitioned, and
    each partition's cumulative sum is offset by the totals of the preceding partitions. `order_by`
    must be unique within a group; it sorts ascending, nulls first.
    """
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    ).withColumn("_slice", F.struct(*group_by, "_range"))

    # This window processes only one row per range partition for each group.
    group_window = Window.partitionBy(*group_by)
    preceding_total = F.sum("_weight").over(group_window.orderBy("_range")) - F.col(
        "_weight"
    )
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            F.struct(*group_by, "_range").alias("_slice"),
            preceding_total.alias("_base"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = Window.partitionBy("_slice").orderBy(*order_by)
    return (
        partitioned_df.join(offsets_df, "_slice")
        .withColumn(
            "running_total", F.col("_base") + F.sum(weight).over(running_window)
        )
        .select(*df.columns, "running_total", "group_total")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Number all rows from 1 in ascending order of `order_by`, which must uniquely identify a row."""
    numbered_df = running_total(df, F.lit(1), [], order_by)
    return numbered_df.drop("group_total").withColumnRenamed(
        "running_total", row_number_col
    )
