"""Exact robust statistics per group, whatever the size of a group. Null is a group too.

The table is read once, into a stored count of each distinct value. These counts stay spread over
the cluster, so every group takes the same path at every size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.operators.ordering import running_total
from bankloom.operators.sets import union_by_name
from bankloom.operators.skew import skew_splittable_join
from bankloom.operators.tally import Tally
from bankloom.storage.scratch import materialize, self_cleaning

# A value at exactly the limit stays. These shares, of the limit and of the mean, absorb the errors
# that floating-point sums and the values' own rounding would otherwise decide such a tie by.
_LIMIT_TOLERANCE = 1e-10
_MEAN_TOLERANCE = 4e-15


def exact_median(rows: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Return the `median` of each group with values; of an even count, the middle two's mean."""
    return _median_from_histogram(_build_histogram(rows, groups, column)).select(
        "peers.*", "median"
    )


@self_cleaning
def median_and_deviation(
    rows: DataFrame, groups: Sequence[str], column: str
) -> DataFrame:
    """Return each group's exact `median`, and as `deviation` the median distance from it."""
    histogram = _build_histogram(rows, groups, column)
    medians = materialize(_median_from_histogram(histogram), "medians")
    distances = (
        skew_splittable_join(histogram, medians, ["peers"])
        .groupBy(
            F.col("peers").withField("median", F.col("median")).alias("peers"),
            F.abs(F.col("value") - F.col("median")).alias("value"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return _median_from_histogram(distances).select(
        "peers.*", F.col("median").alias("deviation")
    )


@self_cleaning
def sigma_clip(
    rows: DataFrame, groups: Sequence[str], column: str, sigmas: float
) -> DataFrame:
    """Remove values over `sigmas` standard deviations from their group's mean until none is left.

    Returns for each group how many `passes` removed something, `rows_kept`, `rows_removed`, and
    the `mean` and population `stddev` of the kept values. What a group keeps is always an interval,
    so the state from pass to pass is one row per group.
    """
    if sigmas <= 1:
        raise ValueError(
            "sigmas must exceed 1, or a pass could remove all values of a group"
        )
    histogram = _build_histogram(rows, groups, column)
    start = {"low": -math.inf, "high": math.inf, "passes": 0, "settled": False}
    state = _median_from_histogram(histogram).withColumns(
        {name: F.lit(value) for name, value in start.items()}
    )
    state = materialize(state, "clipping")
    while True:
        advanced = _sigma_clip_step(histogram, state.filter(~F.col("settled")), sigmas)
        tally = Tally(
            union_by_name([advanced, state.filter("settled")]),
            open=F.count_if(~F.col("settled")),
        )
        state = materialize(tally.rows, "clipping")
        if not tally["open"]:
            removed = (F.col("rows") - F.col("rows_kept")).alias("rows_removed")
            return state.select(
                "peers.*", "passes", "rows_kept", removed, "mean", "stddev"
            )


def _build_histogram(rows: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Store how often (`weight`) each non-null `value` occurs in each group (`peers`)."""
    counts = (
        rows.groupBy(*groups, F.col(column).alias("value"))
        .agg(F.count(column).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    return materialize(
        counts.select(F.struct(*groups).alias("peers"), "value", "weight"), "counts"
    )


def _median_from_histogram(histogram: DataFrame) -> DataFrame:
    """Return each group's number of `rows`, and the mean of the values that touch its middle."""
    ranked = running_total(histogram, F.col("weight"), ["peers"], ["value"])
    through = F.col("running_total")
    total = F.col("group_total")
    middle = ranked.filter(
        ((through - F.col("weight")) * 2 <= total) & (total <= through * 2)
    )
    return middle.groupBy("peers").agg(
        F.avg("value").alias("median"), F.max(total).alias("rows")
    )


def _sigma_clip_step(
    histogram: DataFrame, state: DataFrame, sigmas: float
) -> DataFrame:
    """Measure the values inside each group's interval, then narrow it."""
    # Moments are taken about the group's median, which keeps their difference accurate.
    offset = F.col("value") - F.col("median")
    shift = _weighted_mean(offset)
    variance = F.greatest(_weighted_mean(offset * offset) - shift * shift, F.lit(0.0))
    is_constant = F.min("value") == F.max("value")
    measured = (
        skew_splittable_join(histogram, state, ["peers"])
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy("peers", "rows", "median", "passes")
        .agg(
            F.sum("weight").alias("rows_kept"),
            F.when(is_constant, F.min("value"))
            .otherwise(F.col("median") + shift)
            .alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("stddev"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    reach = (
        sigmas * F.col("stddev") * (1 + _LIMIT_TOLERANCE)
        + F.abs("mean") * _MEAN_TOLERANCE
    )
    floor = F.col("mean") - reach
    ceiling = F.col("mean") + reach
    removes = ~F.isnan(reach) & ((F.col("low") < floor) | (F.col("high") > ceiling))
    return measured.withColumns(
        {
            "low": F.greatest("low", floor),
            "high": F.least("high", ceiling),
            "passes": F.col("passes") + removes.cast("int"),
            "settled": ~removes,
        }
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")
