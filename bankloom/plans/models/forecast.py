"""One-quarter-ahead complaint forecasts based on each reporter's history."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators.regression import fit_least_squares
from bankloom.operators.sets import union_by_name
from bankloom.plans.trends import REPORTER_COLUMNS, compute_quarterly_totals
from bankloom.storage.scratch import materialize

# Regularization strength: the number of training examples needed to outweigh the prior that a
# reporter stays at its historical mean.
SHRINKAGE = 20.0

# Natural log of the largest total that can be stored.
MAX_LOG_LEVEL = math.log(2**63)


def forecast_latest_quarter(complaints: DataFrame) -> DataFrame:
    """Forecast each reporter's complaints in the latest quarter using only earlier quarters.

    A single log-scale linear model, pooled across reporters, predicts the deviation from a
    reporter's historical mean using lag, rolling-mean and seasonal features. It is trained on the
    earlier quarters, each predicted from the preceding ones. With fewer training examples, the fit
    is shrunk more strongly towards zero deviation. The actual total is returned for comparison.
    """
    totals = materialize(
        compute_quarterly_totals(complaints).filter(F.col("total") >= 0), "totals"
    )
    target_period = F.lit(totals.agg(F.max("period")).first()[0]).cast("int")
    history = totals.filter(F.col("period") < target_period)
    forecast_rows = (
        history.select(*REPORTER_COLUMNS).distinct().withColumn("period", target_period)
    )

    window = Window.partitionBy(*REPORTER_COLUMNS).orderBy("period")
    historical_mean = F.avg("level").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        "last_move": F.lag("level").over(window) - historical_mean,
        "recent_move": F.avg("level").over(window.rowsBetween(-4, -1))
        - historical_mean,
        "usual_level": historical_mean,
        **{f"season_{n}": (F.col("period") % 4 == n).cast("double") for n in (1, 2, 3)},
    }
    features_df = (
        union_by_name([history, forecast_rows])
        .withColumn("level", F.log1p("total"))
        .withColumns({**features, "last_total": F.lag("total").over(window)})
        .withColumn("move", F.col("level") - F.col("usual_level"))
    )
    model = fit_least_squares(features_df, list(features), "move", SHRINKAGE)
    log_forecast = F.col("usual_level") + (model.predict() if model else 0.0)

    actuals = totals.filter(F.col("period") == target_period).select(
        *REPORTER_COLUMNS, F.col("total").alias("actual_total")
    )
    forecast = F.expm1(
        F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(MAX_LOG_LEVEL))
    ).alias("forecast")
    return (
        features_df.filter(F.col("period") == target_period)
        .join(actuals, list(REPORTER_COLUMNS), "left")
        .select(*REPORTER_COLUMNS, "last_total", "actual_total", forecast)
    )
