"""Linear regression of a bank's complaint index on its employee ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.model import RATING_COLUMNS
from bankloom.operators.regression import fit_least_squares
from bankloom.plans.segments import with_numeric_ratings


def fit_index_regression(summary: DataFrame) -> DataFrame:
    """Regress log(1 + mean complaint index) on all seven ratings and return one row per `term`."""
    train_df = with_numeric_ratings(summary.filter(F.col("indice_medio") >= 0))
    model = fit_least_squares(
        train_df.withColumn("target", F.log1p("indice_medio")), RATING_COLUMNS, "target"
    )
    coefficients = {"intercept": model.intercept, **model.coefficients} if model else {}
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficients.get(term)).cast("double").alias("coefficient"),
            F.lit(model.rows_used if model else 0).cast("bigint").alias("rows_used"),
            F.lit(model.r_squared if model else None).cast("double").alias("r_squared"),
        )
        for term in ("intercept", *RATING_COLUMNS)
    ]
    return summary.sparkSession.tvf.inline(F.array(*term_structs))
