"""Comparisons across bank segments and employer ratings, based on the summary and fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.numbers import BRAZILIAN_COUNT, PLAIN_DECIMAL, parse_number
from bankloom.model import RATING_COLUMNS
from bankloom.operators.joins import enrich
from bankloom.operators.statistics import exact_median
from bankloom.plans.staging import FACT_KEY, to_fact_key
from bankloom.storage.scratch import materialize


def with_numeric_ratings(df: DataFrame) -> DataFrame:
    """Parse the seven rating columns as numbers; invalid values become null."""
    return df.withColumns(
        {rating: parse_number(rating, PLAIN_DECIMAL) for rating in RATING_COLUMNS}
    )


def build_quarterly_rollup(complaints: DataFrame, details: DataFrame) -> DataFrame:
    """Roll up staged complaints by segment (from `institution_details`), year and quarter.

    `depth` is the number of grouping columns, which distinguishes a subtotal from a null in the
    data. Rows are pre-aggregated per institution and quarter, so only those aggregates are joined
    and expanded to each rollup level.
    """
    dimensions = ["segmento", "ano", "trimestre"]
    per_institution = complaints.groupBy(
        to_fact_key("cnpj_if"), "ano", "trimestre"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("qtd_total").alias("total"),
        F.sum("indice").alias("index_sum"),
        F.count("indice").alias("index_count"),
    )
    metrics = {
        "row_count": F.sum("lines"),
        "institutions": F.count_distinct(FACT_KEY),
        "total_reclamacoes": F.sum("total"),
        "indice_medio": F.try_divide(F.sum("index_sum"), F.sum("index_count")),
    }
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        enrich(per_institution, details, [FACT_KEY])
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"), *[expr.alias(name) for name, expr in metrics.items()]
        )
        .select("depth", *dimensions, *metrics)
    )


def build_segment_scorecard(summary: DataFrame) -> DataFrame:
    """Compare segments by review-weighted rating, share of complaints and median index."""
    rating = parse_number("geral", PLAIN_DECIMAL)
    review_count = F.when(
        rating.isNotNull(), parse_number("reviews_count", BRAZILIAN_COUNT)
    )
    banks = materialize(
        summary.select(
            "segmento",
            "total_reclamacoes",
            "indice_medio",
            rating.alias("rating"),
            review_count.cast("double").alias("reviews"),
        ),
        "scorecard",
    )
    weighted_rating_sum = F.sum(F.col("rating") * F.col("reviews"))
    total_complaints = banks.agg(F.sum("total_reclamacoes")).scalar()
    medians = exact_median(banks, ["segmento"], "indice_medio").toDF(
        "segment", "median_index"
    )
    return (
        banks.groupBy("segmento")
        .agg(
            F.count("*").alias("row_count"),
            F.try_divide(weighted_rating_sum, F.sum("reviews")).alias(
                "weighted_rating"
            ),
            F.sum("total_reclamacoes").alias("total_reclamacoes"),
        )
        .withColumn(
            "complaint_share", F.try_divide("total_reclamacoes", total_complaints)
        )
        .join(medians, F.col("segmento").eqNullSafe(F.col("segment")), "left")
        .drop("segment")
    )


def compute_rating_correlations(summary: DataFrame) -> DataFrame:
    """Return the Pearson correlation and OLS slope of the mean complaint index on each rating."""

    def build_correlation_stats(column: str) -> Column:
        both_not_null = F.isnotnull(column) & F.isnotnull("indice_medio")
        rating = F.when(both_not_null, F.col(column))
        index = F.when(both_not_null, F.col("indice_medio"))
        covariance = F.when(F.min(rating) < F.max(rating), F.covar_pop(rating, index))
        stddev_product = F.when(
            F.min(index) < F.max(index), F.stddev_pop(rating) * F.stddev_pop(index)
        )
        return F.struct(
            F.lit(column).alias("rating"),
            F.count(rating).alias("pairs"),
            F.try_divide(covariance, stddev_product).alias("pearson"),
            F.try_divide(covariance, F.var_pop(rating)).alias("slope"),
        )

    correlations = F.array(*map(build_correlation_stats, RATING_COLUMNS)).alias(
        "relations"
    )
    return with_numeric_ratings(summary).agg(correlations).select(F.inline("relations"))
