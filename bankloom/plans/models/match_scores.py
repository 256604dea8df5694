"""Confidence scores for employer-to-bank matches, learned from manual reviews."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.numbers import BRAZILIAN_COUNT, parse_number
from bankloom.functions.text import normalize_text, trigrams
from bankloom.operators.joins import enrich
from bankloom.plans.models import data_split
from bankloom.plans.trade_names import remove_generic_words
from bankloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# A model that has not converged after this many iterations is still used, with a warning.
MAX_ITERATIONS = 100

# Industries are free text, so they are hashed into this many features.
INDUSTRY_BUCKETS = 64

# Captures the domain label that names a website's owner.
SITE_NAME_PATTERN = r"^(?:\w+://)?(?:www\.)?([^./]*)"


def compute_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and return the majority `verdict` per `line_id`, or null on a tie."""
    vote_margin = F.count_if("is_match") - F.count_if(~F.col("is_match"))
    return (
        reviews.distinct()
        .groupBy("line_id")
        .agg(F.when(vote_margin != 0, vote_margin > 0).alias("verdict"))
    )


def classify_matches(employers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the `probability` that each employer is matched to the correct bank.

    Trains a logistic regression on manual reviews. Features are the trigram overlap of the
    employer's name and website with the bank's name, the feed's match score, and the industry.
    """
    features = {
        "name_cover": _bank_name_trigram_overlap(remove_generic_words("employer_name")),
        "site_cover": _bank_name_trigram_overlap(
            F.regexp_extract("employer_website", SITE_NAME_PATTERN, 1)
        ),
        "feed_score": parse_number("match_percent", BRAZILIAN_COUNT) / 100,
    }
    features_df = materialize(
        enrich(employers, compute_majority_verdicts(reviews), ["line_id"]).select(
            "line_id",
            "verdict",
            data_split("verdict"),
            "employer_industry",
            *[expr.alias(name) for name, expr in features.items()],
        ),
        "match_features",
    )
    # Impute missing or out-of-range features with 0 and add a validity indicator for each.
    validity_checks = [F.col(name).between(0, 1).eqNullSafe(True) for name in features]
    imputed_values = [
        F.when(is_valid, F.col(name)).otherwise(0.0)
        for name, is_valid in zip(features, validity_checks)
    ]
    industry_bucket = F.pmod(F.xxhash64("employer_industry"), F.lit(INDUSTRY_BUCKETS))
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(INDUSTRY_BUCKETS - 1)),
        lambda bucket: (bucket == industry_bucket).cast("double"),
    )
    validity_flags = [is_valid.cast("double") for is_valid in validity_checks]
    features_df = features_df.withColumn(
        "evidence", F.concat(F.array(*imputed_values, *validity_flags), one_hot)
    )
    probability = _fit_logistic_regression(
        features_df.filter(F.col("data_split") == "train")
    )
    return features_df.select(
        "line_id", "verdict", "data_split", probability.alias("probability")
    )


def _bank_name_trigram_overlap(text: Column) -> Column:
    """Return the fraction of the text's trigrams that also occur in the matched bank's name."""
    text_trigrams = trigrams(normalize_text(text))
    shared_trigrams = F.array_intersect(text_trigrams, trigrams(normalize_text("nome")))
    return F.try_divide(F.array_size(shared_trigrams), F.array_size(text_trigrams))


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit `verdict` on the `evidence` feature array and return the model as a column expression."""
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("verdict")
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    label = F.col("verdict").cast("double").alias("label")
    examples = train_df.select(array_to_vector("evidence").alias("features"), label)
    model = LogisticRegression(regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        examples
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("the match scores had not converged after %d steps", MAX_ITERATIONS)
    terms = F.zip_with(
        "evidence", F.lit(model.coefficients.toArray()), lambda x, w: x * w
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-log_odds))
