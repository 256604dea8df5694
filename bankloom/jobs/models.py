"""Jobs that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from bankloom.jobs.inputs import JobInputs
from bankloom.plans.models.bank_sizes import predict_segments
from bankloom.plans.models.forecast import forecast_latest_quarter
from bankloom.plans.models.index_fit import fit_index_regression
from bankloom.plans.models.match_scores import classify_matches
from bankloom.plans.models.profiles import rating_profiles


def cluster_rating_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 4
) -> DataFrame:
    """Cluster employers into workplace profiles by their seven ratings."""
    return rating_profiles(JobInputs(spark, data_dir)["employers_by_segment"], profiles)


def classify_employer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score employer-bank matches with a model trained on manual reviews, to extend the denylist."""
    inputs = JobInputs(spark, data_dir)
    return classify_matches(inputs["employers_by_segment"], inputs["match_reviews"])


def predict_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bank's size segment from its name and reports, to impute missing segments."""
    inputs = JobInputs(spark, data_dir)
    return predict_segments(inputs["banks"], inputs["complaints"])


def regress_index_on_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each bank's mean complaint index on its seven employer ratings."""
    return fit_index_regression(JobInputs(spark, data_dir).summary())


def forecast_quarter_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each reporter's complaints in the latest quarter from the preceding quarters."""
    return forecast_latest_quarter(JobInputs(spark, data_dir)["complaints"])


JOBS = (
    cluster_rating_profiles,
    classify_employer_matches,
    predict_missing_segment,
    regress_index_on_ratings,
    forecast_quarter_complaints,
)
