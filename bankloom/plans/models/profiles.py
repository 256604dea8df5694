"""Workplace profiles: clusters of employers with similar ratings."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.model import RATING_COLUMNS
from bankloom.plans.models import SEED
from bankloom.plans.segments import with_numeric_ratings
from bankloom.storage.scratch import materialize

log = logging.getLogger(__name__)


def rating_profiles(
    employers: DataFrame, profiles: int, max_passes: int = 100
) -> DataFrame:
    """Run k-means on the unscaled ratings of employers that have all seven ratings.

    Returns each employer's cluster (`profile`) and its `distance` from the cluster centroid. Logs
    a warning if k-means has not converged after `max_passes` iterations.
    """
    ratings = materialize(
        with_numeric_ratings(employers).select("line_id", *RATING_COLUMNS).dropna(),
        "rating_points",
    )
    if ratings.select(*RATING_COLUMNS).distinct().limit(2).count() < 2:
        return ratings.select(
            "line_id", F.lit(0).alias("profile"), F.lit(0.0).alias("distance")
        )

    features_df = ratings.withColumn(
        "features", array_to_vector(F.array(*RATING_COLUMNS))
    )
    kmeans = KMeans(
        k=profiles, maxIter=max_passes, tol=1e-3, seed=SEED, predictionCol="profile"
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_passes:
        log.warning("the profiles had not settled after %d passes", max_passes)
    assignments = model.transform(features_df)
    # One row per profile, so small enough to broadcast.
    centroids = assignments.groupBy("profile").agg(
        F.struct(*[F.avg(rating).alias(rating) for rating in RATING_COLUMNS]).alias(
            "centre"
        )
    )
    distance = F.sqrt(
        sum((F.col(rating) - F.col("centre")[rating]) ** 2 for rating in RATING_COLUMNS)
    )
    with_centroids = assignments.join(F.broadcast(centroids), "profile")
    return with_centroids.select("line_id", "profile", distance.alias("distance"))
