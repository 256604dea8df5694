"""Joins that preserve parallelism when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.storage.scratch import materialize

# A salted join divides its input into this many equal shares per shuffle partition. The total is
# capped at MAX_SHARES, which therefore also bounds the number of hot keys.
SHARES_PER_PARTITION = 4
MAX_SHARES = 100_000


def skew_splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join two tables so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated or joined on the same key is not reshuffled, which silently disables skew
    handling. Adding the key's hash to the join keys forces a shuffle on each side, and lets the
    sort compare integers instead of strings with common prefixes. Spark still broadcasts a side
    that it measures to be small.

    `how` is `inner`, `left`, `left_semi` or `left_anti`, and `condition` is an additional join
    predicate. The result has the left columns in order, followed by the right non-key columns.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in on:
        if left_types[key] != right_types[key]:
            # Equal values of different types would hash differently.
            raise TypeError(
                f"cannot join {key}: {left_types[key]} against {right_types[key]}"
            )

    join_keys = [F.col(key) for key in on]
    value_columns = [column for column in right.columns if column not in on]
    right_key_aliases = [f"_right_key_{index}" for index in range(len(on))]
    hashed_right_df = right.select(
        F.xxhash64(*join_keys).alias("_right_hash"),
        *[key.alias(alias) for key, alias in zip(join_keys, right_key_aliases)],
        *value_columns,
    )
    predicates = [F.col("_left_hash") == F.col("_right_hash")]
    predicates += [
        key == F.col(alias) for key, alias in zip(join_keys, right_key_aliases)
    ]
    predicates += [] if condition is None else [condition]
    joined_df = left.withColumn("_left_hash", F.xxhash64(*join_keys)).join(
        hashed_right_df, predicates, how
    )
    return joined_df.drop("_left_hash", "_right_hash", *right_key_aliases)


def hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that hold more than one share of the rows, with the salt count for each.

    Only the key columns are read, and counts are partially aggregated before the shuffle. There
    are always fewer hot keys than shares, and each is represented by its 8-byte hash, so the
    result is safe to broadcast at any scale.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shares = min(num_partitions * SHARES_PER_PARTITION, MAX_SHARES)
    counts_df = rows.groupBy(F.xxhash64(*on).alias("_hot_key")).agg(
        F.count("*").alias("_rows")
    )
    rows_per_share = counts_df.agg(F.sum("_rows") / num_shares).scalar()
    num_salts = F.ceil(F.col("_rows") / rows_per_share).cast("int")
    return counts_df.select("_hot_key", num_salts.alias("_slices")).filter(
        F.col("_slices") > 1
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a large table with hot keys to a lookup table with few rows per key.

    The rows of each hot key, including null, are salted by hashing the `spread_by` columns, which
    should uniquely identify a row. Only the lookup rows of hot keys are replicated, once per salt.
    The salt is deterministic, so a retried task sends every row to the same partition. Salting is
    skipped if `lookup_df` can be broadcast, since no rows are shuffled in that case.

    If given, `like` is used to detect hot keys; it should have a similar key distribution to `rows`
    and be cheaper to read. See `skew_splittable_join` for the other arguments and the result.
    """
    if is_broadcastable(lookup_df):
        return skew_splittable_join(rows, lookup_df, on, how, condition)
    hot_keys_df = hot_keys(rows if like is None else like, on)
    rows, lookup_df = add_salt(rows, lookup_df, on, spread_by, hot_keys_df)
    joined_df = skew_splittable_join(rows, lookup_df, [*on, "_salt"], how, condition)
    return joined_df.drop("_slices", "_salt")


def salted_left_join(
    lookup_df: DataFrame, rows: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Like `salted_join`, but for a left join whose hot keys are on the right side.

    AQE cannot split skewed partitions on the right side of a left join.
    """
    if is_broadcastable(rows):
        return skew_splittable_join(lookup_df, rows, on, "left")
    non_null_df = rows.dropna(subset=list(on)).withColumn("_matched", F.lit(True))
    rows, lookup_df = add_salt(
        non_null_df, lookup_df, on, spread_by, hot_keys(non_null_df, on)
    )
    # A hot key always has matches, so drop the unmatched replicas from salts that received no rows.
    return (
        skew_splittable_join(lookup_df, rows, [*on, "_salt"], "left")
        .filter(F.col("_matched") | F.isnull("_slices"))
        .drop("_slices", "_salt", "_matched")
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def add_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    hot_keys_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign one `_salt` to each row, and replicate each lookup row for every salt of its key.

    `hot_keys_df` has at most `MAX_SHARES` rows, each with a key's `xxhash64` and its salt count. It
    is materialized eagerly, once, so that both sides are salted with the same hot keys.
    """
    hot_keys_df = F.broadcast(
        materialize(hot_keys_df.toDF("_hot_key", "_slices").repartition(1), "hot_keys")
    )
    is_hot_key = F.xxhash64(*on) == F.col("_hot_key")
    num_salts = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.join(hot_keys_df, is_hot_key, "left")
        .withColumn("_salt", row_salt)
        .drop("_hot_key", "_slices"),
        lookup_df.join(hot_keys_df, is_hot_key, "left")
        .withColumn("_salt", all_salts)
        .drop("_hot_key"),
    )
