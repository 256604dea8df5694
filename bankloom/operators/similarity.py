"""Exact similarity joins on normalized names (A-Z and 0-9) that avoid an all-pairs comparison.

Each name's trigrams are sorted by global frequency, rarest first. A match can lack only a few of
them (the name's `slack`), so the first shared trigram is among the first `slack + 1` of both names.
Indexing each name by those trigrams puts every matching pair in at least one common bucket. This is
prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).

Bucket sizes grow linearly with the data and pair counts quadratically. Each task therefore splits
its buckets recursively by the next trigram their names could share (based on Wang et al.,
"Can We Beat the Prefix Filtering?", 2012) and emits only pairs with similar fingerprints. The
shuffle key combines several trigrams only if a typical bucket is too large for one task. Skewed
buckets are salted across tasks. Buckets are never truncated, so no matching pair is dropped.

A name with hundreds of characters contains a large fraction of all trigrams, so even its rarest
ones are shared by chance. Its trigrams are hashed into more groups than a match can differ in, and
it is indexed by whole groups instead (Deng et al., "An Efficient Partition Based Method for Exact
Set Similarity Joins", 2015).
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import trigrams
from bankloom.operators.buckets import (
    ENTRY_COLUMNS,
    FINGERPRINT_COLUMNS,
    MAX_SPLITS,
    PAIR_SCHEMA,
    WIDE_FINGERPRINT_WORDS,
    close_pairs,
)
from bankloom.operators.sets import union_by_name, union_with_source_label
from bankloom.operators.skew import (
    MAX_SHARES,
    SHARES_PER_PARTITION,
    add_salt,
    skew_splittable_join,
)
from bankloom.session import changed_settings
from bankloom.storage.scratch import materialize

# Shuffling one more index entry pays off if it eliminates this many candidate pairs. Tasks prune
# most pairs of short names without generating them, but enumerate every pair of long names.
PAIRS_PER_ENTRY = 20_000
PAIRS_PER_LONG_ENTRY = 40
PAIRS_PER_TASK = 10_000_000
ENTRIES_PER_TASK = 250_000
LETTERS_PER_TASK = 1_000_000
MAX_DEPTH = 5

# Names are banded by log2 of their trigram count. From this band on they count as long, and each
# doubling is split into several bands so that one group count suits all names in a band.
FIRST_LONG_BAND = 7
BANDS_PER_LONG_DOUBLING = 4
# From this band on, names have more trigrams than the fingerprint has bits, so a wider one is used.
FIRST_WIDE_BAND = 11
# Extra groups allow a long name to be indexed by only its largest groups.
GROUPS_PER_DIFFERENCE = 1.3

_EPSILON = 1e-9
_MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"
_GRAM_BIT_EXPR = "shiftleft(1L, hash(gram) & 63)"


class _CandidatePlan(NamedTuple):
    depth: int
    cost: float
    is_crowded: bool
    entries: int = 0
    pairs: float = 0


def jaccard_self_join(names: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct `text` values with trigram Jaccard similarity >= `threshold`.

    Each pair appears once, as `left`, `right` and `similarity`; `left` is the text that sorts first.
    """
    names = _encode_trigrams_by_frequency(names.select("text"), trigrams("text"))
    size = F.col("size")

    def build_side(
        min_overlap_ratio: float, match_size_bounds: list[Column]
    ) -> DataFrame:
        slack = F.floor(size * (1 - min_overlap_ratio) + _EPSILON).cast("int")
        bands = F.sequence(*map(_size_band, match_size_bounds))
        banded_df = names.withColumn("slack", slack).withColumn(
            "band", F.explode(bands)
        )
        return banded_df.withColumn("bucket", F.col("band"))

    # The name with fewer trigrams goes on the right, where a higher overlap ratio is required.
    larger_df = build_side(threshold, [size - F.col("slack"), size])
    smaller_df = build_side(2 * threshold / (1 + threshold), [size, size])
    sides_df = union_with_source_label({"left": larger_df, "right": smaller_df}, "side")
    is_long = F.col("band") >= FIRST_LONG_BAND
    short_df = sides_df.filter(~is_long)
    long_df = sides_df.filter(is_long)
    sides_df = union_by_name(
        [_tokenize_by_trigram(short_df), _tokenize_by_trigram_group(long_df, threshold)]
    )
    intersection_size = F.size(
        F.array_intersect(trigrams("l.text"), trigrams("r.text"))
    )
    return (
        _candidates(names, sides_df, once=True)
        .withColumn("shared", intersection_size)
        .select(
            F.least("l.text", "r.text").alias("left"),
            F.greatest("l.text", "r.text").alias("right"),
            F.expr("shared / (l.size + r.size - shared)").alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Join the distinct `text` values of two tables that are within `max_distance` edits.

    Returns `left`, `right` and `distance`. Left names are replicated once per possible match
    length, so pass the smaller table as `left`.
    """
    sides_df = union_with_source_label(
        {"left": left.select("text"), "right": right.select("text")}, "origin"
    )
    names = _encode_trigrams_by_frequency(
        sides_df, trigrams(F.concat(F.lit("__"), "text", F.lit("__")))
    )

    def build_side(origin: str, max_length_diff: int) -> DataFrame:
        lengths = F.sequence(
            F.length("text") - max_length_diff, F.length("text") + max_length_diff
        )
        return (
            names.filter(F.col("origin") == origin)
            .withColumns({"slack": F.lit(3 * max_distance), "band": F.lit(0)})
            .withColumn("bucket", F.explode(lengths))
        )

    bucketed_df = union_with_source_label(
        {"left": build_side("left", max_distance), "right": build_side("right", 0)},
        "side",
    )
    return (
        _candidates(names, _tokenize_by_trigram(bucketed_df), once=False)
        .select("l.text", "r.text", F.levenshtein("l.text", "r.text", max_distance))
        .toDF("left", "right", "distance")
        .filter(F.col("distance") >= 0)
    )


def _encode_trigrams_by_frequency(names: DataFrame, grams: Column) -> DataFrame:
    """Materialize each distinct name with an `id` and its trigrams as frequency-ordered integers.

    Each trigram flips one bit in `FINGERPRINT_COLUMNS`. The Hamming distance between fingerprints
    is thus a lower bound on the number of differing trigrams, which prunes most pairs cheaply.
    """
    name_struct = F.struct(*names.columns)
    total_chars = names.agg(F.sum(F.length("text"))).first()[0] or 0
    # Attach the name to its first trigram row only; repeating it would take O(n^2) bytes per name.
    occurrences_df = (
        names.withColumn("digest", F.unhex(F.sha2(F.to_json(name_struct), 256)))
        .repartition(
            _get_num_partitions(names, total_chars / LETTERS_PER_TASK), "digest"
        )
        .dropDuplicates(["digest"])
        .select("*", F.posexplode(grams).alias("place", "gram"))
        .select(
            "digest", "gram", F.when(F.col("place") == 0, name_struct).alias("name")
        )
    )
    gram_code = F.conv(F.hex("gram"), 16, 10).cast("bigint")
    # Safe to broadcast: including padding, normalized text has at most 37 ** 3 distinct trigrams.
    ranks_df = F.broadcast(
        occurrences_df.groupBy("gram").agg(
            (F.count("*") * 2**24 + gram_code).alias("rank")
        )
    )
    grouped_by_name = occurrences_df.join(ranks_df, "gram").groupBy("digest")
    fingerprint_words = _fingerprint_aggs(
        F.xxhash64("gram"), F.expr(_GRAM_BIT_EXPR), len(FINGERPRINT_COLUMNS)
    )
    encoded_df = grouped_by_name.agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count("*").alias("size"),
        F.sort_array(F.collect_list("rank")).alias("grams"),
        *[
            word.alias(column)
            for word, column in zip(fingerprint_words, FINGERPRINT_COLUMNS)
        ],
    ).select("name.*", "size", "grams", *FINGERPRINT_COLUMNS)
    return materialize(
        encoded_df.withColumn("id", F.monotonically_increasing_id()), "trigrams"
    )


def _fingerprint_aggs(place: Column, bitmask: Column, words: int) -> list[Column]:
    """Build one aggregate per fingerprint word. Each row XORs `bitmask` into word `place % words`."""
    return [
        F.bit_xor(F.when(F.pmod(place, words) == word_index, bitmask).otherwise(0))
        for word_index in range(words)
    ]


def _empty_numeric_array() -> Column:
    """Return an empty array, which Spark transfers to Python much faster than a null array."""
    return F.array().cast("array<bigint>")


def _get_num_partitions(rows: DataFrame, needed: float) -> int:
    return max(math.ceil(needed), rows.sparkSession.sparkContext.defaultParallelism)


def _size_band(size: Column) -> Column:
    log2_size = F.log2(size) + _EPSILON
    long_band = (
        FIRST_LONG_BAND + (log2_size - FIRST_LONG_BAND) * BANDS_PER_LONG_DOUBLING
    )
    return F.floor(F.greatest(log2_size, long_band))


def _tokenize_by_trigram(names: DataFrame) -> DataFrame:
    """Use trigrams as the index `tokens`; a match can lack at most `skips` of them."""
    tokenized_df = names.withColumns(
        {"tokens": F.col("grams"), "skips": F.col("slack")}
    )
    return tokenized_df.withColumn("wide_fingerprint", _empty_numeric_array())


def _tokenize_by_trigram_group(names: DataFrame, threshold: float) -> DataFrame:
    """Use hashed groups of trigrams as the index `tokens`, largest group first."""
    log2_max_size = (
        FIRST_LONG_BAND
        + (F.col("band") + 1 - FIRST_LONG_BAND) / BANDS_PER_LONG_DOUBLING
    )
    # A matching pair differs in at most this fraction of the smaller name's trigram count.
    max_diff_ratio = (1 - threshold) / threshold
    num_groups = F.ceil(2**log2_max_size * max_diff_ratio * GROUPS_PER_DIFFERENCE) + 1
    max_skips = F.floor(
        F.least(2**log2_max_size, "size") * max_diff_ratio + _EPSILON
    ).cast("int")

    banded_df = names.select(
        "id", "band", "grams", num_groups.alias("groups")
    ).distinct()
    grams_df = banded_df.withColumn("gram", F.explode("grams")).withColumn(
        "gram", F.xxhash64("gram")
    )
    grams_df = grams_df.select(
        "id", "band", "gram", F.pmod("gram", "groups").alias("group")
    )
    grams_df = grams_df.withColumn("bit", F.expr(_GRAM_BIT_EXPR))
    all_groups = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
    token = F.struct(
        -F.count("gram"), F.xxhash64("group", F.bit_xor("gram")).alias("content")
    )
    wide_fingerprint = F.array(
        *_fingerprint_aggs(F.col("group"), F.col("bits"), WIDE_FINGERPRINT_WORDS)
    )
    wide_fingerprint = F.when(
        F.col("band") >= FIRST_WIDE_BAND, wide_fingerprint
    ).otherwise(_empty_numeric_array())
    tokens_df = (
        union_by_name([grams_df, banded_df.select("id", "band", all_groups)])
        .groupBy("id", "band", "group")
        .agg(token.alias("token"), F.coalesce(F.bit_xor("bit"), F.lit(0)).alias("bits"))
        .groupBy("id", "band")
        .agg(
            F.sort_array(F.collect_list("token"))["content"].alias("tokens"),
            wide_fingerprint.alias("wide_fingerprint"),
        )
    )
    tokenized_df = skew_splittable_join(
        names.withColumn("skips", max_skips), tokens_df, ["id", "band"]
    )
    return materialize(tokenized_df, "long_names")


def _candidates(names: DataFrame, both: DataFrame, once: bool) -> DataFrame:
    """Return candidate pairs as structs `l` and `r`: a superset of those within each other's slack.

    `both` holds the rows of `names` for the `left` and `right` `side`, with their `slack`, `tokens`
    and `skips`, an initial `bucket` that matches must share, and one of a few `band`s. Each band is
    indexed at its own depth. With `once`, the right name is the smaller by `size`, then `id`.
    """
    plans = _choose_depths(both)
    bands_by_depth = {1: []}
    for band, plan in plans.items():
        bands_by_depth.setdefault(plan.depth, []).append(band)
    entries = union_by_name(
        _filed(both.filter(F.col("band").isin(bands)), depth)
        for depth, bands in bands_by_depth.items()
    )

    num_partitions = _get_num_partitions(
        names, sum(plan.entries for plan in plans.values()) / ENTRIES_PER_TASK
    )
    if any(plan.is_crowded for plan in plans.values()):
        # The right side is replicated per salt, so the salt count must not grow with the pair count.
        num_shares = (
            SHARES_PER_PARTITION * names.sparkSession.sparkContext.defaultParallelism
        )
        pairs_per_share = sum(plan.pairs for plan in plans.values()) / num_shares
        hot_buckets_df = _find_hot_buckets(
            entries, max(pairs_per_share, PAIRS_PER_TASK)
        )
        left_df, right_df = [
            entries.filter(F.col("side") == side) for side in ("left", "right")
        ]
        entries = union_by_name(
            add_salt(left_df, right_df, ["bucket"], ["id"], hot_buckets_df)
        )
        entries = entries.withColumn("bucket", F.xxhash64("bucket", "_salt"))

    # Long names have too many remaining tokens to include in every index entry.
    remaining_tokens = F.when(F.col("band") < FIRST_LONG_BAND, F.col("rest")).otherwise(
        _empty_numeric_array()
    )
    pairs_df = (
        entries.withColumns(
            {"is_right": F.col("side") == "right", "rest": remaining_tokens}
        )
        .select(*ENTRY_COLUMNS)
        .repartition(num_partitions, "bucket")
        .mapInArrow(partial(close_pairs, once=once), PAIR_SCHEMA)
        .distinct()
    )
    # Indexing explodes each name into about a dozen rows, so a task reading a full split would spill.
    with changed_settings(
        names.sparkSession,
        {
            _MIN_PARTITIONS_CONFIG_KEY: str(
                _get_num_partitions(names, num_partitions / 8)
            )
        },
    ):
        pairs_df = materialize(pairs_df, "candidates")
    for side in ("l", "r"):
        details_df = names.select("id", F.struct("text", "size")).toDF(
            f"{side}_id", side
        )
        pairs_df = skew_splittable_join(pairs_df, details_df, [f"{side}_id"])
    return pairs_df


def _filed(names: DataFrame, depth: int) -> DataFrame:
    """Emit an index entry per sequence of `depth` tokens that could be a name's first shared tokens.

    `rest` keeps enough tokens to split the buckets `MAX_SPLITS` more times.
    """
    max_split_depth = depth + MAX_SPLITS
    # Pad all names with the same sentinel tokens so that even the shortest can be indexed at any depth.
    padded_tokens = F.concat("tokens", F.sequence(F.lit(-1), F.lit(-max_split_depth)))
    skips = F.col("skips")
    entries = names.withColumns(
        {
            "rest": F.slice(padded_tokens, 1, skips + max_split_depth),
            "skips_left": skips,
        }
    )
    prefix_tokens = F.posexplode(F.slice("rest", 1, F.col("skips_left") + 1)).alias(
        "skipped", "gram"
    )
    next_level_columns = {
        "bucket": F.xxhash64("bucket", "gram"),
        "skips_left": F.col("skips_left") - F.col("skipped"),
        "rest": F.slice("rest", F.col("skipped") + 2, F.size("rest")),
    }
    for _ in range(depth):
        entries = (
            entries.select("*", prefix_tokens)
            .withColumns(next_level_columns)
            .drop("skipped", "gram")
        )
    return entries


def _bucket_sizes(entries: DataFrame) -> DataFrame:
    left_count, right_count = [
        F.count_if(F.col("side") == side).cast("double") for side in ("left", "right")
    ]
    return entries.groupBy("band", "bucket").agg(
        (left_count * right_count).alias("pairs"),
        F.count("*").alias("entries"),
        F.sum(F.col("skips_left") + 1).alias("entries_if_deeper"),
    )


def _choose_depths(names: DataFrame) -> dict[int, _CandidatePlan]:
    """Choose each band's index depth, trying greater depths while they could lower the join cost."""
    best_plans: dict[int, _CandidatePlan] = {}
    for depth in range(1, MAX_DEPTH + 1):
        bucket_sizes_df = _bucket_sizes(_filed(names, depth))
        band_stats_df = bucket_sizes_df.groupBy("band").agg(
            F.sum("pairs"),
            F.sum("entries"),
            F.sum("entries_if_deeper"),
            F.max("pairs") > PAIRS_PER_TASK,
        )
        bands_to_deepen = []
        for (
            band,
            num_pairs,
            num_entries,
            next_depth_entries,
            has_hot_bucket,
        ) in band_stats_df.collect():
            entry_cost = (
                PAIRS_PER_ENTRY if band < FIRST_LONG_BAND else PAIRS_PER_LONG_ENTRY
            )
            cost = num_pairs + entry_cost * num_entries
            if band not in best_plans or cost < best_plans[band].cost:
                best_plans[band] = _CandidatePlan(
                    depth, cost, has_hot_bucket, num_entries, num_pairs
                )
                # Evaluating the next depth costs about as much as indexing at it, hence the 2x.
                if 2 * entry_cost * next_depth_entries < cost:
                    bands_to_deepen.append(band)
        if not bands_to_deepen:
            break
        names = names.filter(F.col("band").isin(bands_to_deepen))
    return best_plans


def _find_hot_buckets(entries: DataFrame, pairs_per_salt: float) -> DataFrame:
    """Return the largest buckets as hot keys to salt. Any other bucket is joined in a single task."""
    num_salts = F.least(
        F.ceil(F.col("pairs") / pairs_per_salt), F.lit(MAX_SHARES)
    ).cast("int")
    hot_buckets_df = (
        _bucket_sizes(entries).filter(num_salts > 1).orderBy(F.desc("pairs"), "bucket")
    )
    return hot_buckets_df.limit(MAX_SHARES).select(F.xxhash64("bucket"), num_salts)
