"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that appear in a document. Jaccard similarity
is unsuitable because it approaches zero when a short item is embedded in a long text. Each of the
item's smallest shingle hashes appears in the document with probability equal to the containment,
regardless of document length (Broder, 1997), so these hashes form the item's signature.

As in LSH Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size and each partition
is tuned to its bounds. The upper bound sets the signature length to one more than the number of
shingles allowed to be missing, so a contained item always collides. The lower bound sets the
minimum document length. Each document queries the index with its smallest hashes, up to the maximum
hash in the eligible partitions. Pairs with enough collisions are verified on the actual shingles.

Uses only column expressions. No text is shuffled while the index and candidates can be broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.llm.rows import (
    pushdown_barrier,
    document_key,
    fingerprint,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize, self_cleaning

# Index and candidate rows are under 64 bytes each. Tables above this row limit are shuffled instead.
MAX_BROADCAST_ROWS = 1_000_000
# A shingle in more items than this is treated as a common phrase, e.g. "which of the following is".
COMMON_SHINGLE_ITEM_THRESHOLD = 8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose shingle containment is at least `threshold`.

    Also returns `shared_shingles`, `item_shingles` and their ratio, `containment`. There are no
    false negatives. Words are runs of letters and digits; case and punctuation are ignored.

    Texts are never truncated. A text that is null or has fewer than `shingle_words` words has no
    shingles and never matches. Rows with the same id and text are deduplicated, null ids are
    preserved, and other columns are ignored. The result is empty if either input is empty.
    """
    return _contaminated(documents, items, threshold, shingle_words).select(
        "key.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the other rows unchanged."""
    contaminated_keys = _contaminated(
        documents, items, threshold, shingle_words
    ).select("key")
    packed = pack_rows(documents, key=document_key())
    return unpack_rows(
        skew_splittable_join(
            packed, _broadcast_if_small(contaminated_keys), ["key"], "left_anti"
        )
    )


@self_cleaning
def _contaminated(
    documents: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    documents = documents.select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    items = items.select(
        "item_id", fingerprint().alias("item"), sanitize_text().alias("text")
    )

    sets = (
        _explode_shingles(items.select("item", "text"), width)
        .select("item", "shingle")
        .distinct()
    )
    shingle_count = F.count("*").over(Window.partitionBy("item"))
    min_shared = F.greatest(F.ceil(shingle_count * threshold - _EPSILON), F.lit(1))
    sets = materialize(
        sets.withColumns({"item_shingles": shingle_count, "needed": min_shared}),
        "items",
    )

    index = materialize(_build_signatures(sets, threshold), "item_signatures")
    candidates = materialize(_find_candidate_pairs(documents, index, width), "suspects")
    verified = _verify(documents, candidates, sets, width)
    return skew_splittable_join(
        verified, items.select("item", "item_id").distinct(), ["item"]
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode `text` into one row per `shingle`, keeping duplicates, with the count as `size`."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    ngrams = F.arrays_zip(
        *[F.slice("words", offset + 1, "size") for offset in range(width)]
    )
    exploded = (
        texts.withColumn("words", pushdown_barrier(tokens))
        .withColumn("size", F.greatest(F.size("words") - width + 1, F.lit(0)))
        .withColumn("run", F.explode(ngrams))
    )
    word_cols = [
        F.col("run").getField(name) for name in exploded.schema["run"].dataType.names
    ]
    return exploded.withColumn("shingle", F.concat_ws(" ", *word_cols)).drop(
        "text", "words", "run"
    )


def _build_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Build each item's signature for its partition, which covers sizes up to twice `min_size`.

    Common shingles rank last regardless of hash. Otherwise, every occurrence in a document would
    collide with all items that contain them.
    """
    min_size = F.pow(2, F.floor(F.log2("item_shingles") + _EPSILON))
    signature_length = (
        F.floor((2 * min_size - 1) * (1 - threshold) + _EPSILON).cast("int") + 1
    )
    hashes = sets.withColumn("hash", F.xxhash64("shingle"))
    with_counts = skew_splittable_join(hashes, hashes.groupBy("hash").count(), ["hash"])
    rank_window = Window.partitionBy("item").orderBy(
        F.col("count") > COMMON_SHINGLE_ITEM_THRESHOLD, "hash"
    )
    ranked = with_counts.withColumn("place", F.row_number().over(rank_window))
    max_missing = F.col("item_shingles") - F.col("needed")
    return ranked.filter(F.col("place") <= signature_length).select(
        "item",
        F.ceil(min_size * threshold - _EPSILON).alias("least_document"),
        (F.least(signature_length, "item_shingles") - max_missing).alias(
            "least_collisions"
        ),
        "hash",
    )


def _find_candidate_pairs(
    documents: DataFrame, index: DataFrame, width: int
) -> DataFrame:
    """Return the (document `key`, `item`) pairs with enough signature collisions."""
    # Safe to collect: there is only one size partition per power of two.
    partitions = index.groupBy("least_document").agg(F.max("hash")).collect()
    hash_cutoff = F.lit(None).cast("bigint")
    for min_document_size, max_hash in partitions:
        hash_cutoff = F.greatest(
            hash_cutoff, F.when(F.col("size") >= min_document_size, max_hash)
        )
    hashes = _explode_shingles(documents, width).withColumn(
        "hash", F.xxhash64("shingle")
    )
    sketches = hashes.filter(F.col("hash") <= hash_cutoff)

    is_long_enough = F.col("size") >= F.col("least_document")
    return (
        skew_splittable_join(
            sketches, _broadcast_if_small(index), ["hash"], condition=is_long_enough
        )
        .groupBy("key", "item", "least_collisions")
        .agg(F.count_distinct("hash").alias("collisions"))
        .filter(F.col("collisions") >= F.col("least_collisions"))
        .select("key", "item")
    )


def _verify(
    documents: DataFrame, candidates: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Filter candidates by exact shared shingle count, in time linear in the candidate texts."""
    keys = _broadcast_if_small(candidates.select("key"))
    candidate_docs = materialize(
        skew_splittable_join(documents, keys, ["key"], "left_semi"), "suspect_texts"
    )
    doc_shingles = _explode_shingles(candidate_docs, width).select("key", "shingle")
    item_shingles = skew_splittable_join(candidates, sets, ["item"])
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    matched = skew_splittable_join(
        item_shingles, doc_shingles.hint("merge"), ["key", "shingle"], "left_semi"
    )
    return (
        matched.groupBy("key", "item", "item_shingles", "needed")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(F.col("shared_shingles") >= F.col("needed"))
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
