"""Cluster near-duplicate documents with Order MinHash and banded alignment.

Two texts share an edge if their edit similarity, 1 - word edits / longer text's word count, meets
the threshold. A cluster is a connected component of that graph. Exact duplicates are collapsed into
one *node* up front, and nodes that share a sketch entry fall in the same LSH *bucket*.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Bucket size is not
capped either, so no match within a bucket is lost.

1. Align each node with its bucket's pivot. This resolves two-node buckets and sets of
   near-identical texts of any size.
2. A bucket is unresolved if its non-pivot nodes still span several clusters, as when unrelated
   texts share a passage. Unresolved buckets with the same minimum cluster ID overlap heavily, so
   they are merged into one *comparison group* (the `room` column).
3. Re-bucket the nodes of oversized groups by pairs of their rarest words, using a prefix filter
   that never separates similar texts. Align them with the new pivots, and build comparison groups
   from the buckets that remain unresolved.
4. Split the groups into tiles of bounded size. Each task counts the words its texts share, and
   aligns only pairs from different clusters that have enough overlap.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.llm.order_minhash import OrderMinHash, hash_labelled_kmers, hash_words
from bankloom.llm.rows import (
    document_key,
    fingerprint,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from bankloom.llm.tasks import make_batched_udf
from bankloom.llm.tiles import (
    EDGE_SCHEMA,
    EPSILON,
    contract_links,
    is_similar,
    link_tile,
)
from bankloom.operators.graph import connected_components
from bankloom.operators.skew import salted_join, skew_splittable_join
from bankloom.storage.scratch import materialize, self_cleaning

# Approximate node and word limits per block. A tile consists of one or two blocks.
BLOCK_NODES = 1024
BLOCK_WORDS = 1_000_000
# A node is replicated to one tile per block in its group. Above this limit, re-bucketing is cheaper.
CROWDED_BLOCKS = 16
LINKS_PER_TASK = 1_000_000


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each row's `doc_id`, cluster ID (`class_id`) and cluster row count (`class_size`).

    The cluster ID is the cluster's minimum non-null `doc_id`. Texts of any length are compared in
    full, ignoring case and punctuation. A text with no words is clustered only with its exact
    duplicates, and null is treated as empty. Duplicate rows count as ordinary duplicates and are
    all returned. Other columns are ignored, and empty input produces empty output.
    """
    texts = _classified_texts(documents, threshold, sketcher)
    clusters = texts.groupBy("component").agg(
        F.min("key.doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    text_clusters = skew_splittable_join(
        texts.select("key.fingerprint", "component"), clusters, ["component"]
    )
    fingerprints = materialize(
        documents.select("doc_id", fingerprint().alias("fingerprint")), "copies"
    )
    joined = salted_join(fingerprints, text_clusters, ["fingerprint"], ["doc_id"])
    return joined.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by text hash, and
    arbitrarily among rows that match on both.
    """
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("key")
    canonical_keys = (
        _classified_texts(documents, threshold, sketcher)
        .groupBy("component")
        .agg(min_key)
    )
    canonical_rows = pack_rows(documents, key=document_key()).join(
        canonical_keys, "key", "left_semi"
    )
    return unpack_rows(canonical_rows.dropDuplicates(["key"]))


@self_cleaning
def _classified_texts(
    documents: DataFrame, threshold: float, sketcher: OrderMinHash
) -> DataFrame:
    """Return each distinct text's first document `key`, row count (`copies`) and `component`."""
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    texts = _sketch_distinct_texts(documents, sketcher)
    buckets = _get_shared_buckets(
        texts.select("node", F.explode("sketch").alias("bucket"))
    )
    words = _load_word_hashes(
        documents, _filter_to_bucket_nodes(texts.select("node", "key"), buckets)
    )
    clusters = _find_components(
        words.select("node"), _aligned(_pair_with_pivots(buckets), words, threshold)
    )

    groups = _build_comparison_groups(
        _find_unresolved_buckets(buckets, clusters), "least_class", words
    )
    is_oversized = F.col("blocks") > CROWDED_BLOCKS
    if not groups.filter(is_oversized).isEmpty():
        buckets = _get_shared_buckets(
            _build_prefix_filter_buckets(
                _filter_to_bucket_nodes(words, groups.filter(is_oversized)), threshold
            )
        )
        pairs = _join_pair_details(_pair_with_pivots(buckets), clusters).filter(
            "component <> other_component"
        )
        edges = _aligned(pairs, words, threshold, "component", "other_component")
        clusters = _merge_clusters(clusters, edges)
        rebucketed_groups = _build_comparison_groups(
            _find_unresolved_buckets(buckets, clusters), "bucket", words
        )
        groups = groups.filter(~is_oversized).union(rebucketed_groups)
    clusters = _merge_clusters(clusters, _links_in_rooms(groups, clusters, threshold))

    texts = skew_splittable_join(texts.drop("sketch"), clusters, ["node"], "left")
    return texts.withColumn("component", F.coalesce("component", "node"))


def _sketch_distinct_texts(documents: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    """Sketch texts before the shuffle, deduplicate them, and assign node IDs in fingerprint order."""
    sketch_udf = make_batched_udf(
        documents.sparkSession,
        lambda text: sketcher.sketch(hash_words(text)),
        "array<bigint>",
    )
    texts = (
        documents.select("doc_id", fingerprint(), sketch_udf(sanitize_text()))
        .toDF("doc_id", "fingerprint", "sketch")
        .groupBy("fingerprint")
        .agg(F.min("doc_id"), F.count("*"), F.first("sketch"))
        .toDF("fingerprint", "doc_id", "copies", "sketch")
        .orderBy("fingerprint")
    )
    node_id = F.monotonically_increasing_id()
    key = F.struct("doc_id", "fingerprint")
    nodes = texts.select(node_id.alias("node"), key.alias("key"), "copies", "sketch")
    return materialize(nodes, "sketches")


def _get_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return a row per non-pivot `node` in each multi-node bucket. The `pivot` is its minimum node."""
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    # Spark's size estimate ignores the number of entries per node, which could trigger a broadcast.
    members = skew_splittable_join(
        entries.hint("merge"), pivots.filter("size > 1"), ["bucket"]
    )
    return materialize(members.filter("node <> pivot").drop("size"), "buckets")


def _filter_to_bucket_nodes(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep the rows whose `node` appears in any bucket, either as a member or as the pivot."""
    node_columns = [name for name in ("node", "pivot") if name in buckets.columns]
    nodes = buckets.select(F.explode(F.array(*node_columns)).alias("node")).distinct()
    return rows.join(nodes, "node", "left_semi")


def _load_word_hashes(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up each node's text and materialize its packed word hashes as `words`."""
    hash_udf = make_batched_udf(
        documents.sparkSession, lambda text: hash_words(text).tobytes(), "binary"
    )
    texts = documents.select(document_key().alias("key"), "text").join(nodes, "key")
    words = texts.dropDuplicates(["key"]).select(
        "node", hash_udf(sanitize_text()).alias("words")
    )
    return materialize(words, "words")


def _pair_with_pivots(buckets: DataFrame) -> DataFrame:
    return buckets.select("node", F.col("pivot").alias("other")).distinct()


def _join_pair_details(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a table's single value column on `node`, and again on `other` as `other_<column>`."""
    _, value_col = node_values.columns
    pairs = skew_splittable_join(
        pairs, node_values.toDF("other", f"other_{value_col}"), ["other"]
    )
    return skew_splittable_join(pairs, node_values, ["node"])


def _aligned(
    pairs: DataFrame,
    words: DataFrame,
    threshold: float,
    one: str = "node",
    other: str = "other",
) -> DataFrame:
    """Align each (`node`, `other`) pair, and return two given columns of the matches as edges."""
    is_similar_udf = make_batched_udf(
        pairs.sparkSession, partial(is_similar, threshold=threshold), "boolean"
    )
    alignments = _join_pair_details(pairs, words).select(
        one, other, is_similar_udf("words", "other_words")
    )
    alignments = materialize(
        alignments.toDF("node", "neighbour", "is_link"), "alignments"
    )
    return alignments.filter("is_link").drop("is_link")


def _find_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find connected components of materialized edges. Local contraction avoids most iterations."""
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    return connected_components(
        nodes, edges.repartition(num_partitions).mapInArrow(contract_links, EDGE_SCHEMA)
    )


def _merge_clusters(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters that are connected by edges between their component IDs."""
    merged = _find_components(classes.filter("node = component").select("node"), edges)
    classes = skew_splittable_join(
        classes, merged.toDF("component", "merged"), ["component"]
    )
    return materialize(
        classes.select("node", F.col("merged").alias("component")), "classes"
    )


def _find_unresolved_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `least_class` where non-pivot nodes span multiple clusters."""
    min_component = F.min("component")
    max_component = F.max("component")
    bucket_stats = (
        skew_splittable_join(buckets, classes, ["node"])
        .groupBy("bucket")
        .agg(
            min_component.alias("least_class"),
            (min_component != max_component).alias("is_mixed"),
        )
    )
    return skew_splittable_join(buckets, bucket_stats.filter("is_mixed"), ["bucket"])


def _build_comparison_groups(
    members: DataFrame, group_col: str, words: DataFrame
) -> DataFrame:
    """Materialize the nodes of each group (`room`) with their `words` and its number of `blocks`."""
    group_nodes = words.join(
        members.select(F.col(group_col).alias("room"), "node").distinct(), "node"
    )
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_NODES, F.sum(F.length("words") / 4) / BLOCK_WORDS
    )
    block_counts = group_nodes.groupBy("room").agg(
        F.ceil(blocks_needed).alias("blocks")
    )
    return materialize(
        skew_splittable_join(group_nodes, block_counts, ["room"]), "rooms"
    )


def _links_in_rooms(
    rooms: DataFrame, classes: DataFrame, threshold: float
) -> DataFrame:
    """Split each comparison group into tiles and return the edges found between components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold)

    tiles = (
        skew_splittable_join(rooms, classes, ["node"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "against"), "high": F.greatest("block", "against")}
        )
    )
    # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    num_partitions = int(rooms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.repartition(num_partitions, "room", "low", "high").groupBy(
        "room", "low", "high"
    )
    return materialize(tiles.applyInArrow(find_tile_edges, EDGE_SCHEMA), "links")


def _build_prefix_filter_buckets(words: DataFrame, threshold: float) -> DataFrame:
    """Bucket each node by pairs of its rarest words, so any two similar texts share a `bucket`.

    Sort a text's n words rarest first, labelling repeats by occurrence. A similar text is missing
    at most (1 - threshold) n of them, so the first g + 1 shared words lie in a prefix of length
    (1 - threshold) n + g + 1. When hash-partitioned into g groups, two of them land in the same one
    (Wang et al., "Local Similarity Search for Unstructured Text", 2016). The shorter text's length
    determines g, so each text is indexed under the one or two values that its matches can have.
    """

    def hash_labelled_words(packed: bytes) -> np.ndarray:
        # Append a sentinel word common to all texts, so that even a one-word text yields a pair.
        return np.append(
            hash_labelled_kmers(np.frombuffer(packed, np.uint32), 1).view(np.int64), 0
        )

    def get_num_groups(length: Column) -> Column:
        exponent = F.floor(F.log2(F.greatest(length / 16, F.lit(1))) + EPSILON)
        return F.pow(2, exponent).cast("int")

    label_udf = make_batched_udf(
        words.sparkSession, hash_labelled_words, "array<bigint>"
    )
    occurrences = words.select(
        "node", (F.length("words") / 4).cast("int"), F.explode(label_udf("words"))
    )
    occurrences = materialize(occurrences.toDF("node", "length", "word"), "word_uses")
    with_counts = skew_splittable_join(
        occurrences, occurrences.groupBy("word").count(), ["word"]
    )

    length = F.col("length")
    num_groups = F.col("groups")
    max_missing = F.floor(length * (1 - threshold) + EPSILON)
    group_counts = F.array_distinct(
        F.array(get_num_groups(length), get_num_groups(length - max_missing))
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "word")
    )
    return (
        with_counts.withColumn("place", rarity_rank)
        .withColumn("groups", F.explode(group_counts))
        .filter((F.col("place") <= max_missing + num_groups + 1) & (F.col("count") > 1))
        .groupBy("node", "groups", F.pmod("word", num_groups))
        .agg(F.collect_list("word").alias("rare"))
        .select("node", "groups", "rare", F.explode("rare").alias("first"))
        .select("node", "groups", "first", F.explode("rare").alias("second"))
        .filter("first < second")
        .select("node", F.xxhash64("groups", "first", "second").alias("bucket"))
    )
