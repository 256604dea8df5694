"""Boilerplate removal by line template mining, based on the Drain log parser (He et al., 2017).

Lines are routed through a fixed-depth parse tree, first by token count and then by each leading
token. Tokens containing a digit are masked up front. Within a leaf, similar lines form a cluster
whose template has a wildcard wherever they differ, so that

    Posted by Ana in Recipes on 3 May      and      Posted by Bo in Travel on 12 May

both become `Posted by <*> in <*> on <*> May`. Templates that recur across documents are dropped.

Drain compares each line with previously seen clusters, so it depends on input order. Here, each
line and the similar lines in its leaf form a cluster, which is dropped if it spans enough distinct
texts. The result is order-independent and matches an all-pairs comparison, with far fewer pairs
compared. Lines are shuffled only as hashes, and texts at most once. Uses only column expressions.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.rows import (
    pushdown_barrier,
    document_key,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize, self_cleaning

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_EPSILON = 1e-9
# Up to this many candidates per line, direct comparison is cheaper than another pruning step.
_SMALL_CANDIDATE_COUNT = 8
# Leader selection repeats while each round leaves less than this fraction of the candidate pairs.
_PRUNING_RATIO_THRESHOLD = 0.9


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the similarity criteria for lines to share a template.

    Attributes:
        leading_tokens: Number of leading tokens that determine the leaf and must match exactly.
        similarity: Minimum fraction of the remaining tokens (fields) that must match the cluster
            leader, regardless of line length.
        short_tokens, short_characters: A line within both limits is considered short and may recur
            by chance in ordinary prose. The character limit handles scripts written without spaces.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    short_tokens: int = 2
    short_characters: int = 24

    def tokens(self, line: Column) -> Column:
        """Split a line on whitespace, masking each token that contains a digit with a wildcard.

        If every token contains a digit, none is masked, as nothing would be left to identify the line.
        """
        masked = F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
        masked = F.when(line.rlike(_TOKEN_WITHOUT_DIGIT), masked).otherwise(line)
        masked = F.regexp_replace(masked, r"\s", " ")
        # Fast path: most lines need neither replacement, and a single-character split avoids a regex.
        line = F.when(line.rlike(r"[0-9\t-\r]"), masked).otherwise(line)
        return F.array_remove(F.split(line, " "), "")

    def is_short(self, tokens: Column) -> Column:
        """Return whether a line is short enough to recur by chance."""
        char_count = F.length(F.array_join(tokens, " "))
        return (F.size(tokens) <= self.short_tokens) & (
            char_count <= self.short_characters
        )

    def leaf(self, tokens: Column) -> Column:
        """Return the leaf id, a hash of the token count and the leading tokens."""
        return F.xxhash64(F.size(tokens), F.slice(tokens, 1, self.leading_tokens))

    def fields(self, tokens: Column) -> Column:
        """Return a hash of each field after the leading tokens."""
        remaining_tokens = F.slice(tokens, self.leading_tokens + 1, F.size(tokens))
        return F.transform(remaining_tokens, lambda token: F.hash(token))

    def most_differences(self, fields: Column) -> Column:
        """Return the maximum number of fields in which two similar lines may differ."""
        return F.floor(F.size(fields) * (1 - self.similarity) + _EPSILON).cast("int")

    def template(self, line: Column, variable_fields: Column) -> Column:
        """Render a line's template, with wildcards at the zero-based `variable_fields` positions."""

        def mask_token(token: Column, position: Column) -> Column:
            is_variable = F.array_contains(
                variable_fields, position - self.leading_tokens
            )
            return F.when(is_variable, WILDCARD).otherwise(token)

        return F.array_join(F.transform(self.tokens(line), mask_token), " ")


def drop_template_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = 3,
    keep_first: bool = False,
    min_documents_if_short: int = 20,
) -> DataFrame:
    """Remove lines from `text` whose template appears in at least `min_documents` distinct texts.

    Adds `n_lines`, `n_dropped` and `dropped`, which holds the zero-based `line` number, `template`
    and document frequency (`documents`) of each removed line. With `keep_first`, each template is
    retained in the document with the lowest `doc_id` (nulls first, ties broken by text hash), so it
    is never removed from the corpus entirely.

    Short lines such as `Read more` must also appear in `min_documents_if_short` distinct texts.

    Duplicate texts and rows count once and are treated identically. Blank lines and lines without
    letters are never removed, and all retained lines are preserved exactly. Null text stays null.
    Null and empty texts have zero lines, and a text may become empty. Empty input gives empty
    output.
    """
    short_line_threshold = max(min_documents, min_documents_if_short)
    recurs = F.col("documents") >= F.when(
        F.col("is_short"), short_line_threshold
    ).otherwise(min_documents)
    lines_to_drop = _recurring_lines(documents, tree, recurs, keep_first)
    packed = pack_rows(documents, key=document_key())
    joined = skew_splittable_join(packed, lines_to_drop, ["key"], "left").select(
        "row",
        F.split(sanitize_text("row.text"), "\n").alias("lines"),
        F.coalesce("drops", F.array()).alias("drops"),
    )
    text, lines = F.col("row.text"), F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "drops.line"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )

    def describe_dropped_line(entry: Column) -> Column:
        template = tree.template(lines[entry.line], entry.variable_fields).alias(
            "template"
        )
        return F.struct(
            entry.line.alias("line"), template, entry.documents.alias("documents")
        )

    return unpack_rows(
        joined,
        text=F.when(F.size("drops") > 0, cleaned_text).otherwise(text),
        n_lines=F.when(text != "", F.size(lines)).otherwise(0).cast("bigint"),
        n_dropped=F.size("drops").cast("bigint"),
        dropped=F.transform("drops", describe_dropped_line),
    )


@self_cleaning
def _recurring_lines(
    documents: DataFrame, tree: TemplateTree, recurs: Column, keep_first: bool
) -> DataFrame:
    """Return the lines to remove, as `drops`, for each document `key` that has any.

    `recurs` is a predicate on the `_document_frequency_aggs` columns that is true when a group of
    lines appears in enough distinct texts to be dropped.
    """
    lines = _lines_of_busy_leaves(documents, tree, recurs)
    variants = materialize(
        lines.groupBy("variant", "leaf", "fields").agg(*_document_frequency_aggs()),
        "variants",
    )
    occurrences = lines.select("key", "line", "is_short", "variant")
    links = _link_variants_to_leaders(variants, occurrences, tree, recurs)
    memberships = links.select("variant", "leader").distinct()
    memberships = memberships.union(variants.select("variant", "variant"))
    occurrences = materialize(
        skew_splittable_join(occurrences, memberships, ["variant"]), "grouped_lines"
    )
    templates = (
        occurrences.groupBy("leader")
        .agg(*_document_frequency_aggs(), F.min("key").alias("first"))
        .filter(recurs)
    )
    diff_positions = links.select("leader", F.explode("differences").alias("place"))
    variable_fields = diff_positions.groupBy("leader").agg(
        F.collect_set("place").alias("variable_fields")
    )
    templates = skew_splittable_join(
        templates, variable_fields, ["leader"], "left"
    ).withColumn(
        "variable_fields", F.sort_array(F.coalesce("variable_fields", F.array()))
    )

    recurring = skew_splittable_join(occurrences, templates, ["leader"])
    if keep_first:
        recurring = recurring.filter(F.col("key") != F.col("first"))
    most_frequent_template = F.max(F.struct("documents", "variable_fields")).alias(
        "template"
    )
    return (
        recurring.repartition("key")
        .groupBy("key", "line")
        .agg(most_frequent_template)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("line", "template.*"))).alias("drops")
        )
    )


@self_cleaning
def _lines_of_busy_leaves(
    documents: DataFrame, tree: TemplateTree, recurs: Column
) -> DataFrame:
    lines = materialize(_parse_lines(documents, tree), "parsed_lines")
    # A template's document frequency cannot exceed its leaf's, so this prunes most lines of prose.
    frequent_leaves = (
        lines.groupBy("leaf").agg(*_document_frequency_aggs()).filter(recurs)
    )
    lines = skew_splittable_join(
        lines, frequent_leaves.select("leaf"), ["leaf"], "left_semi"
    )
    return lines.withColumn("variant", F.xxhash64("leaf", "fields"))


def _document_frequency_aggs() -> list[Column]:
    """Return aggregates for the number of distinct texts and whether all lines are short."""
    document_frequency = F.count_distinct("key.fingerprint")
    return [
        document_frequency.alias("documents"),
        F.bool_and("is_short").alias("is_short"),
    ]


def _parse_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    keyed = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    lines = keyed.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    tokens = F.col("tokens")
    return (
        lines.filter(F.col("text").rlike(r"\p{L}"))
        .select(
            "key", "line", pushdown_barrier(tree.tokens(F.col("text"))).alias("tokens")
        )
        .filter(F.exists(tokens, lambda token: token != WILDCARD))
        .select(
            "key",
            "line",
            tree.is_short(tokens).alias("is_short"),
            tree.leaf(tokens).alias("leaf"),
            tree.fields(tokens).alias("fields"),
        )
    )


def _link_variants_to_leaders(
    variants: DataFrame, occurrences: DataFrame, tree: TemplateTree, recurs: Column
) -> DataFrame:
    """Link each distinct line (`variant`) to the `leader` of every cluster it belongs to.

    `differences` lists the field positions where the two differ. Links may be duplicated.

    Selecting one leader per bucket resolves a large cluster with one comparison per member. Once
    further rounds stop pruning enough pairs, every variant not yet in a recurring cluster becomes a
    leader, so no match is missed.
    """
    buckets = materialize(_assign_candidate_buckets(variants, tree), "cells")

    def find_matches(leaders: DataFrame) -> DataFrame:
        return materialize(
            _match_to_leaders(leaders, buckets, variants, tree), "followers"
        )

    def filter_unresolved(candidates: DataFrame, links: DataFrame) -> DataFrame:
        members = links.select(
            "leader", F.explode(F.array("variant", "leader")).alias("variant")
        )
        members = members.distinct()
        frequencies = (
            skew_splittable_join(occurrences, members, ["variant"])
            .groupBy("leader")
            .agg(*_document_frequency_aggs())
        )
        resolved = skew_splittable_join(
            members, frequencies.filter(recurs), ["leader"], "left_semi"
        )
        candidates = skew_splittable_join(
            candidates.filter(~recurs), resolved, ["variant"], "left_anti"
        )
        return materialize(candidates, "unsettled")

    links = find_matches(_select_leaders(buckets, F.col("documents")))
    unresolved = filter_unresolved(buckets, links)
    pair_count = math.inf
    pair_budget = _SMALL_CANDIDATE_COUNT * buckets.count()
    for iteration in itertools.count():
        prev_pair_count = pair_count
        pair_count = unresolved.agg(F.sum("sharers")).first()[0] or 0
        if not pair_budget < pair_count < _PRUNING_RATIO_THRESHOLD * prev_pair_count:
            break
        # Select pseudo-randomly, so the leader most likely comes from the bucket's largest cluster.
        links = links.union(
            find_matches(
                _select_leaders(unresolved, F.xxhash64("variant", F.lit(iteration)))
            )
        )
        unresolved = filter_unresolved(unresolved, links)

    if pair_count:
        neighbours = find_matches(unresolved)
        links = links.union(neighbours)
        # A remaining variant may still belong to the cluster of a neighbour that was never a leader.
        remaining = filter_unresolved(unresolved, links).select(
            F.col("variant").alias("leader")
        )
        neighbours = skew_splittable_join(
            neighbours, remaining, ["leader"], "left_semi"
        ).select("variant")
        neighbours = skew_splittable_join(
            neighbours, unresolved, ["variant"], "left_anti"
        )
        links = links.union(
            find_matches(
                skew_splittable_join(buckets, neighbours, ["variant"], "left_semi")
            )
        )
    return links


def _assign_candidate_buckets(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign variants to buckets (`cell`) so that any two similar variants share at least one.

    `sharers` is an upper bound on the bucket size. A small leaf is a single bucket. Larger leaves
    use prefix filtering: buckets are keyed by field position and value, and each variant is indexed
    under its rarest fields, one more than the number of differences allowed. For two similar
    variants, both prefixes include the rarest field they have in common.
    """
    bucket_size = F.count("*").alias("sharers")
    leaves = variants.groupBy("leaf").agg(bucket_size).filter("sharers > 1")
    leaves = materialize(leaves, "shared_leaves")
    is_small = F.col("sharers") <= _SMALL_CANDIDATE_COUNT
    variant_cols = ["variant", "documents", "is_short"]
    leaf_buckets = skew_splittable_join(variants, leaves.filter(is_small), ["leaf"])

    fields = skew_splittable_join(
        variants, leaves.filter(~is_small), ["leaf"], "left_semi"
    ).select(
        *variant_cols,
        "leaf",
        (F.size("fields") - tree.most_differences(F.col("fields"))).alias(
            "least_equal"
        ),
        F.posexplode("fields").alias("place", "field"),
    )
    fields = fields.withColumn("cell", F.xxhash64("leaf", "place", "field"))
    counts = fields.groupBy("cell").agg(bucket_size)
    shared_fields = skew_splittable_join(fields, counts.filter("sharers > 1"), ["cell"])
    by_rarity = F.sort_array(F.collect_list(F.struct("sharers", "cell"))).alias(
        "shared"
    )
    # Fields unique to a variant are the rarest and count towards the prefix, but can never match.
    prefix_length = F.greatest(F.size("shared") - F.col("least_equal") + 1, F.lit(0))
    field_buckets = shared_fields.groupBy(*variant_cols, "least_equal").agg(by_rarity)
    field_buckets = field_buckets.select(
        *variant_cols, F.inline(F.slice("shared", 1, prefix_length))
    )
    return field_buckets.union(leaf_buckets.select(*variant_cols, "sharers", "leaf"))


def _select_leaders(buckets: DataFrame, rank: Column) -> DataFrame:
    top_variant = F.max(F.struct(rank.alias("rank"), "variant"))["variant"]
    return buckets.groupBy("cell").agg(top_variant.alias("variant"))


def _match_to_leaders(
    leaders: DataFrame, buckets: DataFrame, variants: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Compare each leader with the other variants in its bucket and return the similar pairs."""
    pairs = (
        skew_splittable_join(
            buckets, leaders.select("cell", F.col("variant").alias("leader")), ["cell"]
        )
        .filter("variant <> leader")
        .select("variant", "leader")
        .distinct()
    )
    fields = variants.select("variant", "fields")
    pairs = skew_splittable_join(pairs, fields, ["variant"])
    pairs = skew_splittable_join(
        pairs, fields.toDF("leader", "leader_fields"), ["leader"]
    )

    variant_fields = F.col("fields")
    leader_fields = F.col("leader_fields")
    differences = F.filter(
        F.sequence(F.lit(0), F.size(variant_fields) - 1),
        lambda i: variant_fields[i] != leader_fields[i],
    )
    return (
        pairs.select(
            "variant",
            "leader",
            variant_fields,
            pushdown_barrier(differences).alias("differences"),
        )
        .filter(F.size("differences") <= tree.most_differences(variant_fields))
        .drop("fields")
    )
