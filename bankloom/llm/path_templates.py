"""Learn a tree of path templates per host from observed paths and a few labelled examples.

1. Top-down, replace segments with wildcards: numbers and IDs by pattern, and any segment with too
   little support under its parent, such as article titles.
2. Bottom-up, merge sibling branches with the same suffix if their rates of unwanted examples are
   statistically indistinguishable, so that their examples are pooled.
3. Compute each template's purity: its rate of unwanted examples, smoothed towards a prior.

The tree is a DataFrame with one row per path shape, and each level is processed with an aggregation
and a join. A host's paths are never collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize, self_cleaning

ANY_SEGMENT, ANY_NUMBER = "*", "#"

# Matches a hexadecimal ID or UUID, or else any sequence of digits.
_NUMERIC_TOKEN_PATTERN = (
    r"\b(?=[a-fA-F-]{0,35}[0-9])[0-9a-fA-F][0-9a-fA-F-]{7,}+\b|[0-9]+"
)
_EPSILON = 1e-9


@dataclass(frozen=True)
class PathTree:
    """Parameters for generalising paths and scoring templates.

    Attributes:
        depth: Number of levels processed one by one. Deeper levels are processed only where paths
            diverge. This affects the number of passes, never the result.
        min_paths: Minimum support for a segment under its parent. Rarer segments become `*`.
        min_examples_to_merge: Minimum labelled examples for a branch to be considered for merging.
        max_deviations: Branches merge if within this many standard errors of their pooled rate.
        prior_purity, prior_examples: Unwanted rate and pseudo-count of the smoothing prior.
        reject_purity: Templates with at least this purity are rejected.
    """

    depth: int = 6
    min_paths: int = 3
    min_examples_to_merge: int = 3
    max_deviations: float = 2.0
    prior_purity: float = 0.25
    prior_examples: float = 2.0
    reject_purity: float = 0.75

    def shape(self, path: Column) -> Column:
        """Split a path into segments, replacing each number or ID with `#`."""
        return F.array_remove(
            F.split(F.regexp_replace(path, _NUMERIC_TOKEN_PATTERN, ANY_NUMBER), "/"), ""
        )


@self_cleaning
def learn_templates(paths: DataFrame, tree: PathTree = PathTree()) -> DataFrame:
    """Return the `template`, `purity` and `is_rejected` of each `host` and path `shape`.

    `paths` has one row per `host` and `path`, with `unwanted` true, false or null if unlabelled.
    Merged branches are formatted as a range of segment names, such as `{de..fr}`.
    """
    shapes = paths.groupBy("host", tree.shape(F.col("path")).alias("shape")).agg(
        F.count("*").alias("paths"),
        F.count("unwanted").alias("examples"),
        F.count_if("unwanted").alias("unwanted"),
    )
    shapes = materialize(shapes.withColumn("segments", F.col("shape")), "path_shapes")
    max_depth = shapes.agg(F.max(F.size("shape"))).first()[0] or 0
    levels = list(range(1, min(tree.depth, max_depth) + 1))
    for level in levels:
        shapes = materialize(_generalise_level(shapes, level, tree), "path_shapes")
    if max_depth > tree.depth:
        is_deep = F.size("shape") > tree.depth
        deep_shapes = _generalise_deep_levels(shapes.filter(is_deep), tree)
        levels += _find_deep_levels_to_merge(deep_shapes, tree)
        shapes = shapes.filter(~is_deep).union(deep_shapes)
    for level in reversed(levels):
        shapes = materialize(_merge_branches(shapes, level, tree), "path_shapes")

    smoothed_unwanted = F.sum("unwanted") + tree.prior_purity * tree.prior_examples
    purity = F.try_divide(smoothed_unwanted, F.sum("examples") + tree.prior_examples)
    templates = shapes.groupBy("host", "segments").agg(
        purity.alias("purity"),
        ((F.sum("examples") > 0) & (purity >= tree.reject_purity - _EPSILON)).alias(
            "is_rejected"
        ),
    )
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    scored_shapes = skew_splittable_join(shapes, templates, ["host", "segments"])
    return scored_shapes.select("host", "shape", template, "purity", "is_rejected")


def _generalise_level(shapes: DataFrame, level: int, tree: PathTree) -> DataFrame:
    nodes = shapes.withColumn("node", F.slice("segments", 1, level))
    support = nodes.groupBy("host", "node").agg(F.sum("paths").alias("support"))
    is_variable = (F.size("segments") >= level) & (F.col("support") < tree.min_paths)
    wildcard_segments = F.when(is_variable, _replaced(level, F.lit(ANY_SEGMENT)))
    return (
        skew_splittable_join(nodes, support, ["host", "node"])
        .withColumn("segments", F.coalesce(wildcard_segments, "segments"))
        .select(shapes.columns)
    )


def _generalise_deep_levels(shapes: DataFrame, tree: PathTree) -> DataFrame:
    """Generalise levels beyond `depth`, visiting only branch points, where support can change."""
    level = tree.depth
    while True:
        nodes = shapes.withColumn("node", F.slice("segments", 1, level))
        # The common prefix of a node's min and max paths is shared by all paths under that node.
        segment_matches = F.zip_with(
            F.min("segments"), F.max("segments"), lambda a, b: a.eqNullSafe(b)
        )
        branch_level = F.array_position(segment_matches, False).alias("fork")
        subtrees = nodes.filter(F.size("segments") > level).groupBy("host", "node")
        subtrees = materialize(
            subtrees.agg(F.sum("paths").alias("support"), branch_level), "path_tails"
        )

        is_rare = F.col("support") < tree.min_paths
        wildcard_segments = F.concat(
            "node", F.array_repeat(F.lit(ANY_SEGMENT), F.size("segments") - level)
        )
        nodes = skew_splittable_join(nodes, subtrees, ["host", "node"], "left")
        nodes = nodes.withColumn(
            "segments", F.when(is_rare, wildcard_segments).otherwise(F.col("segments"))
        )
        shapes = materialize(nodes.select(shapes.columns), "path_shapes")

        level = (
            subtrees.filter(~is_rare & (F.col("fork") > 0))
            .agg(F.min("fork"))
            .first()[0]
        )
        if level is None:
            return shapes
        shapes = materialize(_generalise_level(shapes, level, tree), "path_shapes")


def _find_deep_levels_to_merge(shapes: DataFrame, tree: PathTree) -> list[int]:
    """Return the levels beyond `depth` at which a host's equal-length branches differ."""
    positions = (
        _aggregate_branches(shapes, tree)
        .select("host", F.size("segments").alias("length"), F.posexplode("segments"))
        .filter(F.col("pos") >= tree.depth)
        .groupBy("host", "length", "pos")
        .agg((F.min("col") != F.max("col")).alias("differs"))
    )
    return sorted(
        row.pos + 1
        for row in positions.filter("differs").select("pos").distinct().collect()
    )


def _aggregate_branches(shapes: DataFrame, tree: PathTree) -> DataFrame:
    return (
        shapes.groupBy("host", "segments")
        .agg(F.sum("examples").alias("examples"), F.sum("unwanted").alias("unwanted"))
        .filter(F.col("examples") >= max(1, tree.min_examples_to_merge))
    )


def _merge_branches(shapes: DataFrame, level: int, tree: PathTree) -> DataFrame:
    """Merge templates that differ only at this level, share a majority label and pass a z-test."""
    unwanted_rate = F.col("unwanted") / F.col("examples")
    pooled_rate = F.col("common_share")
    branches = _aggregate_branches(
        shapes.filter(F.size("segments") >= level), tree
    ).withColumn(
        "siblings", F.struct("host", _replaced(level, F.lit("")), unwanted_rate > 0.5)
    )
    sibling_rates = branches.groupBy("siblings").agg(
        (F.sum("unwanted") / F.sum("examples")).alias("common_share")
    )
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) / F.col("examples"))
    passes_z_test = (
        F.abs(unwanted_rate - pooled_rate)
        <= tree.max_deviations * standard_error + _EPSILON
    )
    mergeable = skew_splittable_join(
        branches, sibling_rates, ["siblings"], condition=passes_z_test
    )
    mergeable = materialize(
        mergeable.select("host", "segments", "siblings"), "alike_branches"
    )

    segment = F.get("segments", level - 1)
    merged_names = mergeable.groupBy("siblings").agg(
        F.format_string("{%s..%s}", F.min(segment), F.max(segment)).alias("name"),
        F.count("*").alias("branches"),
    )
    renamed = skew_splittable_join(
        mergeable, merged_names.filter("branches > 1"), ["siblings"]
    ).select("host", "segments", _replaced(level, F.col("name")).alias("merged"))
    return (
        skew_splittable_join(shapes, renamed, ["host", "segments"], "left")
        .withColumn("segments", F.coalesce("merged", "segments"))
        .select(shapes.columns)
    )


def _replaced(level: int, replacement: Column) -> Column:
    return F.transform(
        "segments",
        lambda segment, i: F.when(i == level - 1, replacement).otherwise(segment),
    )
