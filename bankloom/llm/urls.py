"""Classify URLs using hand-written rules, falling back to learned path templates."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.path_templates import PathTree, learn_templates
from bankloom.llm.rows import pack_rows, sanitize_text, unpack_rows
from bankloom.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased."""
    host = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the URL path, without the query string or fragment."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def find_matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule, or null. Ties go to the rule with the longer host.

    A rule like `example.org/es/` matches that host and its subdomains when the path prefix matches.
    """
    matches = [F.lit(None).cast("string")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.split("/")[0])), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        host_matches = (host == domain) | host.endswith(f".{domain}")
        matches.append(
            F.when(host_matches & path.startswith(slash + path_prefix), rule)
        )
    return F.coalesce(*matches)


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    reviews_df: DataFrame | None = None,
    tree: PathTree = PathTree(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` columns for each `url`.

    `rules` is a small mapping from rule to `allow` or `block`. A matching rule takes precedence.
    Any other URL is blocked if its template's purity, the smoothed fraction of unwanted examples,
    reaches the tree's threshold. Training examples come from `reviews_df` (`url`, `unwanted`) and
    from pages that match a rule. Examples are deduplicated by host and path, so duplicate rows and
    query strings add no weight. Each is labelled by a majority vote of its reviews, falling back to
    its rule's verdict if there are no reviews or the vote is tied.

    A URL that is null or has no `://` gets an empty host and path. There is no URL length limit,
    templates without examples are allowed, and empty input gives empty output. Only native column
    expressions are used.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    host = F.col("host")
    path = F.col("path")
    url = F.col("url")
    rule = find_matching_rule(host, path, rules)
    block_rules = [name for name, verdict in rules.items() if verdict == BLOCK]
    is_blocked_by_rule = F.when(
        F.col("rule").isNotNull(), F.col("rule").isin(block_rules)
    )

    votes_df = pages_df.select(url, F.lit(0).alias("vote"))
    if reviews_df is not None:
        votes_df = votes_df.union(
            reviews_df.select(url, 2 * F.col("unwanted").cast("int") - 1)
        )
    examples_df = (
        votes_df.groupBy(
            extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .agg(F.nullif(F.sum("vote"), F.lit(0)).alias("vote"))
        .withColumn("rule", rule)
        .select(
            host,
            path,
            F.coalesce(F.col("vote") > 0, is_blocked_by_rule).alias("unwanted"),
        )
    )

    packed_df = pack_rows(
        pages_df, url=url, host=extract_host(url), path=extract_path(url)
    )
    packed_df = packed_df.withColumns({"shape": tree.shape(path), "rule": rule})
    joined_df = salted_join(
        packed_df, learn_templates(examples_df, tree), ["host", "shape"], ["url"]
    )
    return unpack_rows(
        joined_df,
        host=host,
        path=path,
        rule="rule",
        verdict=F.when(F.coalesce(is_blocked_by_rule, "is_rejected"), BLOCK).otherwise(
            ALLOW
        ),
        template="template",
        purity="purity",
    )
