"""Test URL classification by rules and learned templates. All sites and reviews are synthetic."""

import pytest

from bankloom.llm import jobs, sql
from bankloom.llm.path_templates import PathTree
from bankloom.llm.urls import classify_urls
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.made_up import create_df

PAGES_SCHEMA = "page_id bigint, url string"
REVIEWS_SCHEMA = "url string, unwanted boolean"
SLUGS = [a + b for a in "ghijk" for b in "lmnopq"]


def get_verdicts_by_url(spark, reviews, urls, rules=None, **tree_options):
    pages_df = create_df(spark, PAGES_SCHEMA, list(enumerate(urls)))
    result_df = classify_urls(
        pages_df,
        rules or {},
        create_df(spark, REVIEWS_SCHEMA, reviews),
        PathTree(**tree_options),
    )
    return {row.url: row for row in result_df.collect()}


def test_templates_generalize_reviews_to_unseen_paths_on_same_host(spark):
    reviews = [(f"http://a.example/tag/{slug}", True) for slug in SLUGS[:8]]
    reviews += [(f"http://a.example/post/{slug}", slug == "gl") for slug in SLUGS[:8]]
    reviews += [("http://a.example/user/1", True)] * 9
    expected = {
        "http://a.example/tag/new": ("/tag/*", "block", 0.85),
        "http://a.example/post/new": ("/post/*", "allow", 0.15),
        "http://a.example/user/2": ("/user/#", "allow", 0.5),
        "http://a.example/user/0a1b2c3d-4e5f": ("/user/#", "allow", 0.5),
        "http://b.example/tag/new": ("/*/*", "allow", 0.25),
    }
    verdicts = get_verdicts_by_url(spark, reviews, expected)
    assert {
        url: (row.template, row.verdict, row.purity) for url, row in verdicts.items()
    } == expected


def test_merges_only_branches_with_similar_label_distributions(spark):
    counts = {
        "ads": (3, 0),
        "promo": (3, 0),
        "win": (3, 0),
        "news": (0, 30),
        "talk": (14, 16),
    }
    reviews = [
        (f"http://a.example/{branch}/{n}", n < num_unwanted)
        for branch, (num_unwanted, num_wanted) in counts.items()
        for n in range(num_unwanted + num_wanted)
    ]
    urls = [
        f"http://a.example/{branch}/{n}"
        for branch in [*counts, "new"]
        for n in (97, 98, 99)
    ]
    actual = {
        (row.template, row.verdict)
        for row in get_verdicts_by_url(spark, reviews, urls).values()
    }
    allowed = {(f"/{branch}/#", "allow") for branch in ("news", "talk", "new")}
    assert actual == allowed | {("/{ads..win}/#", "block")}
    unmerged = get_verdicts_by_url(spark, reviews, urls, min_examples_to_merge=99)
    assert {row.verdict for row in unmerged.values()} == {"allow"}


def test_splits_and_merges_branches_at_any_depth(spark):
    short_prefix = "/a/b/c/d/e/f"
    long_prefix = "/x" * 40
    branches = {f"{short_prefix}/spam": (8, True), f"{short_prefix}/news": (8, False)}
    branches |= {f"{long_prefix}/ads": (3, True), f"{long_prefix}/win": (3, True)}
    reviews = [
        (f"http://a.example{branch}/{slug}", unwanted)
        for branch, (count, unwanted) in branches.items()
        for slug in SLUGS[:count]
    ]
    urls = [f"http://a.example{branch}/new" for branch in branches]
    verdicts = get_verdicts_by_url(spark, reviews, urls)
    expected = [
        (f"{short_prefix}/spam/*", "block"),
        (f"{short_prefix}/news/*", "allow"),
    ]
    expected += [(long_prefix + "/{ads..win}/*", "block")] * 2
    assert [(verdicts[url].template, verdicts[url].verdict) for url in urls] == expected


@pytest.mark.usefixtures("no_broadcast")
def test_rules_take_precedence_and_train_tree_on_high_volume_host(spark):
    rules = {"example/item/1": "block", "a.example/item/15": "allow"}
    verdicts = get_verdicts_by_url(
        spark, [], [f"http://a.example/item/{n}" for n in range(3000)], rules
    )
    selected_rows = [verdicts[f"http://a.example/item/{n}"] for n in (14, 15, 2000)]
    expected = [
        ("example/item/1", "block"),
        ("a.example/item/15", "allow"),
        (None, "block"),
    ]
    assert (
        len(verdicts) == 3000
        and [(row.rule, row.verdict) for row in selected_rows] == expected
    )


def test_handles_edge_case_urls_colliding_columns_and_empty_input(spark):
    expected = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "HTTP://WWW.Éxample.ORG": ("www.Éxample.org", "", None),
        "x://example.org?a=/es/": ("example.org", "", None),
        "://m.EXAMPLE.org/es/a?b#c": ("m.example.org", "/es/a", "example.org/es/"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "x://example.org/ES/\n#y://com/de/": ("example.org", "/ES/\n", "org/"),
        "x://example.com:80/de/": ("example.com:80", "/de/", None),
        "x://com/de" + "/a" * 50_000: ("com", "/de" + "/a" * 50_000, "com/de/"),
    }
    pages_df = create_df(spark, PAGES_SCHEMA, [(None, url) for url in expected] * 2)
    pages_df = made_up.with_colliding_columns(pages_df, "host", "shape")
    reviews_df = create_df(spark, REVIEWS_SCHEMA, [(None, True), ("x://com/", None)])
    result_df = classify_urls(pages_df, jobs.URL_RULES, reviews_df, PathTree(depth=2))
    assert made_up.preserves_colliding_columns(result_df, but=("verdict",))
    expected_rows = [(url, *parts) for url, parts in expected.items()]
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule"), expected_rows * 2
    )
    assert classify_urls(pages_df.limit(0), jobs.URL_RULES).isEmpty()


def test_sample_data_matches_sql(spark, sample_dir):
    result_df = jobs.filter_urls(spark, sample_dir)
    expected = made_up.query_corpus(sql.MATCHING_URL_RULES_SQL, sample_dir)
    assert_rows_equal(result_df.select("page_id", "host", "path", "rule"), expected)
    assert all(
        row.verdict == jobs.URL_RULES[row.rule]
        for row in result_df.collect()
        if row.rule
    )
