"""Unit tests for filters, lookups, merges and set operations on small DataFrames."""

from pyspark.sql import functions as F

from bankloom.functions.numbers import BRAZILIAN_INTEGER
from bankloom.operators import (
    aggregates,
    fields,
    filters,
    headers,
    joins,
    merging,
    ordering,
    sets,
)
from tests.comparing import assert_rows_equal
from tests.made_up import create_df


def test_drops_unnamed_columns_and_repairs_header_dashes(spark):
    names = ["a.b", "_c1", "c \x96 d", "Unnamed: 3", "_cx"]
    df = spark.range(1).select(*[F.lit(1).alias(name) for name in names])
    assert headers.repair_headers(headers.drop_unnamed_columns(df)).columns == [
        "a.b",
        "c - d",
        "_cx",
    ]


def test_denylist_matches_exactly_and_keeps_nulls(spark):
    df = create_df(spark, "name string", [("x",), ("X",), ("x ",), (None,)])
    denylist_df = create_df(spark, "name string", [("x",), ("x",), (None,)])
    for denylist in (["x"], denylist_df):
        assert_rows_equal(
            filters.exclude_values(df, "name", denylist), [("X",), ("x ",), (None,)]
        )
    assert filters.exclude_values(df, "name", []).count() == 4


def test_case_insensitive_search_handles_accented_letters(spark):
    df = create_df(
        spark, "name string", [("DE CÂMBIO",), ("câmbios",), ("CAMBIO",), (None,)]
    )
    assert_rows_equal(filters.search(df, "name", "câmbio"), [("câmbios",)])
    assert_rows_equal(
        filters.search(df, "name", "câmbio", True), [("câmbios",), ("DE CÂMBIO",)]
    )


def test_null_and_empty_filters(spark):
    df = create_df(
        spark, "a string, b string", [("x", " "), ("x", ""), ("x", None), (None, "y")]
    )
    assert_rows_equal(filters.where_nonempty(df, ["a", "b"]), [("x", " ")])
    assert_rows_equal(filters.where_present(df, ["a"], absent=["b"]), [("x", None)])


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, "n int, key string, value string", [(1, "k", "x"), (2, "k", None), (3,)]
    )
    latest_df = aggregates.last_per_key(df, ["key"], ["n"], count_as="rows")
    assert_rows_equal(latest_df, [(2, "k", None, 2), (3, None, None, 1)])
    assert_rows_equal(
        aggregates.first_per_key(df, ["key"], ["n"]), [(1, "k", "x"), (3, None, None)]
    )


def test_union_aligns_columns_by_name(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2), (1, 2)])
    second_df = create_df(spark, "b int, a int, c int", [(4, 3, 5)])
    union_df = sets.union_with_source_label({1: first_df, 2: second_df}, "rank")
    assert union_df.columns == ["rank", "a", "b", "c"]
    assert_rows_equal(union_df, [(1, 1, 2, None), (1, 1, 2, None), (2, 3, 4, 5)])


def test_key_set_operations_ignore_nulls_and_duplicates(spark):
    left_df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right_df = create_df(spark, "key int", [(2,), (3,), (4,), (None,)])
    assert_rows_equal(sets.intersect_keys(left_df, right_df, "key"), [(2,)])
    assert_rows_equal(sets.subtract_keys(left_df, right_df, "key"), [(1,)])
    assert_rows_equal(sets.count_keys(left_df, right_df, "key"), [(2, 3, 1)])


def test_enrich_fans_out_on_duplicate_keys_and_never_matches_null(spark):
    df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    details_df = create_df(spark, "key string, n int", [("a", 1), ("a", 2), (None, 3)])
    enriched_df = joins.enrich(df, details_df, ["key"])
    assert_rows_equal(enriched_df, [("a", 1), ("a", 2), ("b", None), (None, None)])
    assert_rows_equal(joins.find_unmatched(df, details_df, ["key"]), [("b",), (None,)])


def test_lookup_preserves_row_count_and_defaults_only_unmatched_rows(spark):
    df = create_df(
        spark, "id int, key string", [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    )
    dimension_df = create_df(
        spark,
        "key string, n int, value string",
        [
            ("a", 1, "old"),
            ("a", 2, "new"),
            ("b", 1, "old"),
            ("b", 2, None),
            (None, 1, "null"),
        ],
    )
    result_df = joins.lookup(
        df, dimension_df, ["key"], ["id"], order_by=["n"], defaults={"value": "?"}
    )
    assert_rows_equal(
        result_df, [(1, "a", "new"), (2, "b", None), (3, "c", "?"), (4, None, "?")]
    )


def test_as_of_lookup_ignores_future_records(spark):
    df = create_df(
        spark, "key string, day int", [("a", day) for day in (9, 10, 19, 20, 99)]
    )
    history_df = create_df(
        spark, "key string, since int", [("a", 10), ("a", 20), ("b", 0)]
    )
    result_df = joins.lookup_as_of(
        df, history_df, ["key"], ["day"], at="day", since="since"
    )
    assert_rows_equal(
        result_df.drop("key"), [(9, None), (10, 10), (19, 10), (20, 20), (99, 20)]
    )


def test_repairs_only_invalid_values_with_a_mapping(spark):
    df = create_df(
        spark, "key int, name string", [(1, "bad"), (2, "bad"), (3, "good"), (4, "bad")]
    )
    mapping_df = create_df(
        spark, "id int, official string", [(1, "fixed"), (3, "other"), (4, None)]
    )
    repaired_df = joins.repair_from_lookup(
        df, mapping_df, "key", "name", F.col("name") == "bad"
    )
    assert_rows_equal(repaired_df, [(1, "fixed"), (2, "bad"), (3, "good"), (4, "bad")])


def test_each_metric_falls_back_independently(spark):
    df = create_df(spark, "id int, name string", [(1, "x"), (2, "x"), (3, "y")])
    sources = {
        "id": create_df(spark, "id int, total int, mean double", [(1, 3, None)]),
        "name": create_df(
            spark, "name string, total int, mean double", [("x", 9, 2.5)]
        ),
    }
    enriched_df = joins.enrich_with_fallback(df, sources, ["total", "mean"])
    assert_rows_equal(
        enriched_df, [(1, "x", 3, 2.5), (2, "x", 9, 2.5), (3, "y", None, None)]
    )


def test_upsert_outcomes(spark):
    existing_df = create_df(
        spark, "key int, value string", [(1, "a"), (2, "b"), (3, None), (4, "d")]
    )
    incoming_df = create_df(
        spark, "key int, value string", [(2, "B"), (3, None), (4, None), (5, "e")]
    )
    assert_rows_equal(
        merging.upsert(existing_df, incoming_df, "key", remember={"value": "previous"}),
        [
            (1, "a", "a", "kept"),
            (2, "B", "b", "updated"),
            (3, None, None, "unchanged"),
            (4, None, "d", "updated"),
            (5, "e", None, "inserted"),
        ],
    )


def test_every_row_is_either_accepted_or_rejected(spark):
    rules = [
        fields.TextField("name", max_length=3),
        fields.NumberField("n", BRAZILIAN_INTEGER),
    ]
    data = [("abc", "1.200"), ("-", " - "), (" ", None), ("abcd", "x ")]
    df = create_df(spark, "name string, n string", data)
    assert_rows_equal(
        fields.get_accepted_rows(df, rules), [("abc", 1200), (None, None), (" ", None)]
    )
    expected_errors = [("name", "abcd", "too_long"), ("n", "x ", "not_a_number")]
    assert_rows_equal(
        fields.get_rejected_rows(df, rules), [("abcd", "x ", expected_errors)]
    )


def test_running_totals_accumulate_across_range_partitions(spark, settings):
    df = spark.range(500).select(
        F.when(F.col("id") % 5 == 0, "rare").alias("group"), "id"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = ordering.running_total(df, F.col("id"), ["group"], ["id"])
    partition_clause = "partition by `group`"
    expected_df = df.selectExpr(
        "*",
        f"sum(id) over ({partition_clause} order by id)",
        f"sum(id) over ({partition_clause})",
    )
    assert_rows_equal(totals_df, expected_df)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("group", F.nullif(F.col("id") % 2, F.lit(0)))
    top_df = ordering.top_n_per_group(df, 1001, ["group"], [F.desc("id")], "place")
    assert_rows_equal(
        top_df, [(n, n % 2 or None, (5001 - n) // 2) for n in range(2998, 5000)]
    )
