"""Tests that containment search matches brute-force shingle comparison, using synthetic data."""

import random

import pytest

from bankloom.llm import decontamination, jobs, sql
from bankloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, documents, make_prose, words
from tests.made_up import create_df

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of Quelmara before it meets the sea?"


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("broadcast_rows", [0, decontamination.MAX_BROADCAST_ROWS])
def test_finds_all_pairs_across_item_sizes_and_near_threshold(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    items = [
        words(size, size)
        for size in (5, 6, 8, 9, 11, 12, 14, 19, 20, 35, 36, 67, 68, 300)
    ]
    texts = []
    for item in items:
        for percent in (50, 75, 80, 82, 85, 90, 100):
            length = 4 + (len(item) - 4) * percent // 100
            start = rng.randrange(len(item) - length + 1)
            padding = words(1000 + len(texts), rng.choice([0, 40, 2000]))
            texts.append(
                " ".join(padding[:20] + item[start : start + length] + padding[20:])
            )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    data_dir = made_up.write_tables(
        tmp_path, documents=documents(spark, texts), benchmark=benchmark_df
    )
    expected = made_up.query_corpus(sql.BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert min(row[-1] for row in expected) == 0.8 and 30 < len(expected) < len(texts)
    assert_rows_equal(jobs.benchmark_leaks(spark, data_dir), expected)


def test_handles_edge_case_rows_and_item_at_end_of_long_text(spark):
    reformatted = QUESTION.upper().replace(" ", ",\n")
    clean = [
        (1, make_prose(2)),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, make_prose(3)),
    ]
    contaminated = [
        (1, f"{make_prose(1, 100_000)} ({reformatted})"),
        (None, QUESTION),
        (None, QUESTION),
    ]
    df = made_up.with_colliding_columns(
        create_df(spark, DOCUMENTS_SCHEMA, clean + contaminated), "item_id", "shingles"
    )
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, QUESTION),
        (8, None),
        (9, ""),
        (10, "too short"),
    ]
    items = made_up.with_colliding_columns(
        create_df(spark, ITEMS_SCHEMA, items), "doc_id"
    )

    expected_pairs = [
        (doc_id, item_id, 10, 10, 1.0) for doc_id in (1, None) for item_id in (7, None)
    ]
    assert_rows_equal(find_contamination(df, items), expected_pairs)
    clean_df = drop_contaminated(df, items)
    assert clean_df.columns == df.columns and made_up.preserves_colliding_columns(
        clean_df
    )
    assert_rows_equal(clean_df.select("doc_id", "text"), clean)


def test_common_phrase_does_not_inflate_candidates_or_mask_matches(spark, monkeypatch):
    candidate_counts = []
    original_verify = decontamination._verify

    def count_and_verify(texts, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(texts, candidates, *args)

    monkeypatch.setattr(decontamination, "_verify", count_and_verify)
    items = [(n, f"{QUESTION} {make_prose(n, 15)}") for n in range(300)]
    texts = [f"{QUESTION} {make_prose(1000 + n)}" for n in range(300)] + [items[7][1]]
    matches_df = find_contamination(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id"), [(300, 7)])
    assert candidate_counts[0] < 10


def test_handles_empty_tables(spark):
    df = documents(spark, [QUESTION])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    assert find_contamination(df.limit(0), items_df).isEmpty()
    assert_rows_equal(drop_contaminated(df, items_df.limit(0)), df)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = made_up.query_corpus(sql.BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert expected
    assert_rows_equal(jobs.benchmark_leaks(spark, sample_dir), expected)
