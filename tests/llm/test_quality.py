"""Test that quality rules keep prose and reject low-quality text. All texts are synthetic."""

import math

import pytest

from bankloom.llm import jobs, quality, sql
from bankloom.llm.quality import QualityRules, fit_language_profiles, evaluate_quality
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, documents, make_prose, words
from tests.made_up import create_df

LOW_QUALITY_CASES = {
    "shouting": (make_prose(1).upper(), "unusual_characters"),
    "symbols": ("$$$ ".join(words(2, 120)), "unusual_characters"),
    "numbers": (" ".join(str(7919 * n) for n in range(120)), "unusual_characters"),
    "keywords": (
        " ".join(word for word in words(3, 400) if len(word) > 4),
        "unusual_words",
    ),
    "stuck": ("buy it now " * 40, "repetitive"),
    "short": (make_prose(4, 49), "too_short"),
}
EDGE_CASE_TEXTS = [None, "", " \n\t", "a b c a b c d", "x x x x"]
EDGE_CASE_TEXTS += ["é\u00a0#|\x0b<\x1c>\n \n \nq\r\nq\r\nq"]


@pytest.fixture(scope="module")
def references(spark):
    clean = [
        (n, make_prose(n, 200, lang), lang)
        for lang in ("en", "de")
        for n in range(100, 130)
    ]
    low_quality = [(0, text, "en") for text, _ in LOW_QUALITY_CASES.values()] + [
        (0, LOW_QUALITY_CASES["symbols"][0], "en")
    ] * 60
    return fit_language_profiles(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            clean + low_quality + [(1, None, "xx"), (2, "a", None)],
        )
    )


def test_jensen_shannon_distance_matches_known_values():
    distance = quality.jensen_shannon_distance
    assert distance([1, 2, 0], [10, 20, 0]) == pytest.approx(0, abs=1e-7)
    assert distance([1, 0], [0, 5]) == 1
    assert distance([1, 0], [1, 1]) == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )


def test_character_histogram_classifies_any_script():
    counts = quality.character_histogram("aé銀ÉZ7 \n.«#€\N{BANK}\x00\U0010ffff")
    assert counts.tolist() == [3, 2, 1, 2, 2, 3, 2]


def test_language_profiles_are_robust_to_low_quality_and_duplicate_texts(references):
    assert references.keys() == {"de", "en"}
    assert {b"the", b"of", b"and"} <= set(references["en"].common_words)
    assert references["en"].char_shares[quality.CHARACTER_CLASSES.index("symbol")] == 0


def test_rejects_low_quality_texts_with_expected_reason(spark, references):
    result_df = evaluate_quality(
        documents(spark, [text for text, _ in LOW_QUALITY_CASES.values()]), references
    )
    assert [row.reason for row in result_df.collect()] == [
        reason for _, reason in LOW_QUALITY_CASES.values()
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_keeps_unseen_prose_of_varying_lengths(spark, references):
    texts = [make_prose(n, length) for n in range(40) for length in (50, 80, 500)] + [
        make_prose(0, 200_000)
    ]
    assert (
        evaluate_quality(documents(spark, texts), references)
        .where("NOT kept")
        .isEmpty()
    )


def test_rejects_long_text_with_low_quality_second_half(spark, references):
    text = make_prose(5, 20_000) + " " + make_prose(6, 20_000).upper()
    assert not evaluate_quality(documents(spark, [text]), references).first().kept


def test_skips_distance_checks_for_very_short_text(spark, references):
    lenient_rules = QualityRules(min_words=1)
    row = evaluate_quality(
        documents(spark, ["BUY $$$"]), references, lenient_rules
    ).first()
    assert (row.kept, row.char_distance, row.word_distance) == (True, None, None)


@pytest.mark.parametrize("lang", [None, "xx"])
def test_unknown_language_falls_back_to_closest_profile(spark, references, lang):
    result_df = evaluate_quality(
        documents(spark, [make_prose(1), make_prose(1, lang="de"), ""], lang),
        references,
    )
    expected = [("en", True), ("de", True), ("de", False)]
    assert [(row.reference_lang, row.kept) for row in result_df.collect()] == expected


def test_base_metrics_match_sql_on_edge_case_and_duplicate_rows(spark, tmp_path):
    half_repeated = " ".join(["a"] * 25 + [f"w{n}" for n in range(25)])
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        f"a {half_repeated}",
        *(text for text, _ in LOW_QUALITY_CASES.values()),
    ]
    rows = [(None, text, None) for text in texts] * 2
    data_dir = made_up.write_tables(
        tmp_path, documents=create_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    result_df = jobs.document_quality(spark, data_dir)
    expected = made_up.query_corpus(sql.BASE_QUALITY_METRICS_SQL, data_dir)
    assert_rows_equal(
        result_df.select(result_df.columns[:8]),
        [(*row, not row[-1]) for row in expected],
    )


def test_sample_data_matches_sql_and_labels(spark, sample_dir):
    result_df = jobs.document_quality(spark, sample_dir)
    expected = made_up.query_corpus(sql.BASE_QUALITY_METRICS_SQL, sample_dir)
    assert_rows_equal(result_df.select(result_df.columns[:7]), expected)
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    labelled_pdf = (
        result_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    retention_rates = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.15


def test_handles_colliding_columns_and_empty_input(spark, references):
    df = made_up.with_colliding_columns(
        documents(spark, [make_prose(1)]), "KEPT", "n_words"
    )
    result_df = evaluate_quality(df, fit_language_profiles(df))
    assert made_up.preserves_colliding_columns(result_df)
    assert_rows_equal(result_df.select("kept", "n_words"), [(True, 120)])
    assert fit_language_profiles(df.limit(0)) == {}
    assert evaluate_quality(df.limit(0), references).isEmpty()
