"""Tests for language identification, evaluated on held-out synthetic texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankloom.llm import jobs, language
from bankloom.llm.language import fit_language_model, predict_language
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, SYLLABLES, documents, make_prose
from tests.made_up import create_df


def make_labelled_documents(spark, seeds, length=40):
    rows = [
        (seed, make_prose(seed, length, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_documents(spark, range(30)))


def test_fits_one_classifier_per_family_and_per_pair_within_family(model):
    assert model.families == [["de", "en"], ["es", "fr"]] and len(model.weights) == 4


def test_predicts_language_of_unseen_texts(spark, model):
    predictions = predict_language(
        make_labelled_documents(spark, range(100, 150), length=12), model
    ).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and predictions.score.between(0.5, 1).all()


def test_larger_families_use_voting_and_unlisted_languages_are_singletons(spark):
    model = fit_language_model(
        make_labelled_documents(spark, range(30)), families={"west": ("en", "es", "fr")}
    )
    assert model.families == [["de"], ["en", "es", "fr"]] and len(model.weights) == 5
    assert (
        predict_language(make_labelled_documents(spark, [99]), model)
        .where("lang <> lang_pred")
        .isEmpty()
    )


def test_breaks_vote_ties_by_margin_then_name():
    assert language._select_language([["a", "b", "c"]], [1.0, 0.1, -0.9, 0.2])[0] == "c"
    assert language._select_language([["a", "b"], ["c"]], [0.0, 0.0, 0.0]) == ("a", 0.5)


def test_training_sample_is_bounded_and_invariant_to_duplicates_and_partitioning(spark):
    df = make_labelled_documents(spark, range(30))
    duplicated_df = df.union(
        df.limit(1).select("*", F.explode(F.lit([0] * 99))).drop("col")
    )
    models = [
        fit_language_model(train_df, texts_per_side=8)
        for train_df in (df, duplicated_df.repartition(5))
    ]
    assert np.array_equal(*(model.weights for model in models))


def test_handles_edge_case_and_very_long_texts(spark, model):
    mostly_german = make_prose(1, 2000) + " " + make_prose(1, 100_000, "de")
    texts = [None, "", "12 + 3 \N{BANK}", mostly_german, mostly_german]
    df = made_up.with_colliding_columns(
        documents(spark, texts, None), "score", "lang_pred"
    )
    predictions_df = predict_language(df, model)
    assert made_up.preserves_colliding_columns(predictions_df)
    expected = [("und", False)] * 3 + [("de", True)] * 2
    assert_rows_equal(predictions_df.select("lang_pred", F.col("score") > 0), expected)
    assert (
        predict_language(documents(spark, ["銀"]), model).first().lang_pred in SYLLABLES
    )
    assert predict_language(df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "only", "en")], "en")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    invalid_rows = [(2, None, "de"), (3, "42", "fr"), (None, "text", None)]
    model = fit_language_model(create_df(spark, DOCUMENTS_SCHEMA, rows + invalid_rows))
    assert (
        predict_language(documents(spark, ["word"]), model).first().lang_pred
        == expected
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    df = jobs.read_corpus_table(spark, sample_dir, "documents")
    predictions_df = jobs.identify_languages(spark, sample_dir)
    held_out = predictions_df.where("held_out").join(df, "doc_id").toPandas()
    assert len(held_out) > 250 and (held_out.lang == held_out.lang_pred).mean() >= 0.98

    mislabelled_df = df.join(predictions_df, "doc_id").withColumn(
        "lang", F.expr("if(held_out, 'xx', lang)")
    )
    data_dir = made_up.write_tables(
        tmp_path, documents=mislabelled_df.select(df.columns)
    )
    assert_rows_equal(jobs.identify_languages(spark, data_dir), predictions_df)
