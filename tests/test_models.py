"""Evaluate models on held-out data and check that every input row gets a prediction."""

import numpy as np
import pandas as pd
import pytest

from bankloom.jobs import linking, models, sql
from bankloom.jobs.inputs import JobInputs
from bankloom.model import RATING_COLUMNS, SEGMENTS
from bankloom.plans.models.profiles import rating_profiles
from tests import made_up
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.made_up import REPLACEMENT_CHAR, complaint


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir: str, statement: str):
    return connect_duckdb(data_dir).execute(sql.inline_dependencies(statement))


def load_rating_vectors(data_dir: str) -> pd.DataFrame:
    raw_pdf = (
        query(data_dir, "SELECT * FROM employers_by_segment").df().set_index("line_id")
    )
    stripped_pdf = (
        raw_pdf[list(RATING_COLUMNS)]
        .astype("string")
        .apply(lambda column: column.str.strip())
    )
    is_numeric = stripped_pdf.apply(
        lambda column: column.str.fullmatch(r"-?[0-9]+(\.[0-9]+)?")
    )
    return stripped_pdf[is_numeric.fillna(False).all(axis=1)].astype(float)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    ("tables", "spread_left"), [("sample_dir", 0.55), ("awkward_dir", 1.0)]
)
def test_clustering_converges_to_compact_clusters(spark, request, tables, spread_left):
    data_dir = request.getfixturevalue(tables)
    points = load_rating_vectors(data_dir)
    result_pdf = (
        models.cluster_rating_profiles(spark, data_dir).toPandas().set_index("line_id")
    )
    assert sorted(result_pdf.index) == sorted(points.index)
    assert set(result_pdf.profile) == {0, 1, 2, 3}

    result_pdf = result_pdf.loc[points.index]
    centroids = points.groupby(result_pdf.profile).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(result_pdf)), result_pdf.profile]
    )
    assert (result_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (result_pdf.distance**2).sum() <= spread_left * (
        (points - points.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("employers", [0, 1, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, employers
):
    rows = [dict.fromkeys(RATING_COLUMNS, "3.0")] * employers
    data_dir = made_up.write_tables(
        tmp_path, employers_by_segment=[*rows, {"geral": "4.0"}]
    )
    expected = [(line_id, 0, 0.0) for line_id in range(1, employers + 1)]
    assert_rows_equal(models.cluster_rating_profiles(spark, data_dir), expected)


def test_every_match_gets_majority_label_and_probability(spark, data_dir):
    scored_df = models.classify_employer_matches(spark, data_dir)
    assert_rows_equal(
        scored_df.drop("probability"), query(data_dir, "FROM match_verdicts").fetchall()
    )
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())


def test_match_classifier_meets_min_auc_on_test_split(spark, large_sample_dir):
    scored_df = models.classify_employer_matches(spark, large_sample_dir)
    test_pdf = scored_df.where("data_split = 'test'").toPandas()
    assert len(test_pdf) >= 500
    assert roc_auc(test_pdf.verdict, test_pdf.probability) >= 0.88


def test_every_bank_gets_a_predicted_segment(spark, data_dir):
    result_df = models.predict_missing_segment(spark, data_dir)
    assert_rows_equal(
        result_df.drop("predicted_segment"),
        query(data_dir, "FROM known_segments").fetchall(),
    )
    assert all(row.predicted_segment in SEGMENTS for row in result_df.collect())


def test_segment_model_excludes_test_split_from_training(spark, tmp_path):
    test_rows = [
        {"line_id": line_id, "segmento": "S1", "nome": "BANCO"}
        for line_id in (5, 10, 15)
    ]
    for name, train_rows, expected in [
        ("a", [], None),
        ("b", [{"line_id": 1, "segmento": "S4"}], "S4"),
    ]:
        data_dir = made_up.write_tables(tmp_path / name, banks=test_rows + train_rows)
        predictions = models.predict_missing_segment(spark, data_dir).collect()
        assert {row.predicted_segment for row in predictions} == {expected}


def test_segment_model_beats_majority_class_baseline(spark, large_sample_dir):
    result_pdf = models.predict_missing_segment(spark, large_sample_dir).toPandas()
    majority_class = result_pdf[result_pdf.data_split == "train"].known_segment.mode()[
        0
    ]
    test_pdf = result_pdf[result_pdf.data_split == "test"]
    accuracy = (test_pdf.predicted_segment == test_pdf.known_segment).mean()
    assert accuracy >= (test_pdf.known_segment == majority_class).mean() + 0.1


def test_regression_matches_numpy_least_squares(spark, sample_dir):
    pdf = query(sample_dir, "FROM summary_ratings WHERE indice_medio >= 0").df()
    pdf = pdf.dropna(subset=list(RATING_COLUMNS))
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[list(RATING_COLUMNS)]])
    target = np.log1p(pdf.indice_medio)
    coefficients, residual = np.linalg.lstsq(design_matrix, target)[:2]
    r_squared = float(1 - residual[0] / ((target - target.mean()) ** 2).sum())
    terms = zip(["intercept", *RATING_COLUMNS], coefficients.tolist())
    expected = [(term, coefficient, len(pdf), r_squared) for term, coefficient in terms]
    assert_rows_equal(models.regress_index_on_ratings(spark, sample_dir), expected)


def test_regression_returns_all_terms_for_empty_input(spark, empty_dir):
    expected = [(term, None, 0, None) for term in ["intercept", *RATING_COLUMNS]]
    assert_rows_equal(models.regress_index_on_ratings(spark, empty_dir), expected)


def test_every_reporter_with_history_gets_a_forecast(spark, data_dir):
    result_df = models.forecast_quarter_complaints(spark, data_dir)
    assert_rows_equal(
        result_df.drop("forecast"),
        query(data_dir, "FROM latest_quarter_totals").fetchall(),
    )
    assert all(0 <= row.forecast < float("inf") for row in result_df.collect())


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    result_pdf = (
        models.forecast_quarter_complaints(spark, sample_dir).dropna().toPandas()
    )
    errors = np.log1p(result_pdf[["forecast", "last_total"]]).sub(
        np.log1p(result_pdf.actual_total), axis=0
    )
    assert len(result_pdf) >= 500
    assert errors.forecast.abs().mean() <= 0.9 * errors.last_total.abs().mean()


def test_forecast_has_no_leakage_from_target_quarter(spark, tmp_path):
    history_rows = [
        complaint(
            cnpj_if=str(bank),
            trimestre=str(quarter),
            qtd_total=str(bank * quarter % 17),
        )
        for bank in range(60)
        for quarter in (1, 2, 3)
    ]
    forecasts = []
    for total in ("0", "5000"):
        latest_rows = [
            complaint(cnpj_if=str(n), trimestre="4", qtd_total=total) for n in range(60)
        ]
        data_dir = made_up.write_tables(
            tmp_path / total, complaints=history_rows + latest_rows
        )
        forecasts.append(
            models.forecast_quarter_complaints(spark, data_dir).drop("actual_total")
        )
    assert_rows_equal(*forecasts)


def test_forecast_changes_smoothly_with_training_set_size(spark, tmp_path):
    def run_forecast(num_examples: int) -> float:
        rows = [
            complaint(
                cnpj_if=str(bank), trimestre=str(quarter), qtd_total=str(10**quarter)
            )
            for bank in range(num_examples)
            for quarter in (1, 2, 3)
        ]
        data_dir = made_up.write_tables(tmp_path / str(num_examples), complaints=rows)
        return models.forecast_quarter_complaints(spark, data_dir).first().forecast

    forecast_n1, forecast_n59, forecast_n60 = map(run_forecast, (1, 59, 60))
    assert forecast_n1 < forecast_n59 < forecast_n60 < 1.01 * forecast_n59


def test_clustering_warns_when_not_converged(spark, sample_dir, caplog):
    rating_profiles(
        JobInputs(spark, sample_dir)["employers_by_segment"], profiles=5, max_passes=1
    )
    assert "had not settled after 1 passes" in caplog.text


def test_trade_name_matching_strategies(spark, tmp_path):
    # The names are synthetic, and the encoding error in the first one is intentional.
    bank_names = [
        f"COOPERATIVA DE CR{REPLACEMENT_CHAR}DITO JACARANDÁ MIMOSO LTDA.",
        "BANCO SIBIPIRUNA DOURADA S/A",
        "PRODUTORES DO VALE DO RIO SECO - UMBUCRED",
        "BANCO AROEIRA NORTE",
        "BANCO AROEIRA LITORAL - PRUDENCIAL",
    ]
    expected = {
        "Jacaranda Mimoso Financial": ("exact", 1, 100),
        "Sibipiruna & Co": ("first_word", 2, 90),
        "Umbucred": ("exact", 3, 100),
        "Umbukret": ("similar", 3, 75),
        "Grupo Nome Antigo": ("exact", 4, 100),
        "Banco Aroeyra Litoral": ("similar", 5, 93),
        "Aroeira": ("first_word", 5, 45),
        "Unheard Of": ("none", None, 0),
        "Banco": ("none", None, 0),
        None: ("none", None, 0),
    }
    data_dir = made_up.write_tables(
        tmp_path,
        banks=[
            {"cnpj": str(n), "nome": name} for n, name in enumerate(bank_names, start=1)
        ],
        registry=[
            {"codigo_cnpj8": "00000004", "nome_entidade": "BANCO NOME ANTIGO S.A."}
        ],
        employers_by_id=[{"employer_name": name} for name in expected],
    )
    rows = linking.match_employers_from_scratch(
        spark, data_dir, min_percent=91
    ).collect()
    matches = {
        r.employer_name: (r.match_kind, r.bank_line_id, r.match_percent) for r in rows
    }
    assert matches == expected
    assert all(row.is_accepted == (row.match_percent >= 91) for row in rows)


def test_matching_returns_one_row_per_employer_record(spark, data_dir):
    expected_sql = """SELECT 1, line_id FROM employers_by_segment
        UNION SELECT 2, line_id FROM employers_by_id"""
    matches_df = linking.match_employers_from_scratch(spark, data_dir)
    assert_rows_equal(
        matches_df.select("source_rank", "line_id"),
        query(data_dir, expected_sql).fetchall(),
    )


def test_matching_agrees_with_correct_feed_matches_but_not_incorrect_ones(
    spark, sample_dir
):
    matches_df = linking.match_employers_from_scratch(spark, sample_dir).where(
        "source_rank = 1"
    )
    labeled_pdf = matches_df.toPandas().merge(
        query(sample_dir, "FROM match_verdicts").df().dropna()
    )
    agreement_rate = (
        labeled_pdf.agrees_with_feed.eq(True)
        .groupby(labeled_pdf.verdict.astype(bool))
        .mean()
    )
    assert agreement_rate[True] >= 0.9 and agreement_rate[False] <= 0.25


def test_tuned_score_threshold_generalizes_to_held_out_reviews(spark, large_sample_dir):
    matches_df = linking.match_employers_from_scratch(spark, large_sample_dir).where(
        "source_rank = 1"
    )
    confirmed_pdf = query(large_sample_dir, "FROM match_verdicts WHERE verdict").df()
    positives_pdf = matches_df.toPandas().merge(confirmed_pdf)
    train_pdf, test_pdf = (
        positives_pdf[positives_pdf.line_id % 2 == fold] for fold in (0, 1)
    )

    def get_agreement(pdf: pd.DataFrame, min_score: int) -> pd.Series:
        return pdf[pdf.match_percent >= min_score].agrees_with_feed.eq(True)

    threshold = next(
        score
        for score in range(1, 101)
        if get_agreement(train_pdf, score).mean() >= 0.95
    )
    assert get_agreement(test_pdf, threshold).mean() >= 0.93
    assert get_agreement(test_pdf, threshold).sum() >= 0.88 * len(test_pdf)
