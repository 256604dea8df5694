"""Test robust statistics and least squares against in-memory reference results."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from bankloom.jobs import analytics, sql
from bankloom.operators.regression import fit_least_squares
from bankloom.operators.statistics import exact_median, median_and_deviation, sigma_clip
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.made_up import create_df


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        None: [float(rng.randrange(12)) for _ in range(200)] + [90.0, -400.0],
        "long tail": [round(rng.lognormvariate(0, 0.6), 2) for _ in range(301)],
        "one": [7.0],
        "two": [1.0, 4.0],
        "constant": [0.1] * 7,
        "constant once clipped": [0.1] * 30 + [5.0],
        "one absurd value": [1.0, 2.0, 3.0] * 10 + [9.0, 1e15],
    }


@pytest.fixture
def rows(spark, groups, settings):
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df(spark, "name string, x double", [*records, ("no values", None)])


def reference_sigma_clip(values):
    retained, iterations = [Fraction(repr(value)) for value in values], 0
    while True:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                iterations,
                len(retained),
                len(values) - len(retained),
                float(mean),
                float(variance) ** 0.5,
            )
        retained, iterations = inliers, iterations + 1


def test_median_and_mad_match_reference(rows, groups):
    medians = {name: statistics.median(values) for name, values in groups.items()}
    assert_rows_equal(exact_median(rows, ["name"], "x"), medians.items())
    expected = [
        (name, median, statistics.median(abs(value - median) for value in groups[name]))
        for name, median in medians.items()
    ]
    assert_rows_equal(median_and_deviation(rows, ["name"], "x"), expected)


def test_sigma_clip_matches_reference(rows, groups):
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in groups.items()
    ]
    assert_rows_equal(sigma_clip(rows, ["name"], "x", 3), expected)


def test_sigma_clip_keeps_values_at_threshold_and_drops_values_just_beyond(spark):
    rng = random.Random(7)
    pairs = [
        (62.2, 375.19),
        *([n / 100 for n in rng.sample(range(10**6), 2)] for _ in range(200)),
    ]
    groups = [[baseline] * 9 + [boundary] for baseline, boundary in pairs]
    groups.append([0.0] * 9001 + [1.0] * 1000)
    df = create_df(
        spark, "g int, x double", [(g, x) for g, xs in enumerate(groups) for x in xs]
    )
    clipped_df = sigma_clip(df, ["g"], "x", 3).filter("rows_removed > 0")
    assert_rows_equal(clipped_df.select("g", "rows_removed"), [(len(pairs), 1000)])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_clipped_index_baseline_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = "SELECT categoria, index_value FROM parsed_complaints WHERE index_value IS NOT NULL"
    values_by_category = defaultdict(list)
    for category, index_value in (
        connect_duckdb(data_dir).sql(sql.inline_dependencies(query)).fetchall()
    ):
        values_by_category[category].append(index_value)
    expected = [
        (category, *reference_sigma_clip(values))
        for category, values in values_by_category.items()
    ]
    assert_rows_equal(analytics.clipped_index_baseline(spark, data_dir), expected)


def test_least_squares_recovers_coefficients_with_constant_feature(spark):
    points = np.random.default_rng(3).normal(size=(50, 2)).tolist()
    records = [(a, b, 4.0, 1 + 2 * a - 3 * b) for a, b in points] + [
        (None, 1.0, 4.0, 99.0)
    ]
    df = create_df(spark, "a double, b double, constant double, y double", records)
    fit = fit_least_squares(df, ["a", "b", "constant"], "y")
    assert fit.coefficients == pytest.approx({"a": 2, "b": -3, "constant": 0})
    assert (fit.intercept, fit.rows_used, fit.r_squared) == pytest.approx((1, 50, 1))
    assert_rows_equal(df.dropna().select(fit.predict()), df.dropna().select("y"))
    assert fit_least_squares(df.limit(0), ["a"], "y") is None
