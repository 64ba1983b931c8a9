"""Validate hypothesis tests and trends against NumPy, and p-values against t-tables and numerical integration."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.marts.attrition import queries
from starloom.marts.attrition.expected import STAFF_CTE
from starloom.operators import statistics
from tests.comparison import assert_same_rows, rows_of, run_sql


def reference_p_value(t: float, dof: int) -> float:
    """Compute the two-tailed Student's t p-value by numerical integration, substituting angle = atan(t / sqrt(dof))."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def reference_t_test(sample_a: pd.Series, sample_b: pd.Series) -> tuple:
    a, b = sample_a.dropna(), sample_b.dropna()
    dof = len(a) + len(b) - 2
    pooled_variance = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / dof
    t = (a.mean() - b.mean()) / math.sqrt(pooled_variance * (1 / len(a) + 1 / len(b)))
    p = reference_p_value(t, dof)
    return len(a), len(b), a.mean(), b.mean(), a.mean() - b.mean(), t, p, int(p < 0.05)


def reference_pearson(pairs: pd.DataFrame) -> tuple[int, float, float]:
    n, r = len(pairs), pairs.corr().iloc[0, 1]
    return n, r, reference_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def staff(folder):
    select_list = ", ".join([*queries.CORRELATED_MEASURES, "attrition_flag"])
    return (
        run_sql(f"{STAFF_CTE} SELECT {select_list} FROM staff", folder)
        .to_pandas()
        .astype(float)
    )


def test_p_values_match_t_table_critical_values(frame):
    critical_values = [
        (12.706205, 1, 0.05),
        (2.228139, 10, 0.05),
        (-2.749996, 30, 0.01),
        (1.959964, 10**9, 0.05),
    ]
    df = frame(
        "t double, freedom bigint, p double",
        [*critical_values, (0.0, 5, 1.0), (60.0, 10**6, 0.0)],
    )
    for actual, expected in rows_of(
        df.select(statistics.t_p_value(F.col("t"), F.col("freedom")), "p")
    ):
        assert actual == pytest.approx(expected, rel=1e-5, abs=0)


def test_attrition_t_tests_match_reference(spark, folder, staff):
    leavers = staff[staff.attrition_flag == 1]
    stayers = staff[staff.attrition_flag == 0]
    expected = [
        (name, *reference_t_test(leavers[name], stayers[name]))
        for name in queries.TESTED_MEASURES
    ]
    assert_same_rows(queries.attrition_t_tests(spark, folder), expected)


def test_satisfaction_t_test_matches_reference(spark, folder, staff):
    groups = (
        staff.attrition_flag[staff.job_satisfaction <= 2],
        staff.attrition_flag[staff.job_satisfaction >= 4],
    )
    assert_same_rows(
        queries.satisfaction_attrition_test(spark, folder), [reference_t_test(*groups)]
    )


def test_attrition_top_drivers_are_ranked_by_absolute_correlation(spark, folder, staff):
    correlations = {
        name: reference_pearson(staff[[name, "attrition_flag"]].dropna())
        for name in queries.CORRELATED_MEASURES
    }
    ranked = sorted(correlations.items(), key=lambda item: -abs(item[1][1]))[:5]
    expected = [
        (name, i, n, r, "risk" if r > 0 else "protective", p)
        for i, (name, (n, r, p)) in enumerate(ranked, 1)
    ]
    assert_same_rows(queries.attrition_top_drivers(spark, folder), expected)


def test_training_rating_trend_matches_numpy(spark, folder, staff):
    pairs = staff[["training_hours", "performance_rating"]].dropna()
    n, r, p = reference_pearson(pairs)
    coefficients = np.polyfit(pairs.training_hours, pairs.performance_rating, 1)
    assert_same_rows(
        queries.training_rating_trend(spark, folder), [(n, *coefficients, r, p)]
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([(1, 2), (1, 3), (1, 4)], (3, None, None, None, None)),
        ([(1, 2), (2, 2), (3, 2)], (3, 0.0, 2.0, None, None)),
        ([(1, 2), (2, 4), (3, None)], (2, 2.0, 0.0, 1.0, None)),
        ([(x, -2 * x) for x in range(9)], (9, -2.0, 0.0, -1.0, 0.0)),
    ],
)
def test_linear_trend_handles_degenerate_input(frame, points, expected):
    assert_same_rows(
        statistics.linear_trend(frame("a int, b int", points), "a", "b"), [expected]
    )


def test_t_test_is_null_for_zero_variance_or_empty_group(frame):
    df = frame(
        "first boolean, steady double, lopsided int",
        [(True, 0.1, 1), (True, 0.1, 2), (False, 0.3, None)] * 7,
    )
    results_df = statistics.t_tests(df, F.col("first"), ["steady", "lopsided"])
    assert (
        rows_of(results_df.select("t_statistic", "p_value", "significant"))
        == [(None, None, 0)] * 2
    )
