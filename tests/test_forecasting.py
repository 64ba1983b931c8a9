"""Tests comparing forecasts with NumPy least squares, known coefficients and an exact-likelihood ARIMA."""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest

from starloom.forecasting import arima
from starloom.forecasting.decomposition import decompose
from starloom.marts.channel.expected import SALES_CTE as CHANNEL_SALES
from starloom.marts.channel.queries import internet_seasonal_forecast
from starloom.marts.revenue.expected import SALES as REVENUE_SALES
from starloom.marts.revenue.queries import revenue_arima_forecast
from starloom.marts.supply_chain.queries import (
    demand_forecast_by_product,
    demand_forecast_total,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(folder):
    sql = "SELECT product_id, date_trunc('day', order_time) AS day, coalesce(quantity, 0) AS units FROM order_lines"
    return run_sql(sql, folder).to_pandas()


def fit_least_squares(order_lines: pd.DataFrame):
    """Fit a linear demand model and return the daily units, coefficients, residuals and 30-day forecast."""
    daily = order_lines.groupby("day").units.sum()
    days = pd.DatetimeIndex(daily.index).append(
        pd.date_range(daily.index[-1], periods=31)[1:]
    )
    design = np.column_stack([np.arange(len(days)), days.weekday, days.month]).astype(
        float
    )
    x_train = design[: len(daily)]
    slopes = np.linalg.lstsq(
        x_train - x_train.mean(axis=0), daily - daily.mean(), rcond=1e-10
    )[0]
    intercept = daily.mean() - x_train.mean(axis=0) @ slopes
    fitted = pd.Series(intercept + design @ slopes, days)
    return (
        daily,
        (intercept, *slopes),
        daily.to_numpy() - fitted[: len(daily)],
        fitted[len(daily) :].clip(lower=0),
    )


def r_squared(daily, residuals):
    return (
        1 - (residuals**2).mean() / daily.var(ddof=0) if daily.nunique() > 1 else None
    )


def test_total_demand(spark, folder, lines):
    daily, coefficients, residuals, forecast = fit_least_squares(lines)
    metrics = (
        residuals.abs().mean(),
        np.sqrt((residuals**2).mean()),
        r_squared(daily, residuals),
    )
    expected = [
        (day.date(), units, *coefficients, *metrics) for day, units in forecast.items()
    ]
    assert_same_rows(demand_forecast_total(spark, folder), expected)


def test_demand_by_product(spark, folder, lines):
    expected = []
    for product, product_lines in lines.dropna().groupby("product_id"):
        daily, _, residuals, forecast = fit_least_squares(product_lines)
        expected.append(
            (
                product,
                len(daily),
                daily.mean(),
                forecast.sum(),
                r_squared(daily, residuals),
            )
        )
    assert_same_rows(demand_forecast_by_product(spark, folder), expected)


def test_rank_deficient_series_use_minimum_norm_solution(spark, sources):
    days_by_product = {
        "one": ["2024-01-01"],
        "two": ["2024-01-31", "2024-02-01"],
        "mondays": pd.date_range("2024-01-01", periods=9, freq="7D"),
    }
    rows = [
        {"product_id": product, "order_time": pd.Timestamp(day), "quantity": 3 + i**2}
        for product, days in days_by_product.items()
        for i, day in enumerate(days)
    ]
    by_product = (
        pd.DataFrame(rows)
        .set_axis(["product_id", "day", "units"], axis=1)
        .groupby("product_id")
    )
    expected = [
        (product, fit_least_squares(product_lines)[3].sum())
        for product, product_lines in by_product
    ]
    forecast_df = demand_forecast_by_product(spark, sources(order_lines=rows))
    assert_same_rows(forecast_df.select("product_id", "forecast_30_days"), expected)


@pytest.mark.parametrize("pattern", [(3, -3), (4, -1, -3), (5, 0, -2, -3)])
def test_decomposition_recovers_known_seasonality(frame, pattern):
    components = [
        (date(2024, month, 1), 10.0 * month, pattern[month % len(pattern)])
        for month in range(1, 13)
    ]
    monthly_df = frame(
        "key int, month date, value double",
        [(1, month, trend + seasonal) for month, trend, seasonal in components],
    )
    decomposed = (
        decompose(monthly_df, ["key"], len(pattern)).orderBy("month").toPandas()
    )
    assert list(decomposed.seasonal) == pytest.approx(
        [seasonal for _, _, seasonal in components], abs=1e-9
    )
    assert list(decomposed.residual.dropna()) == pytest.approx(
        [0] * (12 - len(pattern) // 2 * 2), abs=1e-9
    )


def lag_polynomial(lags, coefficients) -> np.ndarray:
    """Return the coefficients of the product of (1 + c B^lag) terms, lowest power first."""
    product = np.ones(1)
    for lag, coefficient in zip(lags, coefficients):
        product = np.convolve(product, np.r_[1, np.zeros(lag - 1), coefficient])
    return product


def reference_forecast(
    history: np.ndarray, lags, horizon: int, grid
) -> tuple[np.ndarray, np.ndarray]:
    """Return forecast means and standard errors by Gaussian maximum likelihood, with covariances from the spectrum."""
    differencing = lag_polynomial(lags, [-1] * len(lags))
    diffs = np.convolve(history, differencing, "valid")
    n = len(diffs)
    steps = np.arange(len(diffs) + horizon)

    def fit(coefficients):
        ar, ma = (
            np.fft.rfft(lag_polynomial(lags, params), 4096)
            for params in np.split(np.array(coefficients), 2)
        )
        covariance = np.fft.irfft(np.abs(ma / ar) ** 2)[np.abs(steps[:, None] - steps)]
        variance = diffs @ np.linalg.solve(covariance[:n, :n], diffs) / n
        return (
            n * np.log(variance) + np.linalg.slogdet(covariance[:n, :n])[1],
            variance * covariance,
        )

    _, covariance = min(
        map(fit, itertools.product(grid, repeat=2 * len(lags))),
        key=lambda result: result[0],
    )
    weights = np.linalg.solve(covariance[:n, :n], covariance[:n, n:]).T
    length = len(history) + horizon
    to_diffs = sum(
        weight * np.eye(length, k=-lag) for lag, weight in enumerate(differencing)
    )[-horizon:]
    to_levels = np.linalg.inv(to_diffs[:, -horizon:])
    means = to_levels @ (weights @ diffs - to_diffs[:, :-horizon] @ history)
    return means, np.sqrt(
        np.diag(
            to_levels
            @ (covariance[n:, n:] - weights @ covariance[:n, n:])
            @ to_levels.T
        )
    )


def load_monthly_series(sql: str, data_dir: str) -> dict[str, np.ndarray]:
    """Return a zero-filled monthly series per key from (key, month, amount) rows, through the latest month overall."""
    totals = (
        run_sql(sql, data_dir)
        .to_pandas(date_as_object=False)
        .set_axis(["key", "month", "amount"], axis=1)
    )
    months = pd.date_range(totals.month.min(), totals.month.max(), freq="MS")
    return {
        key: group.set_index("month")
        .amount.astype(float)
        .reindex(months[months >= group.month.min()])
        .fillna(0)
        .to_numpy()
        for key, group in totals.groupby("key")
    }


def assert_valid_intervals(forecast: pd.DataFrame) -> None:
    upper_margin = forecast.upper_95 - forecast.forecast
    lower_margin = forecast.forecast - forecast.lower_95
    assert list(upper_margin) == pytest.approx(list(lower_margin))
    assert upper_margin.is_monotonic_increasing and upper_margin.min() > 0


def test_arima_recovers_known_coefficients():
    shocks = np.random.default_rng(1).normal(scale=10, size=1500)
    diffs = np.zeros(len(shocks))
    for step in range(1, len(shocks)):
        diffs[step] = 0.6 * diffs[step - 1] + shocks[step] + 0.3 * shocks[step - 1]
    fit = arima.fit_series(diffs.cumsum(), [1], 2)
    assert fit["ar_coefficient"] == pytest.approx(0.6, abs=0.05)
    assert fit["margins"] == pytest.approx([19.6, 19.6 * np.hypot(1, 1.9)], rel=0.05)


def test_arima_extrapolates_noiseless_seasonal_pattern():
    pattern = np.array([5.0 * month + (month % 12) ** 2 for month in range(48)])
    fit = arima.fit_series(pattern[:36], [1, 12], 12)
    assert fit["means"] == pytest.approx(pattern[36:])
    assert not fit["margins"].any() and np.isfinite(fit["aic"])


def test_store_forecasts_agree_with_exact_likelihood(spark, sample_dir):
    series = load_monthly_series(
        f"{REVENUE_SALES} SELECT store_id, sale_month, sum(net) FROM dated GROUP BY ALL",
        sample_dir,
    )
    forecasts = (
        revenue_arima_forecast(spark, sample_dir).orderBy("forecast_month").toPandas()
    )
    within_std_error = []
    for store, history in series.items():
        store_forecast = forecasts[forecasts.store_id == store]
        assert list(store_forecast.history_months) == [len(history) - 1] * 3
        assert_valid_intervals(store_forecast)
        first_change, second_change = np.diff(store_forecast.forecast)
        assert second_change == pytest.approx(
            store_forecast.ar_coefficient.iloc[0] * first_change, abs=1e-6
        )
        assert (store_forecast.mae <= store_forecast.rmse).all()
        means, std_errors = reference_forecast(
            history[:-1], [1], 3, np.linspace(-0.98, 0.98, 41)
        )
        within_std_error += list(np.abs(store_forecast.forecast - means) <= std_errors)
    assert np.mean(within_std_error) >= 0.9


def test_seasonal_forecasts_agree_with_exact_likelihood(spark, sample_dir):
    sql = f"""{CHANNEL_SALES}
        SELECT territory, date_trunc('month', order_date), sum(sales_amount) FROM online GROUP BY ALL
    """
    forecasts = (
        internet_seasonal_forecast(spark, sample_dir)
        .orderBy("forecast_month")
        .toPandas()
    )
    within_interval = []
    for territory, history in load_monthly_series(sql, sample_dir).items():
        territory_forecast = forecasts[forecasts.territory == territory]
        assert (
            list(territory_forecast.status)
            == ["ok" if len(history) >= 36 else "too_short"] * 12
        )
        if len(history) >= 36:
            assert_valid_intervals(territory_forecast)
            means, std_errors = reference_forecast(
                history, [1, 12], 12, np.linspace(-0.9, 0.9, 5)
            )
            within_interval += list(
                np.abs(territory_forecast.forecast - means) <= 1.96 * std_errors
            )
    assert np.mean(within_interval) >= 0.9


def test_short_series_are_retained_and_null_keys_count_toward_latest_month(frame):
    rows = [
        ("old", date(2024, 1, 1), 5),
        ("new", date(2024, 3, 1), 5),
        (None, date(2024, 4, 1), 5),
    ]
    monthly_df = frame(
        "shop string, month date, value int", [*rows, ("newest", date(2024, 4, 1), 5)]
    )
    forecast_df = arima.forecast(
        monthly_df, ["shop"], horizon=1, min_history=12, drop_latest_month=True
    )
    expected = [
        (shop, date(2024, 4, 1), n, "too_short", None)
        for shop, n in (("old", 3), ("new", 1), ("newest", 0))
    ]
    assert_same_rows(forecast_df.select(forecast_df.columns[:5]), expected)
