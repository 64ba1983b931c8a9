"""ARIMA(1,1,1) forecasts of monthly series, optionally with a seasonal (1,1,1) factor, without a constant.

Coefficients minimise the conditional sum of squares and intervals come from the psi-weights, as in Box and
Jenkins, "Time Series Analysis: Forecasting and Control" (1970).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.operators.joins import global_aggregate
from starloom.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

Z_SCORE_97_5 = 1.959963984540054
# Coefficients stay inside the unit circle, which keeps the model stationary and invertible.
COEFFICIENT_LIMIT = 0.99
COARSE_GRID_SIZE = 2500
REFINEMENT_STEPS = 6

FIT_METRICS = ("ar_coefficient", "mae", "rmse", "mape", "aic")
FIT_SCHEMA = "means array<double>, margins array<double>, " + ", ".join(
    f"{name} double" for name in FIT_METRICS
)


def forecast(
    monthly_df: DataFrame,
    key_cols: Sequence[str],
    *,
    horizon: int,
    min_history: int,
    season: int | None = None,
    drop_latest_month: bool = False,
) -> DataFrame:
    """Forecast each key's (month, value) series, with 95% prediction intervals and in-sample error metrics.

    Each series runs from its own first month through the latest month in the table. Set `drop_latest_month` to
    exclude that month when it is incomplete. Missing months are filled with 0. Rows with a null key are used only
    to determine the latest month. Returns `horizon` rows per key; a series with fewer than `min_history` months
    has status 'too_short' and null estimates.
    """
    lags = (1, season) if season else (1,)

    @F.pandas_udf(FIT_SCHEMA)
    def fit(histories: pd.Series) -> pd.DataFrame:
        results = [
            fit_series(history, lags, horizon) if len(history) >= min_history else {}
            for history in histories
        ]
        return pd.DataFrame(
            {
                name: [res.get(name) for res in results]
                for name in ("means", "margins", *FIT_METRICS)
            }
        )

    # Each key has one entry per month, so the map size is bounded by the date range.
    by_month = F.map_from_entries(
        F.collect_list(F.struct(month_index("month"), F.col("value").cast("double")))
    )
    # Fitting is CPU-heavy relative to the data size, so repartition explicitly to use all cores.
    partitioned_df = monthly_df.repartition(
        monthly_df.sparkSession.sparkContext.defaultParallelism, *key_cols
    )
    series_df = checkpoint(
        partitioned_df.groupBy(*key_cols).agg(
            by_month.alias("by_month"), F.max("month").alias("latest")
        )
    )

    last_month = global_aggregate(
        series_df, F.add_months(F.max("latest"), -1 if drop_latest_month else 0)
    )
    first_month = F.array_min(F.map_keys("by_month"))
    history_months = F.col("history_months")
    months = F.slice(
        F.sequence(first_month, first_month + history_months), 1, history_months
    )
    history = F.transform(
        months, lambda month: F.coalesce(F.col("by_month")[month], F.lit(0.0))
    )
    fitted_df = (
        series_df.dropna(subset=list(key_cols))
        .withColumn("last_month", last_month)
        .withColumn("history_months", month_index("last_month") - first_month + 1)
        .withColumn("fit", fit(history))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    )
    mean = F.get("fit.means", "step")
    margin = F.get("fit.margins", "step")
    return fitted_df.select(
        *key_cols,
        F.add_months("last_month", F.col("step") + 1).alias("forecast_month"),
        history_months,
        F.when(history_months >= min_history, "ok")
        .otherwise("too_short")
        .alias("status"),
        mean.alias("forecast"),
        (mean - margin).alias("lower_95"),
        (mean + margin).alias("upper_95"),
        *(f"fit.{name}" for name in FIT_METRICS),
    )


def fit_series(history: np.ndarray, lags: Sequence[int], horizon: int) -> dict:
    """Fit one series. Each lag contributes a differencing, an autoregressive and a moving-average factor."""
    warm_up = sum(lags)
    diff_coefficients = [-1.0] * len(lags)
    differenced = _apply_lag_polynomial(
        np.asarray(history, dtype=float), lags, diff_coefficients
    )
    ar, ma = _grid_search_coefficients(differenced[warm_up:], lags)
    residuals = _invert_lag_polynomial(
        _apply_lag_polynomial(differenced[warm_up:], lags, -ar), lags, ma
    )
    variance = np.mean(residuals**2)

    def apply_arma_filter(innovations: np.ndarray) -> np.ndarray:
        return _invert_lag_polynomial(
            _apply_lag_polynomial(innovations, lags, ma), lags, -ar
        )

    extended_diffs = np.r_[
        differenced[:warm_up], apply_arma_filter(np.r_[residuals, np.zeros(horizon)])
    ]
    psi = _invert_lag_polynomial(
        apply_arma_filter(np.eye(horizon)[0]), lags, diff_coefficients
    )
    observed = np.asarray(history[warm_up:])
    relative_errors = np.abs(residuals[observed != 0] / observed[observed != 0])
    n_params = 2 * len(lags) + 1
    return {
        "means": _invert_lag_polynomial(extended_diffs, lags, diff_coefficients)[
            -horizon:
        ],
        "margins": Z_SCORE_97_5 * np.sqrt(variance * np.cumsum(psi**2)),
        "ar_coefficient": ar[0],
        "mae": np.mean(np.abs(residuals)),
        "rmse": np.sqrt(variance),
        "mape": 100 * relative_errors.mean() if relative_errors.size else None,
        "aic": len(residuals)
        * (np.log(2 * np.pi * max(variance, np.finfo(float).eps)) + 1)
        + 2 * n_params,
    }


def _grid_search_coefficients(
    differenced: np.ndarray, lags: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Find the AR and MA coefficients that minimise the squared residuals, using a coarse-to-fine grid search."""
    n_coefficients = 2 * len(lags)
    radius = int(COARSE_GRID_SIZE ** (1 / n_coefficients)) // 2
    best = np.zeros(n_coefficients)
    step = COEFFICIENT_LIMIT / radius
    for _ in range(REFINEMENT_STEPS + 1 if differenced.any() else 0):
        offsets = (
            np.indices([2 * radius + 1] * n_coefficients).reshape(n_coefficients, -1)
            - radius
        )
        candidates = np.clip(
            best[:, None] + step * offsets, -COEFFICIENT_LIMIT, COEFFICIENT_LIMIT
        )
        ar, ma = np.split(candidates, 2)
        residuals = _invert_lag_polynomial(
            _apply_lag_polynomial(
                np.outer(differenced, np.ones(candidates.shape[1])), lags, -ar
            ),
            lags,
            ma,
        )
        best = candidates[:, np.argmin((residuals**2).sum(axis=0))]
        step = step / 2.5
        radius = 2
    return tuple(np.split(best, 2))


def _apply_lag_polynomial(
    series: np.ndarray, lags: Sequence[int], coefficients: Sequence
) -> np.ndarray:
    """Apply the factor (1 + c B^lag) for each lag, where B is the backshift operator and pre-sample values are 0."""
    result = series.copy()
    for lag, coefficient in zip(lags, coefficients):
        result[lag:] += coefficient * result[:-lag]
    return result


def _invert_lag_polynomial(
    series: np.ndarray, lags: Sequence[int], coefficients: Sequence
) -> np.ndarray:
    """Apply the inverse of `_apply_lag_polynomial`."""
    result = series.copy()
    for lag, coefficient in zip(lags, coefficients):
        for step in range(lag, len(result)):
            result[step] -= coefficient * result[step - lag]
    return result
