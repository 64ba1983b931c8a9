"""Least-squares regression of a daily series on its time index, weekday and month."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import ratio
from starloom.operators.statistics import zero_if_constant
from starloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PREDICTORS = ("position", "weekday", "month")
# Singular values below this fraction of the largest are floating-point noise from collinear predictors.
COLLINEARITY_TOLERANCE = 1e-13


def _solve_normal_equations(moments: pa.Array) -> pa.Array:
    """Solve each series' normal equations, given as a row-major augmented matrix (right-hand side last)."""
    n_predictors = len(PREDICTORS)
    systems = moments.flatten().to_numpy().reshape(-1, n_predictors, n_predictors + 1)
    slopes = (
        np.linalg.pinv(
            systems[:, :, :n_predictors], COLLINEARITY_TOLERANCE, hermitian=True
        )
        @ systems[:, :, n_predictors:]
    )
    return pa.FixedSizeListArray.from_arrays(slopes.ravel(), n_predictors).cast(
        pa.list_(pa.float64())
    )


def _predict(position: Column, day: Column) -> Column:
    terms = zip(PREDICTORS, (position, F.weekday(day), F.month(day)))
    return sum(
        (F.col(f"slope_{name}") * value for name, value in terms), F.col("intercept")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def forecast(
    series_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value_col: str,
    horizon: int,
) -> DataFrame:
    """Fit each key's series (one row per day) and forecast the next `horizon` days.

    Returns one row per key: `observations`, `mean`, `intercept`, `slope_<predictor>`, the in-sample `mae`, `rmse`
    and `r_squared`, a `forecast` array of (day, prediction) with negatives clipped to 0, and `forecast_total`.
    If the system is rank-deficient, as in very short series, the minimum-norm solution is used.
    Each key's window partition and collected array are bounded by the date range, regardless of fact table size.
    """
    features_df = series_df.select(
        *key_cols,
        F.col(date_col).alias("day"),
        F.col(value_col).cast("double").alias("y"),
        (
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(date_col)) - 1
        ).alias("position"),
        F.weekday(date_col).alias("weekday"),
        F.month(date_col).alias("month"),
    )
    moments_df = features_df.groupBy(*key_cols).agg(
        F.count("*").cast("int").alias("observations"),
        F.max("day").alias("last_day"),
        F.avg("y").alias("mean"),
        zero_if_constant(F.var_pop, F.col("y")).alias("variance"),
        *(F.avg(name).alias(f"mean_{name}") for name in PREDICTORS),
        *(F.covar_pop(name, "y").alias(f"shared_{name}") for name in PREDICTORS),
        F.array(
            [
                F.covar_pop(*sorted((a, b)))
                for a in PREDICTORS
                for b in (*PREDICTORS, "y")
            ]
        ).alias("equations"),
        F.collect_list(F.struct("position", "day", "y")).alias("days"),
    )
    solved_df = moments_df.filter("observations > 0").withColumn(
        "slopes", F.arrow_udf(_solve_normal_equations, "array<double>")("equations")
    )
    slopes = {name: F.col("slopes")[index] for index, name in enumerate(PREDICTORS)}
    model_df = solved_df.withColumns(
        {
            **{f"slope_{name}": slope for name, slope in slopes.items()},
            "intercept": F.col("mean")
            - sum(slope * F.col(f"mean_{name}") for name, slope in slopes.items()),
            "r_squared": ratio(
                sum(slope * F.col(f"shared_{name}") for name, slope in slopes.items()),
                "variance",
            ),
        }
    )

    def forecast_step(step: Column) -> Column:
        forecast_date = F.date_add("last_day", step)
        prediction = F.greatest(
            _predict(F.col("observations") - 1 + step, forecast_date), F.lit(0.0)
        )
        return F.struct(forecast_date.alias("day"), prediction.alias("prediction"))

    abs_errors = F.transform(
        "days",
        lambda point: F.abs(point["y"] - _predict(point["position"], point["day"])),
    )
    return model_df.withColumn(
        "forecast", F.transform(F.sequence(F.lit(1), F.lit(horizon)), forecast_step)
    ).select(
        *key_cols,
        "observations",
        "mean",
        "intercept",
        *(f"slope_{name}" for name in PREDICTORS),
        ratio(_array_sum(abs_errors), "observations").alias("mae"),
        F.sqrt(
            ratio(
                _array_sum(F.transform(abs_errors, lambda error: error * error)),
                "observations",
            )
        ).alias("rmse"),
        "r_squared",
        "forecast",
        _array_sum(F.col("forecast.prediction")).alias("forecast_total"),
    )
