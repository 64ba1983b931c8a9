"""Missing value imputation, outlier handling and other data cleaning operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import classify
from starloom.functions.numbers import rounded_quotient
from starloom.operators.joins import global_aggregate
from starloom.operators.quantiles import exact_medians


def impute_median(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast each column to the given type and fill its nulls with its exact median.

    For integer and decimal types, the median is rounded half-up to the type's scale.
    """
    medians = exact_medians(df, list(column_types))

    def impute_column(name: str, data_type: str) -> Column:
        median = F.lit(medians[name])
        fill_value = F.round(median) if data_type in ("int", "bigint") else median
        return F.coalesce(F.col(name).cast(data_type), fill_value.cast(data_type))

    return df.withColumns(
        {
            name: impute_column(name, data_type)
            for name, data_type in column_types.items()
        }
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's most frequent non-null value, using the smallest on ties. All-null columns are omitted."""
    unpivoted_df = df.unpivot([], list(columns), "name", "label").filter(
        "label IS NOT NULL"
    )
    counts = unpivoted_df.groupBy("name", "label").count()
    return dict(
        counts.groupBy("name")
        .agg(F.min_by("label", F.struct(-F.col("count"), "label")))
        .collect()
    )


def impute_mode(
    df: DataFrame, columns: Sequence[str], learned_from: DataFrame | None = None
) -> DataFrame:
    """Fill nulls in string columns with the mode, computed from `learned_from` if given and `df` otherwise."""
    modes = compute_modes(df if learned_from is None else learned_from, columns)
    return df.withColumns(
        {name: F.coalesce(name, F.lit(mode)) for name, mode in modes.items()}
    )


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in an integer column with its mean, rounded half to even."""
    mean = global_aggregate(
        df,
        rounded_quotient(F.sum(column), F.count(column)).cast(
            df.schema[column].dataType
        ),
    )
    return df.withColumn(column, F.coalesce(column, mean))


def range_status(column: str, bounds: Mapping[str, tuple[float, float]]) -> Column:
    """Return 'ok' for values within the column's inclusive bounds, 'missing' for nulls and 'out_of_range' otherwise."""
    value = F.col(column)
    return classify(
        [(value.isNull(), "missing"), (value.between(*bounds[column]), "ok")],
        "out_of_range",
    )


def nullify_outliers(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Replace out-of-bounds values with null."""
    return df.withColumns(
        {
            name: F.when(F.col(name).between(*limits), F.col(name))
            for name, limits in bounds.items()
        }
    )


def impute_outliers(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Replace missing and out-of-bounds values with the median of the in-bounds values."""
    return impute_median(nullify_outliers(df, bounds), dict.fromkeys(bounds, "double"))


def resolve_end_time(start: Column, end: Column, *activity_times: Column) -> Column:
    """Return the recorded end time, falling back to the latest activity time. The result is never before `start`."""
    return F.greatest(start, F.coalesce(end, F.greatest(start, *activity_times)))


def filter_trailing_period(
    df: DataFrame, timestamp_col: str, start_date_fn: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows on or after `start_date_fn(latest date in the data)`, so results do not depend on the run date."""
    start = start_date_fn(F.max(timestamp_col).cast("date")).cast(
        df.schema[timestamp_col].dataType
    )
    return df.filter(F.col(timestamp_col) >= global_aggregate(df, start))
