"""Builders for date dimensions and dimension tables with surrogate keys."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnLike
from starloom.functions.dates import calendar_attributes
from starloom.operators.ordering import with_row_number


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[ColumnLike], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key column, assigned in natural key order. The natural key must be unique."""
    return with_row_number(df, natural_key, key_col, start).select(key_col, *df.columns)


def get_distinct_members(*facts: DataFrame) -> DataFrame:
    """Return the distinct rows of one or more DataFrames with the same schema, excluding all-null rows."""
    return reduce(DataFrame.union, facts).dropna("all").distinct()


def build_dimension(
    fact: DataFrame, natural_key: str, key_col: str, *, first_seen_by: str | None = None
) -> DataFrame:
    """Assign surrogate keys to a column's distinct non-null values, in sorted order or by first appearance."""
    if first_seen_by is None:
        return with_surrogate_key(
            get_distinct_members(fact.select(natural_key)), [natural_key], key_col
        )
    members = (
        fact.dropna(subset=natural_key)
        .groupBy(natural_key)
        .agg(F.min(first_seen_by).alias("_first_seen"))
    )
    return with_surrogate_key(members, ["_first_seen", natural_key], key_col).drop(
        "_first_seen"
    )


def get_distinct_dates(*dfs: DataFrame) -> DataFrame:
    """Return the distinct dates in any column of the given DataFrames as `full_date`."""
    date_dfs = (
        df.select(F.explode(F.array([F.col(name).cast("date") for name in df.columns])))
        for df in dfs
    )
    return get_distinct_members(*date_dfs).toDF("full_date")


def build_observed_calendar(*dfs: DataFrame) -> DataFrame:
    """Build a date dimension from the dates that occur in any column of the given DataFrames."""
    return get_distinct_dates(*dfs).withColumns(calendar_attributes("full_date"))


def build_dense_calendar(
    df: DataFrame,
    timestamp_col: str,
    min_range: tuple[datetime.date | None, datetime.date | None] = (None, None),
) -> DataFrame:
    """Build a date dimension with every day in the column's date range, extended to cover `min_range`."""
    date = F.col(timestamp_col).cast("date")
    start, end = (F.lit(bound).cast("date") for bound in min_range)
    range_df = df.agg(
        F.sequence(F.least(F.min(date), start), F.greatest(F.max(date), end)).alias(
            "days"
        )
    )
    return range_df.select(F.explode("days").alias("full_date")).withColumns(
        calendar_attributes("full_date")
    )
