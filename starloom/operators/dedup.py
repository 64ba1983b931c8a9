"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnLike


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key in the given order. Tied rows should be exact duplicates.

    Spark applies the row number filter both before and after the shuffle, so each task shuffles at most one row
    per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Unlike `distinct`, this lets Spark prune columns that are not used downstream.
    """
    return first_per_key(df, keys, keys)
