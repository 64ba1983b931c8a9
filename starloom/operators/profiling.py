"""Data profiling for raw tables, run before cleaning and validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.functions.numbers import percent, total
from starloom.operators.columns import create_literal_df
from starloom.operators.joins import global_aggregate, union_tagged


def _row_counts(df: DataFrame) -> DataFrame:
    """Return one row with the total and distinct row counts, comparing all columns."""
    occurrences_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return occurrences_df.agg(
        total("_copies").alias("raw_rows"), F.count("*").alias("distinct_rows")
    )


def count_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, column, distinct row and duplicate row counts for each table."""
    counts_df = union_tagged(
        {name: _row_counts(df) for name, df in tables.items()}, "table_name"
    )
    return counts_df.select(
        "table_name",
        "raw_rows",
        map_values(
            "table_name", {name: len(df.columns) for name, df in tables.items()}
        ).alias("column_count"),
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
    )


def _compute_column_stats(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Compute the row, null and distinct counts and a sample value for the columns at `indices`.

    The columns must all have the same data type.
    """
    values_df = df.select(
        F.posexplode(F.array([df.columns[idx] for idx in indices])).alias(
            "index", "value"
        )
    )
    return (
        values_df.groupBy("index", "value")
        .count()
        .groupBy(F.get(F.lit(list(indices)), "index").alias("slot"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("sample_value"),
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count, exact distinct count and sample value, plus table row counts.

    Columns of the same type are aggregated together, so each is read once and values need no cast to string.
    """
    column_info = [
        (idx, name, data_type) for idx, (name, data_type) in enumerate(df.dtypes)
    ]
    indices_by_type = defaultdict(list)
    for idx, _, data_type in column_info:
        indices_by_type[data_type].append(idx)
    stats_df = reduce(
        DataFrame.union,
        (_compute_column_stats(df, indices) for indices in indices_by_type.values()),
    )
    return (
        create_literal_df(
            df.sparkSession,
            column_info,
            "slot int, column_name string, data_type string",
        )
        .join(stats_df, "slot", "left")
        .fillna(0)
        .select(
            "column_name",
            "data_type",
            "row_count",
            _row_counts(df)
            .selectExpr("raw_rows - distinct_rows")
            .scalar()
            .alias("duplicate_rows"),
            "null_count",
            percent("null_count", "row_count").alias("null_pct"),
            "distinct_count",
            "sample_value",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column. Much cheaper than `profile` because no input rows are shuffled."""
    counts_df = df.selectExpr(
        *(f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns)
    )
    return counts_df.unpivot([], df.columns, "column_name", "null_count")


def profile_value_domains(
    df: DataFrame, columns: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return each column's distinct values, including null, with their frequency and first and last seen times."""
    return (
        df.unpivot(timestamp_col, list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(
            F.count("*").alias("row_count"),
            percent(F.count("*"), global_aggregate(df, F.count("*"))).alias(
                "share_pct"
            ),
            F.min(timestamp_col).alias("first_seen"),
            F.max(timestamp_col).alias("last_seen"),
        )
    )


def find_column_conflicts(
    df: DataFrame, reference_col: str, other_col: str, shared_values: Sequence[str]
) -> DataFrame:
    """Cross-tabulate two columns that should agree and count their conflicts.

    A row conflicts when the columns differ and the reference value is in `shared_values`, the values that
    both columns can represent.
    """
    is_conflict = F.col(reference_col).isin(*shared_values) & ~F.col(
        reference_col
    ).eqNullSafe(F.col(other_col))
    return df.groupBy(reference_col, other_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_conflict).alias("conflicts"),
        global_aggregate(df, F.count_if(is_conflict)).alias("total_conflicts"),
    )
