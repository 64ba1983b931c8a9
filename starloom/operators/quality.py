"""Data quality checks.

Each check returns a DataFrame of (check_name, issue_count). `quality_report` unions them and adds a status.
A failed check is only reported; it raises an error only if the job passes it to `require`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnLike, column
from starloom.functions.bands import classify, map_values
from starloom.functions.numbers import MONEY_TOTAL_TYPE, flag, total
from starloom.operators.joins import drill_across, global_aggregate


class DataQualityError(Exception):
    """Raised when a required data quality check fails."""


def is_blank(value: ColumnLike) -> Column:
    """Return true if the value is null or an empty string."""
    return F.coalesce(column(value) == "", F.lit(True))


def is_out_of_range(
    value: ColumnLike, lower_bound: float, upper_bound: float
) -> Column:
    """Return true if the value is outside the inclusive bounds. Nulls are not flagged."""
    return ~column(value).between(lower_bound, upper_bound)


def violates_pattern(value: ColumnLike, pattern: str) -> Column:
    """Return true if the value does not fully match the regex. Nulls are not flagged."""
    return ~column(value).rlike(rf"\A(?:{pattern})\z")


def build_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Build a completeness rule named `null_<column>` for each column."""
    return {f"null_{name}": F.col(name).isNull() for name in columns}


def check_aggregates(df: DataFrame, issue_counts: Mapping[str, Column]) -> DataFrame:
    """Evaluate checks defined as aggregate expressions in a single pass over the table."""
    counts_df = df.agg(
        *(count.cast("bigint").alias(name) for name, count in issue_counts.items())
    )
    return counts_df.unpivot([], list(issue_counts), "check_name", "issue_count")


def check_rows(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named violation condition."""
    return check_aggregates(
        df, {name: F.count_if(violation) for name, violation in violations.items()}
    )


def check_unique(name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicate rows per key, excluding the first occurrence. Rows with a null key column are ignored."""
    return check_aggregates(
        df.dropna(subset=list(key_cols)).groupBy(*key_cols).count(),
        {name: total(F.col("count") - 1)},
    )


def check_foreign_key(
    name: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    *,
    nulls_pass: bool = True,
    count_keys: bool = False,
) -> DataFrame:
    """Count orphaned child rows, or their distinct keys if `count_keys` is set."""
    child_keys_df = (
        (child_df.dropna(subset=join_key) if nulls_pass else child_df)
        .groupBy(join_key)
        .count()
    )
    orphans_df = child_keys_df.join(
        parent_df.select(join_key).distinct(), join_key, "left_anti"
    )
    return check_aggregates(
        orphans_df, {name: F.count("*") if count_keys else total("count")}
    )


def check_totals_match(
    name: str,
    headers_df: DataFrame,
    lines_df: DataFrame,
    column_mapping: Mapping[str, str],
    tolerance: int = 1,
) -> DataFrame:
    """Report one issue if any header column total differs from its line column total by at least `tolerance`."""
    diffs = [
        F.abs(total(header) - global_aggregate(lines_df, total(line)))
        for header, line in column_mapping.items()
    ]
    return check_aggregates(
        headers_df, {name: flag(F.array_max(F.array(*diffs)) >= tolerance)}
    )


def check_not_empty(name: str, tables: Sequence[DataFrame]) -> DataFrame:
    """Count the tables that are empty."""
    non_empty_df = reduce(
        DataFrame.union, (df.select(F.lit(1)).limit(1) for df in tables)
    )
    return check_aggregates(non_empty_df, {name: len(tables) - F.count("*")})


def quality_report(
    *checks: DataFrame, severities: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the check results and add a PASS or FAIL status, plus a severity if `severities` is given."""
    report_df = reduce(
        DataFrame.union, (check.select("check_name", "issue_count") for check in checks)
    )
    if severities:
        report_df = report_df.withColumn(
            "severity", map_values("check_name", severities)
        )
    return report_df.withColumn(
        "status", F.when(F.col("issue_count") == 0, "PASS").otherwise("FAIL")
    )


def summarize_quality_report(report_df: DataFrame) -> DataFrame:
    """Count the total, passed and failed checks in a quality report."""
    return report_df.selectExpr(
        "count(*) AS checks",
        "count_if(status = 'PASS') AS passed",
        "count_if(status = 'FAIL') AS failed",
    )


def require(*checks: DataFrame) -> None:
    """Raise `DataQualityError` if any check fails."""
    failed_checks = quality_report(*checks).filter("status = 'FAIL'").collect()
    if failed_checks:
        raise DataQualityError(
            ", ".join(f"{row.check_name}: {row.issue_count}" for row in failed_checks)
        )


def reconcile(
    headers_df: DataFrame,
    lines_df: DataFrame,
    join_key: str,
    amount_col: str,
    tolerance: int = 1,
) -> DataFrame:
    """Compare each header amount with the sum of its line amounts, keeping unmatched keys from both sides."""
    line_totals_df = lines_df.groupBy(join_key).agg(
        F.sum(amount_col).alias("line_total"), F.count("*").alias("line_count")
    )
    joined_df = drill_across(
        [
            headers_df.select(join_key, F.col(amount_col).alias("header_total")),
            line_totals_df,
        ],
        [join_key],
    )
    header_total = F.col("header_total").cast(MONEY_TOTAL_TYPE)
    line_total = F.col("line_total").cast(MONEY_TOTAL_TYPE)
    difference = F.coalesce(header_total, F.lit(0)) - F.coalesce(line_total, F.lit(0))
    status_rules = [
        (header_total.isNull(), "no_header"),
        (F.col("line_count").isNull(), "no_lines"),
        (F.abs(difference) < tolerance, "match"),
    ]
    return joined_df.select(
        join_key,
        header_total,
        line_total,
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
        classify(status_rules, "mismatch").alias("status"),
    )
