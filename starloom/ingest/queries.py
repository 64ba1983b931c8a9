"""Entry points that audit, clean and version the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import flag
from starloom.ingest.buyer_history import BuyerHistory
from starloom.operators.cleaning import impute_median, impute_mode
from starloom.operators.profiling import (
    find_column_conflicts,
    profile,
    count_duplicate_rows,
)
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpoint
from starloom.sources.tables import Sources

MANIFEST_TABLES = (
    "patients",
    "admissions",
    "vitals",
    "sensor_readings",
    "accidents",
    "employees",
)
IMPUTED_NUMERIC_COLUMNS = ("quantity", "sales_amount", "freight")
IMPUTED_CATEGORICAL_COLUMNS = ("payment_method", "territory", "order_status")


def source_manifest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate that every source in the manifest exists, and report its row, column and duplicate counts."""
    sources = Sources(spark, source_dir)
    sources.require(*MANIFEST_TABLES)
    return count_duplicate_rows(
        {name: sources.as_delivered(name) for name in MANIFEST_TABLES}
    )


def order_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the raw order lines: type, null and distinct counts, a sample, and duplicate rows."""
    return profile(Sources(spark, source_dir).as_delivered("order_lines"))


def gender_column_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate self-reported gender against the legacy system's value, and count the conflicts."""
    crosstab_df = find_column_conflicts(
        Sources(spark, source_dir)["employees"],
        "gender",
        "gender_legacy",
        ("Male", "Female"),
    )
    return crosstab_df.withColumnRenamed("row_count", "headcount")


def median_mode_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate order lines, then impute numeric columns with the median and categorical columns with the mode."""
    imputed_cols = (*IMPUTED_NUMERIC_COLUMNS, *IMPUTED_CATEGORICAL_COLUMNS)
    null_count = sum(flag(F.col(name).isNull()) for name in imputed_cols)
    lines_df = (
        Sources(spark, source_dir)
        .distinct("order_lines")
        .select("sale_id", *imputed_cols, null_count.alias("gaps"))
    )
    imputed_df = impute_mode(
        impute_median(
            checkpoint(lines_df), dict.fromkeys(IMPUTED_NUMERIC_COLUMNS, "double")
        ),
        IMPUTED_CATEGORICAL_COLUMNS,
    )
    return imputed_df.withColumn("filled_cells", F.col("gaps") - null_count).drop(
        "gaps"
    )


def buyer_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the monthly buyer extracts in date order into an SCD Type 2 dimension, and return its full history."""
    history_df = BuyerHistory(Warehouse.for_increments(spark, "buyers")).merge_all(
        Sources(spark, source_dir)["buyers"]
    )
    tracked_exprs = [
        "marital_status",
        "CAST(yearly_income AS DECIMAL(18, 2))",
        "occupation",
        "city",
        "territory",
    ]
    validity_cols = ["effective_date", "end_date", "is_current"]
    return history_df.selectExpr(
        "buyer_id", "row_version", "buyer_sk", *tracked_exprs, *validity_cols
    )
