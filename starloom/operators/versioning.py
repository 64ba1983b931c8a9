"""Type 2 slowly changing dimensions (SCD2): a change expires the current row and inserts a new version."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import with_row_number

OPEN_END_DATE = datetime.date(9999, 12, 31)


def as_current_version(
    df: DataFrame, effective: Column, version: Column | None = None
) -> DataFrame:
    """Add the SCD2 columns that mark rows as current from the `effective` date. The version defaults to 1."""
    return df.withColumns(
        {
            "effective_date": effective,
            "end_date": F.lit(OPEN_END_DATE),
            "is_current": F.lit(1),
            "row_version": F.lit(1) if version is None else version,
        }
    )


def compute_scd2_changes(
    current_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    as_of: datetime.date,
    initial_effective_date: Column,
) -> DataFrame:
    """Return the new row versions from `source_df` and the expired rows they replace in `current_df`.

    `source_df` must have one row per natural key. A record has changed when any source column differs from its
    current row, using null-safe equality. Records missing from the source are left unchanged.

    New records are effective from `initial_effective_date` (or `as_of` if it is null), and changed records from
    `as_of`. Inserted rows get the next surrogate keys; existing keys never change.
    """
    attributes = F.struct(*(name for name in source_df.columns if name != natural_key))
    existing_df = current_df.select(
        natural_key, "row_version", attributes.alias("_known")
    )
    changed_df = source_df.join(existing_df, natural_key, "left").filter(
        ~attributes.eqNullSafe(F.col("_known"))
    )
    is_new = F.col("row_version").isNull()
    inserts_df = as_current_version(
        changed_df.drop("_known"),
        effective=F.coalesce(F.when(is_new, initial_effective_date), F.lit(as_of)),
        version=F.coalesce("row_version", F.lit(0)) + 1,
    )
    max_key = current_df.agg(F.max(surrogate_key)).first()[0] or 0
    inserts_df = with_row_number(inserts_df, [natural_key], surrogate_key, max_key + 1)
    expired_df = current_df.join(inserts_df, natural_key, "left_semi")
    return expired_df.withColumns(
        {"end_date": F.lit(as_of), "is_current": F.lit(0)}
    ).unionByName(inserts_df)
