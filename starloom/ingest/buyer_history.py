"""SCD Type 2 buyer dimension, maintained from monthly extracts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.versioning import compute_scd2_changes
from starloom.plans.increments import LOAD_COLUMN, IncrementalTable
from starloom.plans.view import View
from starloom.plans.warehouse import Warehouse
from starloom.sources.schemas import SCHEMAS

VERSION_COLUMNS = "buyer_sk bigint, effective_date date, end_date date, is_current int, row_version int"

HISTORY_VIEW = View(
    "dim_buyer_history",
    "Every version of every buyer: the closed ones, and those opened and not closed since.",
    f"""
    WITH changes AS (SELECT * EXCEPT ({LOAD_COLUMN}) FROM {{buyer_version_changes}}),
    closed AS (SELECT * FROM changes WHERE is_current = 0)
    SELECT * FROM closed
    UNION ALL
    SELECT * FROM changes ANTI JOIN closed ON closed.buyer_sk = changes.buyer_sk WHERE is_current = 1
    """,
)


class LateExtractError(ValueError):
    """An extract arrived after a newer one was merged. Backfilling it would change keys that facts reference."""


class BuyerHistory:
    """SCD Type 2 change log. Each merge appends its new and expired versions as one load, keyed by extract date.

    The log is append-only, so an interrupted run loses no data, and the load ids track which extracts are merged.
    """

    def __init__(self, warehouse: Warehouse):
        fields = StructType.fromDDL(f"{SCHEMAS['buyers']}, {VERSION_COLUMNS}")
        schema = StructType([field for field in fields if field.name != "extract_date"])
        self.warehouse = warehouse
        self.changes = IncrementalTable(warehouse, "buyer_version_changes", schema)

    def rows(self) -> DataFrame:
        """Return all current and historical versions of every buyer."""
        committed_df = self.changes.rows().withColumn(LOAD_COLUMN, F.lit(None))
        return self.warehouse.spark.sql(
            HISTORY_VIEW.sql, buyer_version_changes=committed_df
        )

    def merge(self, extract_df: DataFrame, extract_date: datetime.date) -> None:
        """Merge one extract. Re-merging is a no-op; an out-of-order extract raises `LateExtractError`."""
        load_id = int(extract_date.strftime("%Y%m%d"))
        if self.changes.has_load(load_id):
            return
        if load_id < self.changes.last_load():
            raise LateExtractError(
                f"The extract of {extract_date} is older than the last one merged. "
                "Merge all extracts into a new warehouse to include it."
            )
        deduped_df = deduplicate_by_key(extract_df.drop("extract_date"), ["buyer_id"])
        current_df = self.rows().filter("is_current = 1")
        first_effective = F.col("first_purchase_date")
        changes_df = compute_scd2_changes(
            current_df,
            deduped_df,
            "buyer_id",
            "buyer_sk",
            extract_date,
            first_effective,
        )
        self.changes.write(load_id, changes_df)

    def merge_all(self, buyers_df: DataFrame) -> DataFrame:
        """Merge all extracts in date order, publish the result as `dim_buyer_history`, and return it."""
        for (extract_date,) in sorted(
            buyers_df.select("extract_date").distinct().collect()
        ):
            self.merge(
                buyers_df.filter(F.col("extract_date") == extract_date), extract_date
            )
        if self.changes.last_load():
            self.changes.register()
            self.warehouse.publish(HISTORY_VIEW)
        return self.rows()
