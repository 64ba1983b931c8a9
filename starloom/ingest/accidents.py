"""Incremental load of accident reports, deduplicating accidents and locations across overlapping batches."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.columns import create_literal_df
from starloom.operators.dimensions import with_surrogate_key
from starloom.plans.increments import IncrementalTable
from starloom.plans.warehouse import Warehouse
from starloom.sources.schemas import SCHEMAS

LOCATION_SCHEMA = "location_id bigint, location_name string"
FACT_SCHEMA = f"{SCHEMAS['accidents']}, location_id bigint, load_batch int"
INSERT_COUNTS_SCHEMA = "batch int, locations bigint, accidents bigint"


class InsertCounts(NamedTuple):
    """Number of rows inserted by one batch."""

    batch: int
    locations: int
    accidents: int


class AccidentStore:
    """Append-only location dimension and accident fact table. Existing rows and ids never change."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.locations = IncrementalTable(
            warehouse, "dim_location", StructType.fromDDL(LOCATION_SCHEMA)
        )
        self.accidents = IncrementalTable(
            warehouse, "fact_accident", StructType.fromDDL(FACT_SCHEMA)
        )

    def load(self, batch_id: int, reports_df: DataFrame) -> InsertCounts:
        """Insert a batch's new locations, then its new accidents. Idempotent, even after a partial load."""
        existing_df = self.locations.rows()
        new_locations_df = (
            reports_df.select("location_name")
            .distinct()
            .join(existing_df, "location_name", "left_anti")
        )
        inserted_locations_df = self.locations.append(
            with_surrogate_key(
                new_locations_df,
                ["location_name"],
                "location_id",
                start=existing_df.count() + 1,
            )
        )
        fact_df = reports_df.join(self.locations.rows(), "location_name").withColumn(
            "load_batch", F.lit(batch_id)
        )
        return InsertCounts(
            batch_id,
            inserted_locations_df.count(),
            self.accidents.append_unseen(fact_df, ["accident_id"]).count(),
        )

    def load_all(self, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
        """Load numbered batches sequentially, report their insert counts, and return all stored accidents."""
        counts = [self.load(batch_id, reports_df) for batch_id, reports_df in batches]
        self.locations.register()
        self.accidents.register()
        self.warehouse.report(
            "rows_inserted",
            create_literal_df(self.warehouse.spark, counts, INSERT_COUNTS_SCHEMA),
        )
        return self.accidents.rows()
