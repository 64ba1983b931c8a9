"""Streaming jobs that each maintain one warehouse table, using the same business rules as the batch marts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import hour_start
from starloom.functions.numbers import ratio, total
from starloom.marts.hospital.vitals import parse_readings
from starloom.marts.revenue.sales import compute_sale_amounts
from starloom.operators.dedup import deduplicate_by_key
from starloom.plans.increments import LOAD_COLUMN
from starloom.plans.warehouse import Warehouse
from starloom.sources.schemas import SCHEMAS
from starloom.streaming.sinks import (
    PERIOD_COLUMN,
    RANGE_COLUMN,
    DeduplicatingSink,
    AggregateUpsertSink,
)


class StreamJob(ABC):
    """Streams from a landing directory. Checkpoints are stored in the warehouse, so a new job can resume from them."""

    source: ClassVar[str]
    table: ClassVar[str]

    def __init__(
        self, landing_dir: str, warehouse: Warehouse, files_per_batch: int | None = None
    ):
        self.landing = landing_dir
        self.warehouse = warehouse
        self.files_per_batch = files_per_batch

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Replaying the latest batch must be idempotent."""

    def rows(self) -> DataFrame:
        """Return the current table, refreshing the cached file listing because another session writes the batches."""
        return self.warehouse.refreshed(self.table).drop(
            LOAD_COLUMN, PERIOD_COLUMN, RANGE_COLUMN
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.source])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        writer = (
            reader.parquet(self.landing)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.start(
            checkpointLocation=self.warehouse.path(f"_progress/{self.table}")
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.rows()


class SensorHourly(StreamJob):
    """Aggregates traffic metrics by location and hour, including all late-arriving readings."""

    source = "sensor_readings"
    table = "sensor_hourly"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's hourly aggregates. Averages cannot be merged, so speed is stored as a sum and count."""
        hourly_df = batch_df.groupBy(
            "location_name", hour_start("date_time").alias("hour_start")
        ).agg(
            F.count("*").alias("readings"),
            total("vehicle_count").alias("total_vehicles"),
            F.max("vehicle_count").alias("peak_vehicles"),
            total("average_speed").alias("speed_sum"),
            F.count("average_speed").alias("speed_count"),
            F.count_if(F.col("congestion_level") == "High").alias("high_readings"),
        )
        key_columns = hourly_df.columns[:2]
        measures = hourly_df.columns[2:]
        merge_functions = dict.fromkeys(measures, F.sum) | {"peak_vehicles": F.max}
        AggregateUpsertSink(
            self.warehouse, self.table, key_columns, "hour_start", merge_functions
        ).add(hourly_df, batch_id)

    def rows(self) -> DataFrame:
        """Return the hourly table with average speed computed from the stored sum and count."""
        volume_columns = ["readings", "total_vehicles", "peak_vehicles"]
        avg_speed = ratio("speed_sum", "speed_count").alias("avg_speed")
        return (
            super()
            .rows()
            .select(
                "location_name",
                "hour_start",
                *volume_columns,
                avg_speed,
                "high_readings",
            )
        )


class VitalTriage(StreamJob):
    """Stores deduplicated vital sign readings with parsed blood pressure, anomaly flag and triage level."""

    source = "vitals"
    table = "vital_triage"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch by `vital_id` and append the new readings."""
        readings_df = parse_readings(deduplicate_by_key(batch_df, ["vital_id"])).select(
            "vital_id",
            "admission_id",
            "recorded_time",
            "systolic_bp",
            "diastolic_bp",
            "anomaly_flag",
            "triage",
        )
        DeduplicatingSink(self.warehouse, self.table, "vital_id").add(
            readings_df, batch_df, batch_id
        )


class DailyRevenue(StreamJob):
    """Aggregates net revenue by store and day. Each sale is counted once, on its sale date, even if it arrives late."""

    source = "order_lines"
    table = "daily_revenue"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch's new sales and upsert their daily aggregates."""
        sales_df = compute_sale_amounts(batch_df.dropna(subset="order_time"))
        sales_df = sales_df.select(
            "sale_id", "store_id", "sale_date", "quantity", "discount", "net"
        )
        new_sales_df = DeduplicatingSink(
            self.warehouse, "counted_sales", "sale_id"
        ).add(sales_df, batch_df, batch_id)
        daily_df = new_sales_df.groupBy("store_id", "sale_date").agg(
            F.count("*").alias("sale_count"),
            total("quantity").alias("units"),
            total("discount").alias("total_discount"),
            total("net").alias("net_revenue"),
        )
        key_columns = daily_df.columns[:2]
        measures = daily_df.columns[2:]
        AggregateUpsertSink(
            self.warehouse,
            self.table,
            key_columns,
            "sale_date",
            dict.fromkeys(measures, F.sum),
        ).add(daily_df, batch_id)
