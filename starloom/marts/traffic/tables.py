"""The traffic star schema: two fact tables with conformed location and time dimensions."""

from __future__ import annotations

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes
from starloom.marts.traffic import features, views
from starloom.operators import quality
from starloom.operators.dimensions import build_dimension, get_distinct_members
from starloom.operators.joins import union_tagged
from starloom.operators.profiling import null_counts, count_duplicate_rows
from starloom.plans.mart import Mart, partitioned_table, report, table
from starloom.plans.view import get_module_views


def _time_key_columns() -> dict[str, Column]:
    """Return `time_id` and `year`. The key is epoch microseconds, so fact tables can derive it without a join."""
    since_epoch = F.col("date_time") - F.lit("1970-01-01").cast("timestamp_ntz")
    return {
        "time_id": (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint"),
        "year": F.year("date_time"),
    }


class TrafficMart(Mart):
    """Data mart of sensor readings and accident reports. Only accident reports are deduplicated."""

    name = "traffic"
    source_names = ("sensor_readings", "accidents")
    views = get_module_views(views)
    shortcuts = {"vw_readings": "readings", "vw_accidents": "accidents"}

    @cached_property
    def readings(self) -> DataFrame:
        """All sensor readings with congestion features."""
        return features.score_readings(self.sources["sensor_readings"])

    @cached_property
    def accidents(self) -> DataFrame:
        """Deduplicated accidents with risk features."""
        return features.score_accidents(self.sources.distinct("accidents"))

    @cached_property
    def _raw(self) -> dict[str, DataFrame]:
        return {name: self.sources[name] for name in self.source_names}

    @report
    def source_nulls(self) -> DataFrame:
        """Null counts per source column."""
        return union_tagged(
            {name: null_counts(df) for name, df in self._raw.items()}, "table_name"
        )

    @report
    def source_repeats(self) -> DataFrame:
        """Duplicate row counts per source table."""
        return count_duplicate_rows(self._raw)

    @report
    def source_spans(self) -> DataFrame:
        """Earliest and latest timestamp per source table."""
        range_exprs = ("min(date_time) AS first_seen", "max(date_time) AS last_seen")
        return union_tagged(
            {name: df.selectExpr(*range_exprs) for name, df in self._raw.items()},
            "table_name",
        )

    @report
    def source_checks(self) -> DataFrame:
        """Consistency check results for accident records. Failing rows are still loaded into the fact table."""
        rules = {
            "fatal_without_casualties": F.expr(
                "accident_severity = 'Fatal' AND casualties = 0"
            )
        }
        return quality.quality_report(
            quality.check_rows(self.sources["accidents"], rules)
        )

    @table
    def dim_location(self) -> DataFrame:
        """Location dimension with one row per distinct location across both sources."""
        locations_df = get_distinct_members(
            *(df.select("location_name") for df in self._raw.values())
        )
        return build_dimension(locations_df, "location_name", "location_id").withColumn(
            "zone_type", features.zone_type()
        )

    @table
    def dim_time(self) -> DataFrame:
        """Time dimension with one row per distinct timestamp across both sources."""
        timestamps_df = get_distinct_members(
            *(df.select("date_time") for df in self._raw.values())
        )
        time_columns = {
            **_time_key_columns(),
            **calendar_attributes(F.col("date_time").cast("date")),
        }
        return features.with_time_of_day(timestamps_df.withColumns(time_columns))

    @table
    def dim_vehicle(self) -> DataFrame:
        """Vehicle dimension with one row per vehicle type, including its class."""
        vehicles_df = build_dimension(
            self.sources["accidents"], "vehicle_type", "vehicle_id"
        )
        return vehicles_df.withColumn("vehicle_class", features.vehicle_class())

    @table
    def dim_weather(self) -> DataFrame:
        """Weather dimension with one row per weather condition."""
        weather_df = build_dimension(
            self.sources["accidents"], "weather_condition", "weather_id"
        )
        return weather_df.withColumn("is_adverse", features.adverse_weather())

    def _keyed(self, scored_df: DataFrame) -> DataFrame:
        joined_df = scored_df.join(
            self.dim_location.select("location_name", "location_id"), "location_name"
        )
        return joined_df.drop("location_name", "zone_type").withColumns(
            _time_key_columns()
        )

    @partitioned_table("year")
    def fact_traffic(self) -> DataFrame:
        """Fact table with one row per sensor reading."""
        return self._keyed(self.readings)

    @partitioned_table("year")
    def fact_accident(self) -> DataFrame:
        """Fact table with one row per accident."""
        return (
            self._keyed(self.accidents)
            .join(self.dim_vehicle.drop("vehicle_class"), "vehicle_type", "left")
            .join(self.dim_weather.drop("is_adverse"), "weather_condition", "left")
            .drop("vehicle_type", "weather_condition")
        )

    def load(self) -> Self:
        """Load the tables and publish the views, then store the KPI and vehicle risk reports."""
        super().load()
        self.store_reports(
            [views.TRAFFIC_KPIS, views.ACCIDENT_KPIS, views.VEHICLE_RISK]
        )
        return self
