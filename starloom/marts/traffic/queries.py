"""Entry points of the traffic mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.marts.traffic import severity_model, views
from starloom.marts.traffic.findings import get_highest_risk_findings
from starloom.marts.traffic.tables import TrafficMart
from starloom.operators.joins import union_tagged
from starloom.operators.profiling import profile_value_domains
from starloom.sources.tables import Sources

LABEL_COLUMNS = {
    "sensor_readings": ("location_name", "congestion_level"),
    "accidents": (
        "location_name",
        "weather_condition",
        "road_condition",
        "vehicle_type",
        "accident_severity",
        "traffic_density",
    ),
}


def traffic_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run source quality checks, load the star schema, publish the views and return the location summary."""
    return (
        TrafficMart.stored(spark, source_dir)
        .load()
        .warehouse.table(views.LOCATION_SUMMARY.name)
    )


def traffic_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the frequency and time range of each categorical value to surface inconsistent spellings."""
    sources = Sources(spark, source_dir)
    domains = {
        name: profile_value_domains(sources[name], columns, "date_time")
        for name, columns in LABEL_COLUMNS.items()
    }
    return union_tagged(domains, "table_name")


def sensor_congestion_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the congestion index, speed and volume bands, and time-of-day bucket for each reading."""
    feature_columns = [
        "congestion_index",
        "speed_category",
        "volume_band",
        "level_number",
        "time_of_day",
        "is_peak_hour",
    ]
    return TrafficMart.over(spark, source_dir).readings.select(
        "sensor_id", "location_name", "date_time", *feature_columns
    )


def accident_risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the risk score, hazard level, vehicle class and condition flags for each accident."""
    feature_columns = ["severity_score", "risk_score", "hazard_level", "vehicle_class"]
    flag_columns = ["adverse_weather", "hazardous_road", "is_fatal_or_severe"]
    return TrafficMart.over(spark, source_dir).accidents.select(
        "accident_id", *feature_columns, *flag_columns
    )


def traffic_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate volume, speed and congestion by location."""
    return TrafficMart.over(spark, source_dir).read(views.LOCATION_TRAFFIC)


def congestion_level_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of congestion levels for each location."""
    return TrafficMart.over(spark, source_dir).read(views.CONGESTION_MIX)


def congestion_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate congestion by location and time of day."""
    return TrafficMart.over(spark, source_dir).read(views.HOTSPOTS).drop("is_peak_hour")


def peak_hour_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate congestion by location for the morning and evening peaks."""
    mart = TrafficMart.over(spark, source_dir)
    return mart.read(
        views.HOTSPOTS, vw_readings=mart.readings.filter("is_peak_hour = 1")
    ).drop("is_peak_hour")


def traffic_time_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate traffic and accident metrics at the hour-of-day, weekday and month grains."""
    return (
        TrafficMart.over(spark, source_dir)
        .read(views.TIME_PROFILE)
        .drop("avg_congestion", "high_readings")
    )


def traffic_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate congestion and accident metrics by hour of day."""
    return TrafficMart.over(spark, source_dir).read(views.HOURLY_PROFILE)


def traffic_weekday_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate congestion and accident metrics by day of week."""
    return TrafficMart.over(spark, source_dir).read(views.WEEKDAY_PATTERN)


def traffic_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single-row summary of traffic KPIs."""
    return TrafficMart.over(spark, source_dir).read(views.TRAFFIC_KPIS)


def accident_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single-row summary of accident KPIs."""
    return TrafficMart.over(spark, source_dir).read(views.ACCIDENT_KPIS)


def accident_prone_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate casualties, severity and total risk by location."""
    return TrafficMart.over(spark, source_dir).read(views.LOCATION_ACCIDENTS)


def accident_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly accident metrics, including severity and adverse-weather counts."""
    return TrafficMart.over(spark, source_dir).read(views.MONTHLY_TREND)


def accident_severity_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of minor, moderate, severe and fatal accidents for each location."""
    return TrafficMart.over(spark, source_dir).read(views.SEVERITY_MIX)


def weather_road_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate accident severity and risk by weather and road condition."""
    return TrafficMart.over(spark, source_dir).read(views.WEATHER_RISK)


def road_condition_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate accident severity and risk by road condition."""
    return TrafficMart.over(spark, source_dir).read(views.ROAD_RISK)


def vehicle_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate accident severity and risk by vehicle type."""
    return TrafficMart.over(spark, source_dir).read(views.VEHICLE_RISK)


def traffic_worst_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest-risk location, vehicle type and weather condition, and the most congested location."""
    mart = TrafficMart.over(spark, source_dir)
    return get_highest_risk_findings(mart.readings, mart.accidents)


def accident_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return numeric model features for each accident, with label encoding that is independent of the target."""
    return severity_model.build_training_table(
        TrafficMart.over(spark, source_dir).accidents
    )


def accident_severity_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train three severity classifiers, score new accidents with the best one and return all stored scores."""
    mart = TrafficMart.over(spark, source_dir)
    return severity_model.train_and_score(mart.accidents, mart.outputs()).drop(
        "location_name"
    )


def accident_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the three severity classifiers on a holdout set and with five-fold cross-validation."""
    mart = TrafficMart.over(spark, source_dir)
    return severity_model.compare_models(mart.accidents, mart.outputs())


def location_predicted_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return each location's safety rating from the stored scores, scoring first if there are none."""
    mart = TrafficMart.over(spark, source_dir)
    warehouse = mart.outputs()
    score_table = severity_model.get_score_table(warehouse)
    if score_table.last_load():
        score_table.register()
    else:
        severity_model.train_and_score(mart.accidents, warehouse)
    warehouse.publish(severity_model.LOCATION_RISK)
    return warehouse.table(severity_model.LOCATION_RISK.name)
