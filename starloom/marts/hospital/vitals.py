"""Vital sign parsing, anomaly flags and per-admission aggregates, shared by the batch mart and the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import classify
from starloom.functions.numbers import flag, nan_to_null
from starloom.functions.text import extract_number
from starloom.operators.ordering import with_row_number

# Matches "systolic/diastolic" anywhere in the string.
BLOOD_PRESSURE_PATTERN = r"([0-9]+)\s*/\s*([0-9]+)"

# Clinical thresholds: heart rate in bpm, oxygen saturation in percent, temperature in degrees Fahrenheit.
IS_ANOMALY = "oxygen_level < 88 OR heart_rate > 140 OR temperature >= 102"
TRIAGE_RULES = {
    "Critical": "oxygen_level < 90",
    "High Risk": "oxygen_level >= 90 AND heart_rate > 120",
}
EVENT_CONDITIONS = {
    "tachycardia_events": "heart_rate > 100",
    "hypoxia_events": "oxygen_level < 92",
    "fever_events": "temperature >= 100.4",
}
# Per-admission summaries outside these bounds indicate device faults.
PLAUSIBLE_SUMMARY_RANGES = {"min_oxygen_level": (70, 100), "mean_heart_rate": (40, 180)}


def parse_readings(vitals: DataFrame) -> DataFrame:
    """Convert NaN to null, parse systolic and diastolic blood pressure, and add an anomaly flag and triage level."""
    cleaned = vitals.withColumns(
        {
            name: nan_to_null(name)
            for name in ("heart_rate", "oxygen_level", "temperature")
        }
    )
    return cleaned.withColumns(
        {
            "systolic_bp": extract_number("blood_pressure", BLOOD_PRESSURE_PATTERN, 1),
            "diastolic_bp": extract_number("blood_pressure", BLOOD_PRESSURE_PATTERN, 2),
            "anomaly_flag": flag(F.expr(IS_ANOMALY)),
            "triage": classify(
                ((F.expr(rule), level) for level, rule in TRIAGE_RULES.items()),
                "Normal",
            ),
        }
    )


def with_vitals_summary(admissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add mean, min, max and event count aggregates over each admission's readings, including out-of-range ones."""
    summary = readings.groupBy("admission_id").agg(
        F.count("*").alias("vital_records"),
        F.avg("heart_rate").alias("mean_heart_rate"),
        F.min("oxygen_level").alias("min_oxygen_level"),
        F.max("temperature").alias("max_temperature"),
        *(
            F.count_if(F.expr(rule)).alias(name)
            for name, rule in EVENT_CONDITIONS.items()
        ),
        F.avg("systolic_bp").alias("mean_systolic_bp"),
        F.avg("diastolic_bp").alias("mean_diastolic_bp"),
    )
    return admissions.join(summary, "admission_id", "left").fillna(
        0, ["vital_records", *EVENT_CONDITIONS]
    )


def rank_anomalous_admissions(readings: DataFrame) -> DataFrame:
    """Rank admissions with at least one anomalous reading by highest anomaly count, then lowest oxygen level."""
    admission_stats = (
        readings.dropna(subset="admission_id")
        .groupBy("admission_id")
        .agg(
            F.sum("anomaly_flag").alias("anomaly_count"),
            F.avg("heart_rate").alias("avg_heart_rate"),
            F.min("oxygen_level").alias("min_oxygen"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    order_by = [
        F.desc("anomaly_count"),
        F.asc_nulls_first("min_oxygen"),
        "admission_id",
    ]
    return with_row_number(
        admission_stats.filter("anomaly_count > 0"), order_by, "priority"
    )
