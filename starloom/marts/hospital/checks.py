"""Data quality checks for cleaned clinical records. Failed checks are reported but never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.marts.hospital.vitals import PLAUSIBLE_SUMMARY_RANGES
from starloom.operators import quality

# (min, max, severity) per vital sign: the range a working device can report and the severity of a violation.
VALID_VITAL_RANGES = {
    "oxygen_level": (70, 100, "critical"),
    "heart_rate": (30, 220, "critical"),
    "temperature": (92, 108, "medium"),
}


def clinical_checks(admissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Report dates still null after cleaning, out-of-range vitals and unparseable blood pressures, with severities."""
    admission_rules = {
        f"missing_{name}": F.col(name).isNull()
        for name in ("admission_date", "discharge_date")
    }
    reading_rules = {"missing_bp_components": F.col("systolic_bp").isNull()}
    severities = {
        **dict.fromkeys(admission_rules, "high"),
        "missing_bp_components": "medium",
    }
    for measure, (low, high, severity) in VALID_VITAL_RANGES.items():
        name = f"invalid_{measure}_range_{low}_{high}"
        reading_rules[name], severities[name] = (
            quality.is_out_of_range(measure, low, high),
            severity,
        )
    return quality.quality_report(
        quality.check_rows(admissions, admission_rules),
        quality.check_rows(readings, reading_rules),
        severities=severities,
    )


def check_admission_summaries(summaries: DataFrame) -> DataFrame:
    """Report missing or out-of-range per-admission summaries, which must be imputed before use as model input."""
    rules = {}
    for measure, bounds in PLAUSIBLE_SUMMARY_RANGES.items():
        rules[f"{measure}_missing"] = F.col(measure).isNull()
        rules[f"{measure}_out_of_range"] = quality.is_out_of_range(measure, *bounds)
    return quality.quality_report(quality.check_rows(summaries, rules))
