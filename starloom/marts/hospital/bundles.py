"""Serialize admissions as FHIR-style message bundles for exchange with other health-record systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import format_timestamp
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import join_lookup


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_entry_array(*resources: dict[str, Column]) -> Column:
    """Build the bundle's entry array.

    Array elements must share a schema, so missing fields are padded with nulls, which are omitted from the JSON.
    """
    null_fields = dict.fromkeys(
        (name for resource in resources for name in resource), F.lit(None)
    )
    return F.array(
        [
            _build_struct(resource=_build_struct(**(null_fields | resource)))
            for resource in resources
        ]
    )


def encounter_bundles(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one JSON `message` per admission, along with its field values. Strings and dates are not cleaned."""
    bundle_fields = join_lookup(admissions, patients, "patient_id").select(
        "admission_id",
        F.col("patient_id").cast("string").alias("patient_ref"),
        F.coalesce("last_name", F.lit(UNKNOWN)).alias("family_name"),
        F.coalesce("first_name", F.lit(UNKNOWN)).alias("given_name"),
        F.lower(F.coalesce("gender", F.lit(UNKNOWN))).alias("gender"),
        F.coalesce("dob", F.lit("")).alias("birth_date"),
        F.coalesce(format_timestamp("admission_date"), F.lit("")).alias("period_start"),
        F.coalesce(format_timestamp("discharge_date"), F.lit("")).alias("period_end"),
        F.coalesce("diagnosis", F.lit(UNKNOWN)).alias("reason"),
    )
    patient = {
        "resourceType": F.lit("Patient"),
        "id": F.col("patient_ref"),
        "name": F.array(
            _build_struct(family=F.col("family_name"), given=F.array("given_name"))
        ),
        "gender": F.col("gender"),
        "birthDate": F.col("birth_date"),
    }
    encounter = {
        "resourceType": F.lit("Encounter"),
        "id": F.col("admission_id").cast("string"),
        "period": _build_struct(start=F.col("period_start"), end=F.col("period_end")),
        "reasonCode": F.array(_build_struct(text=F.col("reason"))),
    }
    bundle = _build_struct(
        resourceType=F.lit("Bundle"),
        type=F.lit("message"),
        entry=_build_entry_array(patient, encounter),
    )
    message = F.to_json(bundle, {"ignoreNullFields": "true"}).alias("message")
    return bundle_fields.select("admission_id", message, *bundle_fields.columns[1:])
