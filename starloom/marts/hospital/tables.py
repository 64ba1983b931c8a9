"""Hospital warehouse tables: cleaned core tables and a star schema with surrogate keys in source ID order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import age_years
from starloom.marts.hospital import checks, stays, views, vitals
from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.dimensions import with_surrogate_key
from starloom.operators.joins import global_aggregate
from starloom.operators.profiling import count_duplicate_rows
from starloom.plans.mart import Mart, report, table
from starloom.plans.view import get_module_views


class HospitalMart(Mart):
    """Mart of admissions, patients, doctors, vitals and treatments. Orphan records are kept with a null foreign key."""

    name = "hospital"
    source_names = ("patients", "admissions", "vitals")
    views = get_module_views(views)
    shortcuts = {"fact_admissions": "labelled_stays", "fact_vitals": "core_vitals"}

    @report
    def source_repeats(self) -> DataFrame:
        """Counts of the duplicate source rows removed during cleaning."""
        return count_duplicate_rows(
            {name: self.sources[name] for name in self.source_names}
        )

    @table
    def stg_admissions(self) -> DataFrame:
        """Deduplicated admissions, with the treatments array still nested."""
        return self.sources.distinct("admissions")

    @table
    def core_doctors(self) -> DataFrame:
        """One row per doctor."""
        return stays.get_latest_doctor_records(self.sources["admissions"])

    @table
    def core_patients(self) -> DataFrame:
        """One row per patient."""
        return stays.clean_patients(self.sources.distinct("patients"))

    @table
    def core_admissions(self) -> DataFrame:
        """One row per admission."""
        self.after("core_doctors", "core_patients")
        return stays.clean_admissions(self.stg_admissions, self.sources["vitals"])

    @table
    def core_vitals(self) -> DataFrame:
        """One row per reading."""
        self.after("core_admissions")
        return vitals.parse_readings(self.sources.distinct("vitals"))

    @table
    def core_treatments(self) -> DataFrame:
        """One row per treatment."""
        self.after("core_admissions")
        return stays.treatments(self.stg_admissions)

    @report
    def clinical_checks(self) -> DataFrame:
        """Data quality check results for the cleaned records."""
        return checks.clinical_checks(self.core_admissions, self.core_vitals)

    @cached_property
    def labelled_stays(self) -> DataFrame:
        """Admissions with patient history columns and the readmission label."""
        return stays.with_readmissions(self.core_admissions)

    @cached_property
    def clinical_summary(self) -> DataFrame:
        """One row per admission with aggregated vitals, aggregated treatments and patient attributes."""
        # Aggregate the treatment arrays first to keep them out of the deduplication shuffle.
        with_treatments = (
            self.sources["admissions"]
            .withColumns(stays.treatment_summary_columns())
            .drop("treatments")
        )
        with_vitals = vitals.with_vitals_summary(
            deduplicate_by_key(with_treatments, ["admission_id"]), self.core_vitals
        )
        return stays.with_patient_attributes(with_vitals, self.core_patients)

    @table
    def dim_patient(self) -> DataFrame:
        """One row per patient. Ages are computed as of the latest admission date so reruns are deterministic."""
        as_of_date = global_aggregate(
            self.sources["admissions"], F.max("admission_date").cast("date")
        )
        return (
            with_surrogate_key(self.core_patients, ["patient_id"], "patient_key")
            .withColumn("patient_name", F.concat_ws(" ", "first_name", "last_name"))
            .withColumn("current_age", age_years("dob", as_of_date))
            .withColumn("age_group", stays.AGE_BANDS.label("current_age"))
            .drop("first_name", "last_name")
        )

    @table
    def dim_doctor(self) -> DataFrame:
        """One row per doctor."""
        return with_surrogate_key(self.core_doctors, ["doctor_id"], "doctor_key")

    @table
    def fact_admissions(self) -> DataFrame:
        """One row per admission."""
        return (
            with_surrogate_key(self.labelled_stays, ["admission_id"], "admission_key")
            .join(
                self.dim_patient.select("patient_id", "patient_key"),
                "patient_id",
                "left",
            )
            .join(
                self.dim_doctor.select("doctor_id", "doctor_key"), "doctor_id", "left"
            )
        )

    def _with_admission_key(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.fact_admissions.select("admission_id", "admission_key"),
            "admission_id",
            "left",
        )

    @table
    def fact_vitals(self) -> DataFrame:
        """One row per reading."""
        readings = self.core_vitals.drop("blood_pressure")
        return self._with_admission_key(
            with_surrogate_key(readings, ["vital_id"], "vital_key")
        )

    @table
    def fact_treatments(self) -> DataFrame:
        """One row per treatment. The treatment ID is nullable, so the admission ID and array position break ties."""
        order_by = [F.asc_nulls_last("treatment_id"), "admission_id", "entry_number"]
        return self._with_admission_key(
            with_surrogate_key(self.core_treatments, order_by, "treatment_key")
        )
