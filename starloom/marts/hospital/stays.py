"""Clean admissions, patients and treatments, impute discharge dates and label readmissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands
from starloom.functions.dates import age_years, elapsed_days, parse_iso_date
from starloom.functions.numbers import flag, ratio
from starloom.functions.text import extract_number, clean_label
from starloom.operators.cleaning import resolve_end_time
from starloom.operators.joins import join_lookup
from starloom.operators.ordering import with_lag_lead

READMISSION_WINDOW_DAYS = 30
# Matches the first sequence of digits and dots in a dosage string.
DOSAGE_PATTERN = r"([0-9.]+)"
# Sentinel value the source system uses for patients with no chronic conditions.
NO_CONDITION = "None"
# Clinical age bands in years.
AGE_BANDS = Bands(
    [-1, 17, 35, 50, 65, 80, None],
    ["Child", "Young Adult", "Adult", "Mid Age", "Senior", "Elderly"],
)


def _normalize_labels(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: clean_label(name) for name in columns})


def clean_patients(patients: DataFrame) -> DataFrame:
    """Parse birth dates, normalize string columns and flag chronic conditions. A null condition is not flagged."""
    is_chronic = flag(F.trim("chronic_conditions") != NO_CONDITION)
    parsed = patients.withColumns(
        {"dob": parse_iso_date("dob"), "has_chronic_condition": is_chronic}
    )
    return _normalize_labels(
        parsed,
        "first_name",
        "last_name",
        "gender",
        "contact_no",
        "address",
        "chronic_conditions",
    )


def get_latest_doctor_records(admissions: DataFrame) -> DataFrame:
    """Return one row per doctor with the latest non-null name and specialization, based on admission ID."""
    attribute_cols = ("doctor_name", "specialization")
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("admission_id"))).alias(
            name
        )
        for name in attribute_cols
    )
    return _normalize_labels(
        admissions.dropna(subset="doctor_id").groupBy("doctor_id").agg(*latest_values),
        *attribute_cols,
    )


def treatments(admissions: DataFrame) -> DataFrame:
    """Explode the treatments array into one row per treatment and extract the first number in each dosage."""
    exploded = admissions.select(
        "admission_id", F.posexplode("treatments").alias("entry_number", "entry")
    )
    flattened = exploded.select("admission_id", "entry_number", "entry.*")
    return _normalize_labels(
        flattened.withColumn("dosage_mg", extract_number("dosage", DOSAGE_PATTERN)),
        "procedure_name",
        "medication",
    )


def compute_treatment_utilisation(admissions: DataFrame) -> DataFrame:
    """Count uses of each procedure and medication per diagnosis and per doctor.

    Aggregating by admission, then patient, then group avoids the row expansion of multiple distinct aggregates.
    """
    attribute_map = F.create_map(
        F.lit("diagnosis"),
        clean_label("diagnosis"),
        F.lit("doctor"),
        clean_label("doctor_id"),
    )
    procedure = clean_label("procedure_name")
    medication = clean_label("medication")
    treatment_map = F.create_map(
        F.lit("procedure"), procedure, F.lit("medication"), medication
    )
    doctor_id = F.col("doctor_id").cast("string")
    group_cols = ["attribute", "label", "kind", "treatment"]
    return (
        admissions.select(
            "admission_id", "patient_id", "diagnosis", doctor_id, F.inline("treatments")
        )
        .select("*", F.explode(attribute_map).alias("attribute", "label"))
        .select("*", F.explode(treatment_map).alias("kind", "treatment"))
        .groupBy(*group_cols, "patient_id", "admission_id")
        .count()
        .groupBy(*group_cols, "patient_id")
        .agg(F.sum("count").alias("events"), F.count("*").alias("stays"))
        .groupBy(*group_cols)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("stays").alias("admission_count"),
            F.count("*").alias("patient_count"),
        )
    )


def clean_admissions(admissions: DataFrame, vitals: DataFrame) -> DataFrame:
    """Fix missing or invalid discharge dates and add the length of stay.

    A missing discharge date is imputed from the last treatment time or the date of the last reading,
    whichever is later.
    """
    last_readings = vitals.groupBy("admission_id").agg(
        F.max("recorded_time").cast("date").alias("last_reading")
    )
    discharge_date = resolve_end_time(
        F.col("admission_date"),
        F.col("discharge_date"),
        F.array_max("treatments.treatment_date"),
        F.col("last_reading").cast("timestamp_ntz"),
    )
    return (
        _normalize_labels(admissions, "diagnosis", "specialization", "room_no")
        .join(last_readings, "admission_id", "left")
        .withColumn("discharge_date", discharge_date)
        .withColumn(
            "length_of_stay",
            F.coalesce(elapsed_days("admission_date", "discharge_date"), F.lit(0)),
        )
        .drop("last_reading", "treatments", "doctor_name")
    )


def with_readmissions(
    admissions: DataFrame, window_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Add patient history columns and the readmission label. An overlapping next stay is not a readmission."""
    sequenced = with_lag_lead(
        admissions,
        "patient_id",
        [F.asc_nulls_last("admission_date"), "admission_id"],
        count_before="prior_admissions",
        previous={"previous_discharge": "discharge_date"},
        following={"next_admission": "admission_date"},
    )
    history_cols = {
        "prior_admissions": F.col("prior_admissions").cast("int"),
        "days_since_previous": elapsed_days("previous_discharge", "admission_date"),
        "days_to_next": elapsed_days("discharge_date", "next_admission"),
    }
    return sequenced.withColumns(history_cols).withColumn(
        "readmitted", flag(F.col("days_to_next").between(0, window_days))
    )


def treatment_summary_columns() -> dict[str, Column]:
    """Return per-admission treatment count and mean dosage columns, using array functions to avoid a shuffle."""
    entries = F.coalesce("treatments", F.array())

    def count_distinct(field: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(entries, lambda entry: clean_label(entry[field]))
            )
        ).cast("bigint")

    def add_dose(acc: Column, dose: Column) -> Column:
        return F.when(dose.isNull(), acc).otherwise(F.array(acc[0] + dose, acc[1] + 1))

    doses = F.transform(
        entries, lambda entry: extract_number(entry["dosage"], DOSAGE_PATTERN)
    )
    sum_and_count = F.array(F.lit(0.0), F.lit(0.0))
    return {
        "treatment_events": F.size(entries).cast("bigint"),
        "unique_procedures": count_distinct("procedure_name"),
        "unique_medications": count_distinct("medication"),
        "avg_dosage_mg": F.aggregate(
            doses, sum_and_count, add_dose, lambda acc: ratio(acc[0], acc[1])
        ),
    }


def with_patient_attributes(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Add age at admission, gender and conditions from cleaned patients. Unmatched rows get null categoricals."""
    patient_attributes = patients.select(
        "patient_id", "dob", "gender", "chronic_conditions", "has_chronic_condition"
    )
    return (
        join_lookup(admissions, patient_attributes, "patient_id")
        .withColumn("age_years", age_years("dob", F.col("admission_date").cast("date")))
        .fillna({"has_chronic_condition": 0})
        .drop("dob")
    )
