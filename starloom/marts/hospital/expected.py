"""DuckDB reference queries that compute the expected results for the hospital mart tests."""

from starloom.marts.expected import age, quality_report_sql, elapsed_days

_BLOOD_PRESSURE_PATTERN = r"'([0-9]+)\s*/\s*([0-9]+)'"

CLINICAL_RECORDS_CTE = f"""
WITH measured AS (
    SELECT DISTINCT * REPLACE (
        IF(isnan(heart_rate), NULL, heart_rate) AS heart_rate,
        IF(isnan(oxygen_level), NULL, oxygen_level) AS oxygen_level,
        IF(isnan(temperature), NULL, temperature) AS temperature
    )
    FROM vitals
),
readings AS (
    SELECT *, try_cast(regexp_extract(blood_pressure, {_BLOOD_PRESSURE_PATTERN}, 1) AS DOUBLE) AS systolic_bp,
           try_cast(regexp_extract(blood_pressure, {_BLOOD_PRESSURE_PATTERN}, 2) AS DOUBLE) AS diastolic_bp,
           IF(oxygen_level < 88 OR heart_rate > 140 OR temperature >= 102, 1, 0) AS anomaly_flag,
           CASE WHEN oxygen_level < 90 THEN 'Critical' WHEN oxygen_level >= 90 AND heart_rate > 120 THEN 'High Risk'
                ELSE 'Normal' END AS triage
    FROM measured
),
people AS (SELECT *, row_number() OVER (ORDER BY patient_id) AS patient_key FROM (SELECT DISTINCT * FROM patients)),
raw_stays AS (SELECT DISTINCT * FROM admissions),
treated AS (SELECT admission_id, unnest(treatments) AS entry FROM raw_stays),
activity AS (
    SELECT admission_id, max(moment) AS latest FROM (
        SELECT admission_id, entry.treatment_date AS moment FROM treated
        UNION ALL SELECT admission_id, CAST(CAST(recorded_time AS DATE) AS TIMESTAMP) FROM readings
    ) GROUP BY ALL
),
repaired AS (
    SELECT admission_id, patient_id, admission_date, coalesce(trim(diagnosis, ' '), 'Unknown') AS diagnosis,
           coalesce(discharge_date, latest) AS guess,
           IF(guess IS NULL OR guess < admission_date, admission_date, guess) AS discharge
    FROM raw_stays LEFT JOIN activity USING (admission_id)
),
stays AS (
    SELECT *, coalesce({elapsed_days("admission_date", "discharge")}, 0) AS length_of_stay,
           row_number() OVER history - 1 AS prior_admissions,
           {elapsed_days("lag(discharge) OVER history", "admission_date")} AS days_since_previous,
           {elapsed_days("discharge", "lead(admission_date) OVER history")} AS days_to_next,
           IF(days_to_next BETWEEN 0 AND 30, 1, 0) AS readmitted
    FROM repaired
    WINDOW history AS (PARTITION BY patient_id ORDER BY admission_date NULLS LAST, admission_id)
)
"""

HOSPITAL_WAREHOUSE_LOAD_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT admission_id, row_number() OVER (ORDER BY admission_id) AS admission_key, patient_key,
       discharge AS discharge_date, length_of_stay, prior_admissions, days_since_previous, days_to_next, readmitted,
       diagnosis
FROM stays LEFT JOIN people USING (patient_id)
"""

_CLINICAL_CHECKS_SQL = quality_report_sql(
    {
        "missing_admission_date": "SELECT count(*) FROM stays WHERE admission_date IS NULL",
        "missing_discharge_date": "SELECT count(*) FROM stays WHERE discharge IS NULL",
        "invalid_oxygen_level_range_70_100": "SELECT count(*) FROM readings WHERE oxygen_level NOT BETWEEN 70 AND 100",
        "invalid_heart_rate_range_30_220": "SELECT count(*) FROM readings WHERE heart_rate NOT BETWEEN 30 AND 220",
        "invalid_temperature_range_92_108": "SELECT count(*) FROM readings WHERE temperature NOT BETWEEN 92 AND 108",
        "missing_bp_components": "SELECT count(*) FROM readings WHERE diastolic_bp IS NULL",
    }
)

CLINICAL_QUALITY_REPORT_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT check_name, issue_count,
       CASE WHEN check_name LIKE '%date' THEN 'high' WHEN regexp_matches(check_name, 'oxygen|heart') THEN 'critical'
            ELSE 'medium' END AS severity,
       status
FROM ({_CLINICAL_CHECKS_SQL})
"""

ENCOUNTER_BUNDLE_EXPORT_SQL = f"""{CLINICAL_RECORDS_CTE},
fields AS (
    SELECT admission_id, CAST(patient_id AS VARCHAR) AS patient_ref, coalesce(last_name, 'Unknown') AS family_name,
           coalesce(first_name, 'Unknown') AS given_name, coalesce(lower(gender), 'unknown') AS gender,
           coalesce(dob, '') AS birth_date, coalesce(strftime(admission_date, '%Y-%m-%d %H:%M:%S'), '') AS period_start,
           coalesce(strftime(discharge_date, '%Y-%m-%d %H:%M:%S'), '') AS period_end,
           coalesce(diagnosis, 'Unknown') AS reason
    FROM raw_stays LEFT JOIN people USING (patient_id)
)
SELECT admission_id,
       CAST(to_json({{'resourceType': 'Bundle', 'type': 'message', 'entry': [
           {{'resource': to_json({{
               'resourceType': 'Patient', 'id': patient_ref, 'name': [{{'family': family_name, 'given': [given_name]}}],
               'gender': gender, 'birthDate': birth_date
           }})}},
           {{'resource': to_json({{
               'resourceType': 'Encounter', 'id': CAST(admission_id AS VARCHAR),
               'period': {{'start': period_start, 'end': period_end}}, 'reasonCode': [{{'text': reason}}]
           }})}}
       ]}}) AS VARCHAR) AS message,
       * EXCLUDE (admission_id)
FROM fields
"""

ADMISSION_CLINICAL_SUMMARY_SQL = f"""{CLINICAL_RECORDS_CTE},
signs AS (
    SELECT admission_id, count(vital_id) AS vital_records, avg(heart_rate) AS mean_heart_rate,
           min(oxygen_level) AS min_oxygen_level, max(temperature) AS max_temperature,
           count(*) FILTER (heart_rate > 100) AS tachycardia_events,
           count(*) FILTER (oxygen_level < 92) AS hypoxia_events,
           count(*) FILTER (temperature >= 100.4) AS fever_events,
           avg(systolic_bp) AS mean_systolic_bp, avg(diastolic_bp) AS mean_diastolic_bp
    FROM raw_stays LEFT JOIN readings USING (admission_id) GROUP BY admission_id
),
care AS (
    SELECT admission_id, count(*) AS entries,
           count(DISTINCT coalesce(trim(entry.procedure_name, ' '), 'Unknown')) AS procedures,
           count(DISTINCT coalesce(trim(entry.medication, ' '), 'Unknown')) AS medications,
           avg(try_cast(regexp_extract(entry.dosage, '[0-9.]+') AS DOUBLE)) AS avg_dosage_mg
    FROM treated GROUP BY ALL
)
SELECT signs.*, coalesce(entries, 0) AS treatment_events, coalesce(procedures, 0) AS unique_procedures,
       coalesce(medications, 0) AS unique_medications, avg_dosage_mg,
       {age("dob", "CAST(admission_date AS DATE)")} AS age_years,
       IF(trim(chronic_conditions, ' ') <> 'None', 1, 0) AS has_chronic_condition
FROM signs JOIN raw_stays USING (admission_id) LEFT JOIN care USING (admission_id) LEFT JOIN people USING (patient_id)
"""


def _impute_outliers_sql(
    column: str, low: int, high: int, value_alias: str, status_alias: str
) -> str:
    in_range = f"{column} BETWEEN {low} AND {high}"
    return f"""
        IF({in_range}, {column}, median({column}) FILTER ({in_range}) OVER ()) AS {value_alias},
        CASE WHEN {in_range} THEN 'ok' WHEN {column} IS NULL THEN 'missing' ELSE 'out_of_range' END AS {status_alias}
    """


VITALS_OUTLIER_REPAIR_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT admission_id, {_impute_outliers_sql("oxygen", 70, 100, "min_oxygen_level", "oxygen_state")},
       {_impute_outliers_sql("pulse", 40, 180, "mean_heart_rate", "heart_rate_state")}
FROM (
    SELECT admission_id, min(oxygen_level) AS oxygen, avg(heart_rate) AS pulse
    FROM raw_stays LEFT JOIN readings USING (admission_id) GROUP BY admission_id
)
"""

HOSPITAL_DAILY_FLOW_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT event_date, coalesce(arrivals, 0) AS admitted, coalesce(departures, 0) AS discharged
FROM (SELECT CAST(admission_date AS DATE) AS event_date, count(*) AS arrivals FROM stays GROUP BY ALL)
FULL JOIN (SELECT CAST(discharge AS DATE) AS event_date, count(*) AS departures FROM stays GROUP BY ALL)
    USING (event_date)
WHERE event_date IS NOT NULL
"""

READMISSION_RATE_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT count(*) AS admission_count, coalesce(sum(readmitted), 0) AS readmission_count,
       100 * avg(readmitted) AS readmission_pct
FROM stays
"""

READMISSION_BY_DIAGNOSIS_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT diagnosis, count(*) AS admission_count, sum(readmitted) AS readmission_count,
       avg(length_of_stay) AS avg_stay_days, 100 * avg(readmitted) AS readmission_pct,
       (SELECT 100 * avg(readmitted) FROM stays) AS overall_pct
FROM stays GROUP BY diagnosis
"""

VITAL_ANOMALIES_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT admission_id, sum(anomaly_flag) AS anomaly_count, avg(heart_rate) AS avg_heart_rate,
       min(oxygen_level) AS min_oxygen, max(temperature) AS max_temperature,
       row_number() OVER (ORDER BY anomaly_count DESC, min_oxygen NULLS FIRST, admission_id) AS priority
FROM readings WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING anomaly_count > 0
"""

VITAL_TRIAGE_LEVELS_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT triage, count(*) AS readings, count(DISTINCT admission_id) AS admissions, sum(anomaly_flag) AS anomalies
FROM readings GROUP BY ALL
"""

_ADMISSION_KEYS = "(SELECT admission_id, row_number() OVER (ORDER BY admission_id) AS admission_key FROM raw_stays)"

VITALS_FACT_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT admission_id, row_number() OVER (ORDER BY vital_id) AS vital_key, vital_id, recorded_time, heart_rate,
       oxygen_level, temperature, systolic_bp, diastolic_bp, anomaly_flag, triage, admission_key
FROM readings LEFT JOIN {_ADMISSION_KEYS} USING (admission_id)
"""

TREATMENTS_FACT_SQL = f"""{CLINICAL_RECORDS_CTE}
SELECT admission_id,
       row_number() OVER (ORDER BY entry.treatment_id NULLS LAST, admission_id, entry_number) AS treatment_key,
       entry_number, entry.treatment_id, entry.treatment_date,
       coalesce(trim(entry.procedure_name, ' '), 'Unknown') AS procedure_name,
       coalesce(trim(entry.medication, ' '), 'Unknown') AS medication, entry.dosage,
       try_cast(regexp_extract(entry.dosage, '[0-9.]+') AS DOUBLE) AS dosage_mg, admission_key
FROM (
    SELECT admission_id, unnest(treatments) AS entry, unnest(range(len(treatments))) AS entry_number FROM raw_stays
)
JOIN {_ADMISSION_KEYS} USING (admission_id)
"""

TREATMENT_UTILISATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, coalesce(trim(CAST({label_col} AS VARCHAR), ' '), 'Unknown') AS label,
           '{kind}' AS kind, coalesce(trim(entry.{treatment_field}, ' '), 'Unknown') AS treatment, count(*) AS event_count,
           count(DISTINCT admission_id) AS admission_count, count(DISTINCT patient_id) AS patient_count
    FROM (SELECT *, unnest(treatments) AS entry FROM (SELECT DISTINCT * FROM admissions)) GROUP BY ALL
    """
    for attribute, label_col in (("diagnosis", "diagnosis"), ("doctor", "doctor_id"))
    for kind, treatment_field in (
        ("procedure", "procedure_name"),
        ("medication", "medication"),
    )
)
