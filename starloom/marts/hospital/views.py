"""Reporting views for the hospital mart."""

from starloom.plans.view import View

DAILY_FLOW = View(
    "vw_daily_flow",
    "Admissions and discharges per day, each counted on the day it happened.",
    """
    SELECT date(moment) AS event_date, count_if(event = 'admission_date') AS admitted,
           count_if(event = 'discharge_date') AS discharged
    FROM {core_admissions} UNPIVOT (moment FOR event IN (admission_date, discharge_date))
    GROUP BY ALL
    """,
)

READMISSION_RATE = View(
    "vw_readmission_rate",
    "One row: how many stays are followed by another within 30 days.",
    """
    SELECT count(*) AS admission_count, count_if(readmitted = 1) AS readmission_count,
           100 * avg(readmitted) AS readmission_pct
    FROM {fact_admissions}
    """,
)

BY_DIAGNOSIS = View(
    "vw_by_diagnosis",
    "Length of stay and readmission rate per diagnosis, next to the overall rate.",
    """
    SELECT diagnosis, count(*) AS admission_count, sum(readmitted) AS readmission_count,
           avg(length_of_stay) AS avg_stay_days, 100 * avg(readmitted) AS readmission_pct,
           (SELECT readmission_pct FROM {vw_readmission_rate}) AS overall_pct
    FROM {fact_admissions}
    GROUP BY diagnosis
    """,
)

TRIAGE_LEVELS = View(
    "vw_triage_levels",
    "Readings and the stays they belong to, per triage level.",
    """
    SELECT triage, count(*) AS readings, count(DISTINCT admission_id) AS admissions, sum(anomaly_flag) AS anomalies
    FROM {fact_vitals}
    GROUP BY triage
    """,
)
