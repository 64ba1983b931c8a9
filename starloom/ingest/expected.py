"""DuckDB reference queries that give the expected results for the audit, imputation and buyer history tests."""

from starloom.marts.expected import DISTINCT_ORDER_LINES, pct

SOURCE_MANIFEST_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows,
           (SELECT count(*) FROM (DESCRIBE {table})) AS column_count, count(*) AS distinct_rows,
           (SELECT count(*) FROM {table}) - count(*) AS duplicates_removed
    FROM (SELECT DISTINCT * FROM {table})
    """
    for table in (
        "patients",
        "admissions",
        "vitals",
        "sensor_readings",
        "accidents",
        "employees",
    )
)

# Omits the profile's type names and sample values, which may differ between engines.
ORDER_LINE_COUNTS_SQL = f"""
WITH cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS row_count, row_count - (SELECT count(*) FROM {DISTINCT_ORDER_LINES}) AS duplicate_rows,
       count(name) - count(value) AS null_count, {pct("null_count", "row_count")} AS null_pct,
       count(DISTINCT value) AS distinct_count
FROM (DESCRIBE order_lines) LEFT JOIN cells ON name = column_name GROUP BY column_name
"""

GENDER_COLUMN_CONFLICTS_SQL = """
SELECT gender, gender_legacy, count(*) AS headcount,
       IF(gender IN ('Male', 'Female') AND gender IS DISTINCT FROM gender_legacy, headcount, 0) AS conflicts,
       sum(conflicts) OVER () AS total_conflicts
FROM employees GROUP BY gender, gender_legacy
"""

_NUMBERS = ("quantity", "sales_amount", "freight")
_LABELS = ("payment_method", "territory", "order_status")


def _mode(name: str) -> str:
    return f"(SELECT {name} FROM lines WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"


MEDIAN_MODE_IMPUTATION_SQL = f"""
WITH lines AS {DISTINCT_ORDER_LINES},
filled AS (
    SELECT sale_id,
           {", ".join(f"coalesce({name}, median(CAST({name} AS DOUBLE)) OVER ()) AS {name}" for name in _NUMBERS)},
           {", ".join(f"coalesce({name}, {_mode(name)}) AS {name}" for name in _LABELS)}
    FROM lines
)
SELECT filled.*,
       {" + ".join(f"CAST(filled.{name} IS DISTINCT FROM lines.{name} AS INT)" for name in _NUMBERS + _LABELS)}
           AS filled_cells
FROM filled JOIN lines USING (sale_id)
"""

BUYER_HISTORY_MERGE_SQL = """
WITH records AS (SELECT DISTINCT *, struct_pack(*COLUMNS(* EXCLUDE (extract_date))) AS state FROM buyers),
changes AS (
    SELECT * FROM records QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY buyer_id ORDER BY extract_date)
)
SELECT buyer_id, row_number() OVER versions AS row_version,
       row_number() OVER (ORDER BY extract_date, buyer_id) AS buyer_sk, marital_status, yearly_income, occupation, city,
       territory, IF(row_version = 1, coalesce(first_purchase_date, extract_date), extract_date) AS effective_date,
       coalesce(lead(extract_date) OVER versions, DATE '9999-12-31') AS end_date,
       IF(lead(extract_date) OVER versions IS NULL, 1, 0) AS is_current
FROM changes
WINDOW versions AS (PARTITION BY buyer_id ORDER BY extract_date)
"""
