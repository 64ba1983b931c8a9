"""SQL helpers for the DuckDB reference queries that produce the expected results in mart tests.

The queries favor readability over performance: they use unpartitioned windows and cross joins where the Spark
jobs use more scalable algorithms. DuckDB divides decimals as doubles, so exact rounding uses integer arithmetic.
"""

DISTINCT_ORDER_LINES = "(SELECT DISTINCT * FROM order_lines)"
DISTINCT_PRODUCTS = "(SELECT DISTINCT * FROM products)"
EARLIEST_BUYER_RECORDS = "(SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY extract_date) = 1)"


def round_quotient(numerator: str, denominator: str, half_even: bool = True) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, or null if the denominator is zero."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    half_up = f"(2 * abs({n}) + abs({d})) // (2 * abs({d}))"
    half_even_correction = (
        f"CAST((2 * abs({n})) % (4 * abs({d})) = abs({d}) AS INT)" if half_even else "0"
    )
    return f"(sign({n}) * sign({d}) * ({half_up} - {half_even_correction}))"


def divide_to_cents(amount: str, divisor: str, half_even: bool = True) -> str:
    """Return SQL that divides a two-decimal amount by an integer and rounds to the nearest cent."""
    return f"(CAST({round_quotient(f'({amount}) * 100', divisor, half_even)} AS DECIMAL(26, 0)) * 0.01)"


def pct(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded percentage, or null if the denominator is zero."""
    return f"(100 * CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0))"


def day_number(timestamp: str) -> str:
    """Return SQL for the integer date key in yyyyMMdd format."""
    return f"CAST(strftime({timestamp}, '%Y%m%d') AS INT)"


def month_start(timestamp: str) -> str:
    """Return SQL for the first day of the month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def elapsed_days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS INT)"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, or null if it is malformed or invalid."""
    return f"IF(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), try_cast({text} AS DATE), NULL)"


def age(birth_date_str: str, as_of_date: str = "DATE '2014-12-31'") -> str:
    """Return SQL for the age in completed 365.25-day years, or 0 if it is unknown or negative."""
    return f"greatest(CAST(trunc(({as_of_date} - {parse_iso_date(birth_date_str)}) / 365.25) AS INT), 0)"


def title_case(text: str) -> str:
    """Return SQL that trims the text and capitalizes each sequence of letters."""
    tokens = rf"regexp_extract_all(trim({text}, ' '), '\p{{L}}+|\P{{L}}+')"
    capitalized = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"IF(trim({text}, ' ') = '', '', {capitalized})"


def quality_report_sql(count_queries: dict[str, str]) -> str:
    """Return SQL for a data quality report, given a mapping of check names to issue count queries."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, ({sql}) AS issue_count"
        for name, sql in count_queries.items()
    )
    return f"SELECT *, IF(issue_count = 0, 'PASS', 'FAIL') AS status FROM ({union_sql})"


PERSON_NAME = "coalesce(first_name || ' ' || last_name, first_name, last_name)"
GENDER_SEGMENT = (
    "CASE upper(gender[1]) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END"
)
