"""Shared transformations for the monthly buyer extracts used by the sales marts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import age_years, parse_iso_date
from starloom.operators.dedup import first_per_key

# As-of date for age and tenure calculations. Orders after this date are considered future-dated.
REPORTING_DATE = datetime.date(2014, 12, 31)


def get_earliest_records(buyers_df: DataFrame) -> DataFrame:
    """Deduplicate buyers, keeping the record with the earliest extract date."""
    return first_per_key(buyers_df, ["buyer_id"], ["extract_date"])


def buyer_age(as_of: datetime.date = REPORTING_DATE) -> Column:
    """Return the buyer's age in years, or 0 if the birth date cannot be parsed."""
    return age_years(parse_iso_date("birth_date"), F.lit(as_of))
