"""Helpers for dates and TIMESTAMP_NTZ values. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnLike, column
from starloom.functions.numbers import flag

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400
FISCAL_FIRST_MONTH = 7
# Fixed-date public holidays as (month, day).
HOLIDAYS = ((1, 1), (7, 4), (11, 25), (12, 25), (12, 31))
# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def date_key(moment: ColumnLike) -> Column:
    """Return the date as a yyyyMMdd integer, the key of every date dimension."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def month_key(moment: ColumnLike) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(moment) * 100 + F.month(moment)


def month_index(moment: ColumnLike) -> Column:
    """Return a sequential month index; subtracting two gives the difference in calendar months."""
    return F.year(moment) * 12 + F.month(moment)


def period_start(moment: ColumnLike, grain: str) -> Column:
    """Return the first day of the enclosing 'week' (Monday), 'month', 'quarter' or 'year'."""
    return F.trunc(column(moment).cast("date"), grain)


def period_end(moment: ColumnLike, grain: str) -> Column:
    """Return the last day of the enclosing 'day', 'week' (Sunday), 'month' or 'year'."""
    day = column(moment).cast("date")
    match grain:
        case "day":
            return day
        case "week":
            return F.date_add(day, 7 - day_of_week(day))
        case "month":
            return F.last_day(day)
        case "year":
            return F.make_date(F.year(day), F.lit(12), F.lit(31))
    raise ValueError(f"Unknown grain: {grain}")


def hour_start(moment: ColumnLike) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would convert it to the session time zone."""
    return column(moment).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def format_timestamp(moment: ColumnLike) -> Column:
    """Format a TIMESTAMP_NTZ as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(column(moment).cast("string"), ".", 1)


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a strict yyyy-MM-dd date; null if invalid. A plain cast would also accept "1990" or "1990-1-2"."""
    text = column(text)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of 24-hour periods between two timestamps, floored, so minus one hour gives -1."""
    seconds = F.floor((column(end) - column(start)).cast("decimal(18,6)"))
    return F.floor(seconds.cast("double") / SECONDS_PER_DAY).cast("int")


def years_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional years between two dates, assuming 365.25 days per year."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def age_years(birth_date: ColumnLike, as_of: ColumnLike) -> Column:
    """Return the age in completed years; 0 if either date is null or the birth date is after `as_of`."""
    return F.greatest(years_between(birth_date, as_of).cast("int"), F.lit(0))


def day_of_week(moment: ColumnLike) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(moment) + 1


def is_weekend(moment: ColumnLike) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return flag(day_of_week(moment) >= 6)


def fiscal_year(day: ColumnLike, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the fiscal year, labelled by the calendar year in which it starts."""
    return F.year(day) - flag(F.month(day) < first_month)


def calendar_attributes(day: ColumnLike) -> dict[str, Column]:
    """Return the columns common to all date dimensions."""
    return {
        "date_key": date_key(day),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "year_month": F.date_format(day, "yyyy-MM"),
        "day_of_month": F.dayofmonth(day),
        "day_name": F.date_format(day, "EEEE"),
        "iso_week": F.weekofyear(day),
        "day_of_week": day_of_week(day),
        "is_weekend": is_weekend(day),
    }


def fiscal_attributes(
    day: ColumnLike, first_month: int = FISCAL_FIRST_MONTH
) -> dict[str, Column]:
    """Return the fiscal year, fiscal quarter, holiday flag and season columns."""
    month = F.month(day)
    holiday_keys = [
        holiday_month * 100 + holiday_day for holiday_month, holiday_day in HOLIDAYS
    ]
    return {
        "fiscal_year": fiscal_year(day, first_month),
        "fiscal_quarter": (F.pmod(month - first_month, F.lit(12)) / 3).cast("int") + 1,
        "is_holiday": flag((month * 100 + F.dayofmonth(day)).isin(holiday_keys)),
        "season": F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int")),
    }
