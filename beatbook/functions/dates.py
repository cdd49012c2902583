"""Column expressions for calendar months and UTC timestamps.

A month is represented by its first day. Date and time parts are computed from epoch seconds, because
Spark's built-in extraction functions depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    unix_seconds,
    when,
    year,
)

RELOAD_WINDOW_MONTHS = 38

_SECONDS_PER_DAY = 86_400
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def parse_month(text: Column) -> Column:
    """Parse `YYYY-MM` as the first day of that month."""
    return text.cast("date")


def format_month(month: Column | str) -> Column:
    """Format a month as `YYYY-MM`."""
    return date_format(month, "yyyy-MM")


def month_index(month: Column | str) -> Column:
    """Return a sequential month index, so subtracting two indexes gives the difference in calendar months."""
    return year(month) * 12 + F.month(month)


def format_period_comparison(start_month: Column, end_month: Column) -> Column:
    """Format a year-over-year period label, such as `2025-01 - 2025-09 vs 2024-01 - 2024-09`."""
    periods = [
        concat_ws(
            " - ",
            format_month(add_months(start_month, offset)),
            format_month(add_months(end_month, offset)),
        )
        for offset in (0, -12)
    ]
    return when(start_month.isNotNull(), concat_ws(" vs ", *periods))


def format_long_date(day: Column) -> Column:
    """Format a date for display, such as `05 January 2026`."""
    return date_format(day, "dd MMMM yyyy")


def in_reload_window(
    source_month: Column, as_of: Column, window_months: int = RELOAD_WINDOW_MONTHS
) -> Column:
    """Return whether a `YYYY-MM` source month is in the window ending with the UTC month of `as_of`. Never null."""
    age_months = month_index(utc_date(as_of)) - month_index(parse_month(source_month))
    return coalesce(age_months.between(0, window_months - 1), lit(False))


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss` followed by `Z` or an offset. Return null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_time(timestamp: Column) -> Column:
    """Return a timestamp's UTC time of day as `HH:mm:ss`."""
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    parts = (second_of_day / 3600, second_of_day % 3600 / 60, second_of_day % 60)
    hours, minutes, seconds = (
        lpad(part.cast("int").cast("string"), 2, "0") for part in parts
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)
