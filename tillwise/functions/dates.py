"""Column expressions for day numbers, calendar months and date labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    date_sub,
    lit,
    month,
    trunc,
    when,
    year,
)

_LABEL_FORMAT = "MMM d, yyyy"


def date_of_day(day_column: str, anchor_date: date) -> Column:
    """Convert a day number to a date, where day 1 is `anchor_date`."""
    return date_add(lit(anchor_date), col(day_column).cast("int") - 1)


def month_start(date_column: Column | str = "date") -> Column:
    """Truncate `date_column` to the first day of its month, aliased as `month_start`."""
    return trunc(date_column, "month").alias("month_start")


def months_from(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def in_trailing_days(date_column: Column, end_date: Column, num_days: int) -> Column:
    """Check whether `date_column` falls in the trailing window of `num_days` days ending on `end_date`, inclusive."""
    return date_column.between(date_sub(end_date, num_days - 1), end_date)


def date_range_label(start: Column | str, end: Column | str) -> Column:
    """Format a date range as a label, such as 'Dec 1, 2025 - Dec 11, 2025'."""
    return concat(
        date_format(start, _LABEL_FORMAT), lit(" - "), date_format(end, _LABEL_FORMAT)
    )


def valid_hhmm_or_null(time_column: str = "trans_time") -> Column:
    """Return the HHMM value if it is a valid time of day, otherwise null."""
    hhmm = col(time_column)
    return when(hhmm.between(0, 2359) & (hhmm % 100 < 60), hhmm)
