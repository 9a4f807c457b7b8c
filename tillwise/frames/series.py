"""Fill gaps in sparse time series without cross-joining keys and periods.

Each row generates the missing periods up to the next row, so the dense output is never shuffled.
The input has one row per key and period, so each window partition is bounded by the length of the calendar.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from tillwise.functions.dates import months_from


def fill_days(
    df: DataFrame, keys: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per key and `date` from `start_date` to `end_date`; added rows are null in all other columns."""
    return _fill_periods(
        df,
        keys,
        "date",
        start_date,
        end_date,
        lambda start, end: datediff(end, start),
        date_add,
    )


def fill_months(
    df: DataFrame, keys: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per key and `month_start` from the month of `start_date` to the month of `end_date`."""
    return _fill_periods(
        df, keys, "month_start", start_date, end_date, months_from, add_months
    )


def _fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start_date: Column,
    end_date: Column,
    periods_between: Callable[[str, Column | str], Column],
    add_periods: Callable[[str, str], Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(period_col)
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    with_neighbors_df = df.withColumns(
        {"_first": start_date, "_last": end_date}
    ).withColumns(
        {
            "_previous": lag(period_col).over(window),
            "_next": lead(period_col).over(window),
        }
    )
    offsets = sequence(
        when(
            col("_previous").isNull(), periods_between(period_col, "_first")
        ).otherwise(0),
        coalesce(
            periods_between(period_col, "_next") - 1,
            periods_between(period_col, "_last"),
        ),
    )
    return with_neighbors_df.withColumn("_step", explode(offsets)).select(
        *keys,
        add_periods(period_col, "_step").alias(period_col),
        *(when(col("_step") == 0, col(name)).alias(name) for name in value_cols),
    )
