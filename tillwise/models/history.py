"""Point-in-time household purchase history features, shared by the predictive models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.functions.amounts import sum_money
from tillwise.operators.sales import daily_household_sales

# Lookback windows, in days, over which visits and spend are aggregated.
LOOKBACKS = (30, 90, 180, 365)


def history_aggregates(days_ago: Column) -> list[Column]:
    """Return aggregate expressions over a household's daily sales, restricted to `days_ago` >= 0.

    The aggregates are `recency` and `tenure`, the days since the last and first purchase (null if there are
    no purchases), and `visits_<days>` and `spend_<days>` for each lookback window.
    """
    elapsed_days = when(days_ago >= 0, days_ago)
    aggregates = [
        F.min(elapsed_days).alias("recency"),
        F.max(elapsed_days).alias("tenure"),
    ]
    for days in LOOKBACKS:
        aggregates.append(count_if(elapsed_days < days).alias(f"visits_{days}"))
        aggregates.append(sum_money(where=elapsed_days < days).alias(f"spend_{days}"))
    return aggregates


def histories_at_origins(
    fact: DataFrame, days_back: int, horizon: int, origins: int, spacing: int
) -> tuple[DataFrame, DataFrame]:
    """Return training and scoring sets of household histories, labelled with `next_visits` and `next_spend`.

    The scoring origin is `days_back` days before the latest date. The training `origins` are at least
    `horizon` days earlier, so their labels are complete by the scoring origin and no later data leaks into a model.
    They are `spacing` days apart, or closer if the date range is short, and each has at least a month of prior data.
    """
    span_aggregates = F.max("date").cast("string"), datediff(
        F.max("date"), F.min("date")
    )
    daily_sales, last_date, span_days = materialize_with_aggregates(
        daily_household_sales(fact), *span_aggregates
    )
    last_date_col = lit(last_date).cast("date")
    available_days = (span_days or 0) - days_back - horizon - LOOKBACKS[0]
    step = min(spacing, available_days / (origins - 1))
    training_offsets = (
        sorted({horizon + round(step * i) for i in range(origins)})
        if available_days >= 0
        else []
    )
    days_ago = col("days_ago")
    in_horizon = days_ago.between(-horizon, -1)
    labels = count_if(in_horizon).alias("next_visits"), sum_money(
        where=in_horizon
    ).alias("next_spend")
    histories = materialize(
        # A household has at most one row per day. Repartition by household before exploding the rows per origin.
        daily_sales.repartition("household_key")
        .withColumn("shift", explode(lit([0, *training_offsets])))
        .withColumn(
            "days_ago", datediff(last_date_col, "date") - days_back - col("shift")
        )
        .groupBy("household_key", "shift")
        .agg(*history_aggregates(days_ago), *labels)
        .dropna(subset="recency")
    )
    return histories.filter(col("shift") > 0), histories.filter(col("shift") == 0)


def days_observed(lookback: int) -> Column:
    """Return the days in the lookback window on which the household was a customer, assuming at least 30 days of tenure."""
    return least(greatest(col("tenure") + 1, lit(30)), lit(lookback))


def daily_spend(lookback: int) -> Column:
    """Return the average spend per observed day in the lookback window, floored at 0."""
    return greatest(col(f"spend_{lookback}").cast("double"), lit(0.0)) / days_observed(
        lookback
    )


def missed_visits() -> Column:
    """Return the expected number of visits since the household's last one, at its historical visit rate."""
    return coalesce(col("recency") * col("visits_365") / days_observed(365), lit(0.0))


def log_amount(column: Column | str) -> Column:
    """Return ln(1 + x), treating null and negative values as 0."""
    return log1p(greatest(column, lit(0)))
