"""Month-end household snapshots and the trend reports derived from them.

Line items are aggregated to one row per household and month before any window function runs, so each
window partition is bounded by the number of months, regardless of the household's transaction volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    datediff,
    lag,
    last_day,
    lit,
)

from tillwise.config import NO_PURCHASE_DAYS
from tillwise.frames.series import fill_months
from tillwise.frames.small import materialize_with_span
from tillwise.functions.amounts import to_money, zero_if_null, safe_divide, sum_money
from tillwise.functions.dates import month_start, months_from
from tillwise.functions.labels import (
    ACTIVE,
    AT_RISK,
    NOT_YET_SHOPPING,
    lifecycle_status,
)
from tillwise.sources.tables import FACT_MONTHLY_SNAPSHOTS

ROLLING_MONTHS = 3


def monthly_snapshots(fact: DataFrame) -> DataFrame:
    """Compute spend, visits, rolling spend, lapsed days and status per household and month in the fact's range."""
    return snapshots_from_activity(shopping_months(fact))


def shopping_months(fact: DataFrame) -> DataFrame:
    """Aggregate spend, distinct baskets and last purchase date for each household and month with a purchase."""
    return fact.groupBy("household_key", month_start()).agg(
        sum_money().alias("monthly_spend"),
        countDistinct("basket_id").alias("monthly_visits"),
        F.max("date").alias("last_purchase_date"),
    )


def snapshots_from_activity(months: DataFrame) -> DataFrame:
    """Build monthly snapshots from the output of `shopping_months`."""
    return (
        monthly_activity(months)
        .transform(carry_last_purchase)
        .transform(rolling_spend)
        .transform(month_end_lapse)
        .withColumn("status", lifecycle_status(col("lapsed_days"), NOT_YET_SHOPPING))
        .select(*FACT_MONTHLY_SNAPSHOTS.columns)
    )


def customer_month_spine(months: DataFrame) -> DataFrame:
    """Fill in each household's missing months over the full date range, including before its first purchase."""
    months, first_month, last_month = materialize_with_span(months, "month_start")
    return fill_months(months, ["household_key"], first_month, last_month)


def monthly_activity(months: DataFrame) -> DataFrame:
    """Expand `shopping_months` to the full month spine, zero-filling spend and visits for inactive months."""
    zero_filled = {
        "monthly_spend": to_money("monthly_spend"),
        "monthly_visits": zero_if_null("monthly_visits"),
    }
    return customer_month_spine(months).withColumns(zero_filled)


def carry_last_purchase(activity: DataFrame) -> DataFrame:
    """Forward-fill `last_purchase_date` into months without a purchase."""
    cumulative_window = _household_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return activity.withColumn(
        "last_purchase_date", F.max("last_purchase_date").over(cumulative_window)
    )


def rolling_spend(activity: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Add `rolling_<months>m_spend` over a trailing window ending in the current month, allowing partial windows."""
    rolling_window = _household_month_window().rowsBetween(
        1 - months, Window.currentRow
    )
    return activity.withColumn(
        f"rolling_{months}m_spend",
        to_money(F.sum("monthly_spend").over(rolling_window)),
    )


def month_end_lapse(
    activity: DataFrame, no_purchase: int = NO_PURCHASE_DAYS
) -> DataFrame:
    """Add `month_end` and `lapsed_days` from the last purchase to month end (`no_purchase` if there is none yet)."""
    month_end = last_day("month_start")
    lapsed_days = coalesce(datediff(month_end, "last_purchase_date"), lit(no_purchase))
    return activity.withColumns({"month_end": month_end, "lapsed_days": lapsed_days})


def status_trend(snapshots: DataFrame) -> DataFrame:
    """Count households per month and status."""
    return snapshots.groupBy("month_start", "status").agg(
        count("*").alias("households")
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute household count, share of the source status and prior spend per month and status transition."""
    household_window = _household_month_window()
    transitions = snapshots.select(
        "month_start",
        lag("status").over(household_window).alias("from_status"),
        col("status").alias("to_status"),
        lag("rolling_3m_spend").over(household_window).alias("prior_3m_spend"),
    ).dropna(subset="from_status")
    group_cols = ["month_start", "from_status", "to_status"]
    transition_totals = transitions.groupBy(*group_cols).agg(
        count("*").alias("households"),
        sum_money("prior_3m_spend").alias("prior_3m_spend"),
    )
    share = safe_divide(
        "households",
        F.sum("households").over(Window.partitionBy("month_start", "from_status")),
    )
    return transition_totals.select(
        *group_cols, "households", share.alias("share"), "prior_3m_spend"
    )


def spend_decline_alerts(snapshots: DataFrame) -> DataFrame:
    """Return active or at-risk households whose rolling spend fell by at least 50% from the previous period."""
    recent = col("rolling_3m_spend")
    prior = col("prior_3m_spend")
    return (
        snapshots.withColumn(
            "prior_3m_spend",
            lag(recent, ROLLING_MONTHS).over(_household_month_window()),
        )
        .filter(
            col("status").isin(ACTIVE, AT_RISK) & (prior > 0) & (recent * 2 <= prior)
        )
        .select(
            "household_key",
            "month_start",
            "status",
            recent,
            prior,
            (1 - safe_divide(recent, prior)).alias("decline"),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for household cohorts defined by first purchase month."""
    monthly_sales = fact.groupBy("household_key", month_start()).agg(
        F.sum("sales_value").alias("sales_value")
    )
    cohort_activity = (
        monthly_sales.withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("household_key")),
        )
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("shoppers"), sum_money().alias("gross_sales"))
    )
    cohort_activity, _, last_month = materialize_with_span(
        cohort_activity, "month_start"
    )
    # Every household shops in its cohort's first month, so the maximum shopper count is the cohort size.
    cohort_size = F.max("shoppers").over(Window.partitionBy("cohort_month"))
    return fill_months(
        cohort_activity, ["cohort_month"], col("cohort_month"), last_month
    ).select(
        "cohort_month",
        months_from("cohort_month", "month_start").alias("months_since"),
        cohort_size.alias("cohort_households"),
        zero_if_null("shoppers").alias("shopping_households"),
        safe_divide("shoppers", cohort_size).alias("retention"),
        to_money("gross_sales").alias("gross_sales"),
    )


def _household_month_window() -> WindowSpec:
    return Window.partitionBy("household_key").orderBy("month_start")
