"""Current lifecycle status and status change history for each household.

The default as-of date is the latest purchase date across all households, never the system date, so results are reproducible.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    datediff,
    inline,
    lead,
    least,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)

from tillwise.config import ACTIVE_DAYS, CHURN_DAYS, TRAILING_DAYS
from tillwise.frames.joins import join_lookup
from tillwise.frames.small import date_span, scalar_max, materialize_with_span
from tillwise.functions.amounts import safe_divide, sum_money
from tillwise.functions.dates import in_trailing_days
from tillwise.functions.labels import (
    ACTIVE,
    AT_RISK,
    CHURNED,
    UNKNOWN,
    lifecycle_status,
)
from tillwise.operators.cleaning import with_category
from tillwise.operators.intervals import visits


def last_purchases(fact: DataFrame) -> DataFrame:
    """Return each household's `last_purchase_date`."""
    return fact.groupBy("household_key").agg(F.max("date").alias("last_purchase_date"))


def filter_sales_as_of(fact: DataFrame, as_of: date | None) -> DataFrame:
    """Return sales on or before `as_of`, or all sales if it is None."""
    return fact if as_of is None else fact.filter(col("date") <= as_of)


def customer_current(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each household's last purchase date, days of inactivity and status on `as_of` (default: the latest date)."""
    return with_current_status(last_purchases(filter_sales_as_of(fact, as_of)), as_of)


def with_current_status(
    households: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Add `current_lapsed_days` and `current_status`. The query fails if a `last_purchase_date` is after `as_of`."""
    if as_of is None:
        households, _, as_of = materialize_with_span(households, "last_purchase_date")
    lapsed_days = datediff(lit(as_of), "last_purchase_date")
    validated_days = when(
        lapsed_days < 0, raise_error("A last purchase lies after as_of")
    ).otherwise(lapsed_days)
    with_lapsed_days = households.withColumn("current_lapsed_days", validated_days)
    return with_lapsed_days.withColumn(
        "current_status", lifecycle_status(col("current_lapsed_days"), UNKNOWN)
    )


def churn_flag(current: DataFrame, threshold: int = CHURN_DAYS) -> DataFrame:
    """Label households as churned after more than `threshold` days of inactivity, otherwise as active."""
    lapsed_days = col("current_lapsed_days")
    status = when(lapsed_days > threshold, CHURNED).otherwise(ACTIVE).alias("status")
    return current.select(
        "household_key",
        "last_purchase_date",
        lapsed_days.alias("days_since_prior"),
        status,
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions for the number of households with a status, the count per status and the churn rate."""
    status = col("current_status")
    return [
        count(status).alias("households"),
        count_if(status == ACTIVE).alias("active_households"),
        count_if(status == AT_RISK).alias("at_risk_households"),
        count_if(status == CHURNED).alias("churned_households"),
        safe_divide(count_if(status == CHURNED), count(status)).alias("churn_rate"),
    ]


def lifecycle_kpis(current: DataFrame, households: DataFrame) -> DataFrame:
    """Compute a cube of status counts and churn rate by age and income band. A null band marks a total across it."""
    return (
        current.join(households, "household_key")
        .cube("age_desc", "income_desc")
        .agg(*status_counts())
    )


def at_risk_gross_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row with the current at-risk household count and their sales in the year to the calendar's last date."""
    _, as_of = date_span(calendar)
    in_last_year = in_trailing_days(col("date"), as_of, TRAILING_DAYS)
    households = fact.groupBy("household_key").agg(
        F.max("date").alias("last_purchase_date"),
        sum_money(where=in_last_year).alias("last_year_sales"),
    )
    return _filter_at_risk(with_current_status(households)).agg(
        as_of.alias("as_of_date"),
        count("*").alias("at_risk_households"),
        sum_money("last_year_sales").alias("at_risk_sales"),
    )


def at_risk_drillthrough(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Return the full purchase history of currently at-risk households, with last purchase date and days of inactivity."""
    recency_cols = ["last_purchase_date", "current_lapsed_days"]
    at_risk = _filter_at_risk(current).select("household_key", *recency_cols)
    return join_lookup(fact, at_risk, ["household_key"]).select(
        *fact.columns, *recency_cols
    )


def store_lists(drillthrough: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate a drill-through by store and household, with all-time totals and sales for the calendar's trailing year."""
    _, as_of = date_span(calendar)
    return drillthrough.groupBy("store_id", "household_key", "current_lapsed_days").agg(
        F.max("date").alias("last_store_purchase"),
        count("*").alias("lines"),
        countDistinct("basket_id").alias("baskets"),
        sum_money().alias("gross_sales"),
        sum_money(where=in_trailing_days(col("date"), as_of, TRAILING_DAYS)).alias(
            "ltm_sales"
        ),
    )


def department_lifecycle_stage(
    fact: DataFrame, product: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute recency and lifecycle stage per household and department, as of the calendar's last date."""
    return (
        with_category(fact, product, "department")
        .groupBy("household_key", "department")
        .agg(F.max("date").alias("last_purchase_date"))
        .withColumn(
            "days_since_last_purchase",
            datediff(scalar_max(calendar), "last_purchase_date"),
        )
        .withColumn(
            "lifecycle_stage", lifecycle_status(col("days_since_last_purchase"))
        )
    )


def lapse_alerts(household_visits: DataFrame) -> DataFrame:
    """Generate the alerts following each visit: 'at_risk' and 'churned' on inactivity, 'won_back' on a return after churn.

    A household's last visit produces the alerts that would fire if it never returned, including future-dated ones.
    """
    next_date = col("next_date")
    return _explode_events(
        household_visits,
        _event_struct(_lapse_date(ACTIVE_DAYS), "at_risk"),
        _event_struct(_lapse_date(CHURN_DAYS), "churned"),
        _event_struct(when(_lapse_date(CHURN_DAYS).isNotNull(), next_date), "won_back"),
    ).select(
        "household_key",
        col("event_date").alias("alert_date"),
        col("event").alias("alert"),
        col("date").alias("last_purchase_date"),
    )


def status_history(fact: DataFrame) -> DataFrame:
    """Build each household's SCD Type 2 status history, from its first purchase to the latest date in `fact`.

    Periods start at status changes, which are derived directly from visits without generating a row per day.
    """
    household_window = Window.partitionBy("household_key")
    household_visits = visits(fact).withColumn(
        "is_first", row_number().over(household_window.orderBy("date")) == 1
    )
    changes = _explode_events(
        household_visits,
        _event_struct(when(col("is_first"), col("date")), ACTIVE),
        _event_struct(_lapse_date(ACTIVE_DAYS), AT_RISK),
        _event_struct(_lapse_date(CHURN_DAYS), CHURNED),
        _event_struct(
            when(_lapse_date(ACTIVE_DAYS).isNotNull(), col("next_date")), ACTIVE
        ),
    )
    period_end = lead("event_date").over(household_window.orderBy("event_date")) - 1
    periods, _, latest_date = materialize_with_span(
        changes.withColumn("until", period_end)
    )
    valid_to = least("until", latest_date)
    return periods.filter(col("event_date") <= latest_date).select(
        "household_key",
        col("event_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        col("event").alias("status"),
        (valid_to == latest_date).alias("is_current"),
    )


def _filter_at_risk(current: DataFrame) -> DataFrame:
    return current.filter(col("current_status") == AT_RISK)


def _lapse_date(threshold_days: int) -> Column:
    """Return the date when inactivity after a visit exceeds `threshold_days`, or null if the next visit occurs by then."""
    lapse_date = date_add("date", threshold_days + 1)
    return when(col("next_date").isNull() | (col("next_date") > lapse_date), lapse_date)


def _event_struct(event_date: Column, event_name: str) -> Column:
    return struct(event_date.alias("event_date"), lit(event_name).alias("event"))


def _explode_events(household_visits: DataFrame, *events: Column) -> DataFrame:
    return household_visits.select(
        "household_key", "date", inline(array(*events))
    ).dropna(subset="event_date")
