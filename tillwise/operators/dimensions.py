"""Build the dimension tables and small fact tables of the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    try_element_at,
    weekday,
    weekofyear,
    year,
)

from tillwise.config import DEFAULT_RULES, Rules
from tillwise.functions.dates import date_of_day
from tillwise.functions.labels import OTHER_CAMPAIGN_TYPE
from tillwise.operators.cleaning import apply_cutoff, day_to_date
from tillwise.sources.tables import DIM_HOUSEHOLD, DIM_PROMOTION

# Display label for each campaign type code.
CAMPAIGN_TYPE_LABELS = {"TypeA": "Personalized", "TypeB": "Targeted", "TypeC": "Mass"}


def household_day_bounds(lines: DataFrame) -> DataFrame:
    """Return each household's first and last `day_no`, which is enough to build the household and calendar dimensions."""
    bounds = lines.groupBy("household_key").agg(
        array(F.min("day_no"), F.max("day_no")).alias("span")
    )
    return bounds.select("household_key", explode("span").alias("day_no"))


def dim_product(product: DataFrame) -> DataFrame:
    """Build the product dimension for storage and export, converting empty strings to null to match CSV semantics."""
    return product.replace("", None)


def dim_household(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return every household in the raw log, including fuel-only ones, with 'Unknown' for missing attributes."""
    households = lines.select("household_key").distinct()
    return households.join(demographics, "household_key", "left").fillna(
        dict(DIM_HOUSEHOLD.defaults)
    )


def dim_campaign(campaign_desc: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the campaign dimension, adding the type label (null for unknown codes), dates and duration in days."""
    labels = create_map(
        *(lit(text) for pair in CAMPAIGN_TYPE_LABELS.items() for text in pair)
    )
    return campaign_desc.withColumns(
        {
            "campaign_type_label": try_element_at(labels, col("description")),
            "start_date": date_of_day("start_day", rules.anchor),
            "end_date": date_of_day("end_day", rules.anchor),
            "duration_days": col("end_day") - col("start_day"),
        }
    )


def campaign_type() -> Column:
    """Return the campaign type used in reports: the dimension's type label, or 'Other' if it is null."""
    return coalesce("campaign_type_label", lit(OTHER_CAMPAIGN_TYPE)).alias(
        "campaign_type"
    )


def dim_calendar(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per day in the raw log's date range, ignoring the cutoff. Uses ISO weeks, with Monday as day 1."""
    bounds = lines.agg(F.min("day_no").alias("first"), F.max("day_no").alias("last"))
    days = day_to_date(
        bounds.select(explode(sequence("first", "last")).alias("day_no")), rules
    )
    day_of_week = weekday("date") + 1
    return days.select(
        "date",
        "day_no",
        day_of_week.alias("day_of_week"),
        date_format("date", "EEEE").alias("day_name"),
        dayofmonth("date").alias("day_of_month"),
        weekofyear("date").alias("week_of_year"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        date_format("date", "MMM").alias("month_short"),
        quarter("date").alias("quarter"),
        date_format("date", "QQQ").alias("quarter_name"),
        year("date").alias("year"),
        date_format("date", "yyyy-MM").alias("year_month"),
        (day_of_week >= 6).alias("is_weekend"),
    )


def dim_promotion(causal_data: DataFrame) -> DataFrame:
    """Deduplicate promotions to one display and mailer code per product, store and week.

    Rows with a null code are dropped. Conflicts are resolved by taking the maximum of each code
    independently, so any promotion takes precedence over '0' (no promotion).
    """
    code_cols = ["display", "mailer"]
    complete_rows = causal_data.dropna(subset=code_cols)
    return complete_rows.groupBy(*DIM_PROMOTION.key).agg(
        *(F.max(name).alias(name) for name in code_cols)
    )


def fact_redemptions(
    coupon_redempt: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the coupon redemption fact, adding `date` and applying the same cutoff as the sales fact."""
    return day_to_date(apply_cutoff(coupon_redempt, rules), rules)


def fact_campaign_enrollment(campaign_table: DataFrame) -> DataFrame:
    """Build the bridge table between households and the campaigns that targeted them, one row per pair."""
    return campaign_table.groupBy("household_key", "campaign").agg(
        F.max("description").alias("description")
    )
