"""Individual ETL steps, run in isolation to inspect a rule's effect or trace a metric's lineage."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, integrity, rfm, snapshots
from tillwise.plans.segments import rfm_metrics
from tillwise.sources.tables import DIM_HOUSEHOLD, HH_DEMOGRAPHIC
from tillwise.star import StarSchema


def enrich_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items enriched with the product's commodity."""
    star = StarSchema(spark, folder)
    return cleaning.enrich_commodity(star.lines, star.products)


def filter_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items, excluding fuel."""
    star = StarSchema(spark, folder)
    return cleaning.filter_fuel(star.lines, star.products, star.rules)


def filter_non_merchandise(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items, excluding those classified as reward points by the minimum unit price rule."""
    star = StarSchema(spark, folder)
    return cleaning.filter_non_merchandise(star.lines, star.rules)


def cap_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items, excluding those above the quantity cap."""
    star = StarSchema(spark, folder)
    return cleaning.cap_quantity(star.lines, star.rules)


def filter_positive_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items, excluding those whose loyalty card discount is null or positive (a surcharge)."""
    return cleaning.filter_positive_discount(StarSchema(spark, folder).lines)


def apply_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items from complete months only."""
    star = StarSchema(spark, folder)
    return cleaning.apply_cutoff(star.lines, star.rules)


def day_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items with a date derived from the day number."""
    star = StarSchema(spark, folder)
    return cleaning.day_to_date(star.lines, star.rules)


def total_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items with the absolute total of loyalty card and coupon discounts."""
    return cleaning.total_discount(StarSchema(spark, folder).lines)


def parse_trans_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items with the transaction time parsed into hour, minute and label."""
    return cleaning.parse_trans_time(StarSchema(spark, folder).lines)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return all demographic records conformed to the household dimension's types and defaults."""
    return integrity.conform_schema(
        StarSchema(spark, folder).raw.read(HH_DEMOGRAPHIC), DIM_HOUSEHOLD
    )


def recency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's RFM metrics and recency score."""
    return rfm.recency_score(rfm_metrics(spark, folder))


def fm_scores_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return RFM scores with frequency and monetary value ranked across all households."""
    return rfm.fm_scores_ranked(recency_score(spark, folder))


def fm_scores_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return RFM scores with frequency and monetary value binned by the quartiles of recently active households."""
    return rfm.fm_scores_active(recency_score(spark, folder))


def rfm_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's scores and three-digit RFM code."""
    return rfm.rfm_code(fm_scores_ranked(spark, folder))


def rfm_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's scores and RFM segment."""
    return rfm.rfm_segment(fm_scores_ranked(spark, folder))


def rfm_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's recency score and corresponding lifecycle stage."""
    return rfm.rfm_lifecycle(recency_score(spark, folder))


def customer_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the household-month spine for the monthly snapshots."""
    return snapshots.customer_month_spine(
        _get_monthly_activity(spark, folder).select("household_key", "month_start")
    )


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend, basket count and last purchase date per household and month."""
    return snapshots.monthly_activity(_get_monthly_activity(spark, folder))


def forward_fill_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly activity with each household's last purchase date forward-filled across inactive months."""
    return snapshots.carry_last_purchase(monthly_activity(spark, folder))


def month_end_lapse(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly activity with days since last purchase as of each month end."""
    return snapshots.month_end_lapse(forward_fill_last_purchase(spark, folder))


def rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly activity with each household's rolling three-month spend."""
    return snapshots.rolling_spend(monthly_activity(spark, folder))


def _get_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.shopping_months(StarSchema(spark, folder).sales)
