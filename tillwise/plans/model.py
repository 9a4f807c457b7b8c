"""Read-only access to individual star schema tables, loaded from storage if present and derived otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.star import StarSchema


def dim_household(spark: SparkSession, folder: str) -> DataFrame:
    """Return every household in the transaction log with its demographics, using 'Unknown' where they are missing."""
    return StarSchema(spark, folder).households


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaigns with their type label, dates and duration."""
    return StarSchema(spark, folder).campaigns


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day in the raw log's date range, with its weekday, week, month, quarter and year."""
    return StarSchema(spark, folder).calendar


def fact_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return coupon redemptions with their dates, for complete months only."""
    return StarSchema(spark, folder).redemptions


def dim_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RFM metrics, scores and segment of each purchasing household."""
    return StarSchema(spark, folder).rfm


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last purchase, recency in days and status of each purchasing household."""
    return StarSchema(spark, folder).current


def monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end snapshots of each purchasing household's spend, recency and status."""
    return StarSchema(spark, folder).snapshots
