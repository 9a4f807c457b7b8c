"""Reports on recency, frequency and monetary (RFM) scores and segments."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import rfm
from tillwise.star import StarSchema


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days since last purchase, basket count and total spend per household."""
    return rfm.rfm_metrics(rfm.household_totals(StarSchema(spark, folder).sales))


def rfm_active_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment households using frequency and monetary quartiles from recently active households only."""
    return rfm.rfm_active_scores(rfm_metrics(spark, folder))


def approx_fm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute frequency and monetary scores from approximate quartiles to avoid a global sort in daily runs."""
    return rfm.fm_scores_approximate(rfm_metrics(spark, folder).drop("recency_days"))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return household count and mean recency per segment, most recent first."""
    return rfm.segment_summary(StarSchema(spark, folder).rfm)


def segment_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the segments from `rfm_active_scores` with household inactivity to check that they are consistent."""
    return rfm.segment_validation(rfm_active_scores(spark, folder))


def segment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's size, mean RFM metrics, sales share and common scores."""
    return rfm.segment_scorecard(StarSchema(spark, folder).rfm)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return household count and lifetime spend for segment transitions over the last 90 days."""
    return rfm.segment_migration(StarSchema(spark, folder).sales)
