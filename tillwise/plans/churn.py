"""Inter-purchase interval reports used to validate the churn threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import Rules
from tillwise.frames.concurrency import run_concurrently
from tillwise.frames.scratch import materialize
from tillwise.operators import intervals, rfm
from tillwise.plans.support import ensure_materialized, init_job, publish_reports
from tillwise.star import StarSchema


def churn_threshold_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Evaluate the 30-day churn threshold against the purchase intervals in the stored sales fact table.

    Writes the interval histogram, threshold sensitivity and segment validation reports to `output`/reports.
    """
    star = init_job(spark, folder, output, rules)
    ensure_materialized(star)
    basket_sales = F.sum("sales_value").alias("sales_value")
    baskets = materialize(
        star.sales.groupBy("household_key", "date", "basket_id").agg(basket_sales)
    )
    frequencies, metrics = run_concurrently(
        spark,
        lambda: materialize(
            intervals.gap_frequencies(intervals.purchase_intervals(baskets))
        ),
        lambda: rfm.rfm_metrics(rfm.household_totals(baskets)),
    )
    recency = metrics.select(metrics.recency_days.alias("current_lapsed_days"))
    publish_reports(
        star.warehouse,
        {
            "interval_histogram": lambda: intervals.interval_histogram(
                frequencies
            ).orderBy("bin"),
            "threshold_sensitivity": lambda: intervals.threshold_sensitivity(recency),
            "segment_validation": lambda: rfm.segment_validation(
                rfm.rfm_active_scores(metrics)
            ),
        },
    )
    return intervals.interval_fence(intervals.interval_stats(frequencies))


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days between consecutive purchase dates for each household."""
    return intervals.purchase_intervals(StarSchema(spark, folder).sales)


def interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact percentiles of all purchase intervals."""
    return intervals.interval_stats(_gap_frequencies(StarSchema(spark, folder)))


def interval_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper outlier fence for purchase intervals and the churn threshold as a multiple of the median."""
    fence = intervals.interval_fence(interval_stats(spark, folder))
    return fence.select(
        "p25", "p50", "p75", "iqr", "upper_fence", "threshold_days", "median_multiple"
    )


def interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchase intervals in two-day bins, up to 120 days."""
    return intervals.interval_histogram(_gap_frequencies(StarSchema(spark, folder)))


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the households that a churn threshold of 15, 30 or 90 days would currently flag for outreach."""
    return intervals.threshold_sensitivity(StarSchema(spark, folder).current)


def household_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag households whose inactivity is unusually long relative to their own purchase cadence."""
    return intervals.household_cadence(StarSchema(spark, folder).sales)


def return_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the survival curve: the probability of no repeat purchase after a given number of days."""
    return intervals.return_curve(StarSchema(spark, folder).sales)


def _gap_frequencies(star: StarSchema) -> DataFrame:
    return intervals.gap_frequencies(intervals.purchase_intervals(star.sales))
