"""Purchase interval statistics and churn threshold analysis.

A visit is a day on which a household made a purchase. There is at most one visit per household per day and
at most one distinct interval length per day of history, so window partitions are bounded by the date range,
even for a skewed household that accounts for a third of all lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    percentile,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwise.config import CHURN_DAYS
from tillwise.frames.ordering import QUARTILES
from tillwise.frames.small import materialize_with_span
from tillwise.functions.amounts import zero_if_null

GAP_PERCENTILES = {**QUARTILES, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# Candidate churn thresholds, each with the start and end of its intervention window in days of inactivity.
CANDIDATE_THRESHOLDS = ((15, 7, 15), (30, 15, 30), (90, 60, 90))

# Tukey's rule: values more than this many interquartile ranges above the third quartile are outliers.
FENCE_FACTOR = 1.5


def visits(fact: DataFrame) -> DataFrame:
    """Return each household's distinct purchase dates with the `next_date` it purchased (null for the last visit)."""
    household_window = Window.partitionBy("household_key").orderBy("date")
    return (
        fact.select("household_key", "date")
        .distinct()
        .withColumn("next_date", lead("date").over(household_window))
    )


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Return each visit after a household's first, with the previous visit date and the `days_between`."""
    return (
        visits(fact)
        .dropna(subset="next_date")
        .select(
            "household_key",
            col("next_date").alias("date"),
            col("date").alias("prev_date"),
            _gap().alias("days_between"),
        )
    )


def gap_frequencies(intervals: DataFrame) -> DataFrame:
    """Count the intervals of each length across all households."""
    return intervals.groupBy("days_between").agg(F.count("*").alias("intervals"))


def interval_stats(frequencies: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact percentiles of the intervals."""
    days = col("days_between")
    weight = col("intervals")
    # High-precision decimals keep the sums exact, avoiding catastrophic cancellation in the one-pass variance.
    powers = (1, days, days.cast("long") * days)
    count, total, sum_squares = (
        F.sum(weight.cast("decimal(19,0)") * power) for power in powers
    )
    variance = try_divide(
        (count * sum_squares - total * total).cast("double"),
        (count * (count - 1)).cast("double"),
    )
    return frequencies.agg(
        zero_if_null(F.sum(weight)).alias("intervals"),
        (total.cast("double") / count.cast("double")).alias("mean_days"),
        sqrt(variance).alias("std_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        *_percentiles(days, GAP_PERCENTILES, weight),
    )


def interval_fence(
    stats: DataFrame, factor: float = FENCE_FACTOR, threshold: int = CHURN_DAYS
) -> DataFrame:
    """Extend `interval_stats` with the IQR, the upper Tukey fence, and `threshold` as a multiple of the median."""
    return stats.withColumns(
        {
            "iqr": col("p75") - col("p25"),
            "upper_fence": _upper_fence(factor),
            "threshold_days": lit(threshold),
            "median_multiple": threshold / col("p50"),
        }
    )


def interval_histogram(
    frequencies: DataFrame, num_bins: int = 60, bin_days: int = 2
) -> DataFrame:
    """Count intervals per bin, including empty bins. The last bin includes its upper edge; longer intervals are excluded."""
    days = col("days_between")
    binned = frequencies.filter(days <= num_bins * bin_days).select(
        least(floor(days / bin_days) + 1, lit(num_bins)).alias("bin"), "intervals"
    )
    empty_bins = frequencies.sparkSession.range(
        1, num_bins + 1, numPartitions=1
    ).select("id", lit(0))
    bin_number = col("bin").cast("int")
    edges = ((bin_number - 1) * bin_days).alias("from_days"), (
        bin_number * bin_days
    ).alias("to_days")
    return (
        binned.union(empty_bins)
        .groupBy(bin_number.alias("bin"), *edges)
        .agg(F.sum("intervals").alias("intervals"))
    )


def threshold_sensitivity(
    current: DataFrame,
    candidates: Sequence[tuple[int, int, int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the households currently in each candidate threshold's intervention window (bounds inclusive)."""
    threshold_structs = [
        struct(
            lit(threshold).alias("threshold_days"),
            lit(start).alias("window_start"),
            lit(end).alias("window_end"),
            count_if(col("current_lapsed_days").between(start, end)).alias(
                "households"
            ),
        )
        for threshold, start, end in candidates
    ]
    return current.agg(array(*threshold_structs).alias("rows")).select(inline("rows"))


def household_cadence(fact: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Compute interval quartiles and the upper fence per repeat household, and flag inactivity beyond that fence."""
    household_stats, _, latest_date = materialize_with_span(
        visits(fact)
        .groupBy("household_key")
        .agg(
            F.count("next_date").alias("intervals"),
            *_percentiles(_gap(), QUARTILES),
            F.max("date").alias("date"),
        )
    )
    return (
        household_stats.filter(col("intervals") > 0)
        .withColumns(
            {
                "upper_fence": _upper_fence(factor),
                "lapsed_days": datediff(latest_date, "date"),
            }
        )
        .withColumn("overdue", col("lapsed_days") > col("upper_fence"))
        .drop("date")
    )


def return_curve(fact: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability that a household has not returned after each number of days.

    Every visit starts an interval. A household's last interval is still open and is right-censored at the
    latest date, so unlike `purchase_intervals`, this accounts for households that never returned.
    """
    open_since = when(col("next_date").isNull(), col("date"))
    interval_counts = (
        visits(fact)
        .groupBy(_gap().alias("gap"), open_since.alias("open_since"))
        .count()
    )
    interval_counts, _, latest_date = materialize_with_span(
        interval_counts, "open_since"
    )
    duration = coalesce("gap", datediff(latest_date, "open_since"))
    risk_table = (
        interval_counts.withColumn("length", duration)
        .filter(col("length") > 0)
        .withColumn("days_away", explode(sequence(lit(1), "length")))
        .groupBy("days_away")
        .agg(
            F.sum("count").alias("spells_at_risk"),
            zero_if_null(
                F.sum(when(col("gap") == col("days_away"), col("count")))
            ).alias("returned"),
        )
    )
    conditional_survival = 1 - col("returned") / col("spells_at_risk")
    # The unpartitioned window holds only one row per day of history.
    return risk_table.withColumn(
        "still_away", product(conditional_survival).over(Window.orderBy("days_away"))
    )


def _gap() -> Column:
    return datediff("next_date", "date")


def _percentiles(
    value: Column, fractions: dict[str, float], weight: Column | int = 1
) -> list[Column]:
    values = percentile(value, list(fractions.values()), weight)
    return [values[index].alias(name) for index, name in enumerate(fractions)]


def _upper_fence(factor: float) -> Column:
    return col("p75") + factor * (col("p75") - col("p25"))
