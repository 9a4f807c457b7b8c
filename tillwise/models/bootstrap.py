"""Bootstrap confidence intervals for each campaign type's net lift."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile, sequence, xxhash64

from tillwise.frames.scratch import materialize
from tillwise.functions.amounts import sum_money
from tillwise.operators.attribution import (
    COHORT_SALES,
    cohort_sales,
    with_relative_lifts,
)
from tillwise.operators.dimensions import campaign_type


def bootstrap_lift_interval(
    members: DataFrame,
    campaigns: DataFrame,
    confidence_level: float = 0.95,
    num_replicates: int = 1000,
) -> DataFrame:
    """Return the household count, net lift and its percentile bootstrap interval for each campaign type.

    A household's memberships are not independent, so they are resampled together: each replicate weights
    each household by a Poisson draw. Tasks pre-aggregate per replicate, so that shuffle does not grow with
    the number of households. Draws are hash-based, which makes them deterministic across runs and retries.
    """
    households = materialize(
        members.groupBy("campaign_type", "household_key").agg(*cohort_sales())
    )
    observed = households.groupBy("campaign_type").agg(
        F.count("*").alias("households"),
        *(sum_money(name).alias(name) for name in COHORT_SALES)
    )
    resampled = (
        households.withColumns(
            {name: (col(name) * 100).cast("long") for name in COHORT_SALES}
        )
        .repartition(
            members.sparkSession.sparkContext.defaultParallelism, "household_key"
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(num_replicates))))
        .withColumn("draws", _poisson_draw(xxhash64("household_key", "replicate")))
        .groupBy("campaign_type", "replicate")
        .agg(*(F.sum(col(name) * col("draws")).alias(name) for name in COHORT_SALES))
    )
    bounds = percentile(
        "net_lift", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    )
    intervals = (
        with_relative_lifts(resampled)
        .groupBy("campaign_type")
        .agg(bounds[0].alias("lower_bound"), bounds[1].alias("upper_bound"))
    )
    return (
        campaigns.select(campaign_type())
        .distinct()
        .join(with_relative_lifts(observed), "campaign_type", "left")
        .join(intervals, "campaign_type", "left")
        .select("campaign_type", "households", "net_lift", "lower_bound", "upper_bound")
        .fillna(0, ["households", "net_lift"])
    )


def _poisson_draw(hash_value: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson variate with mean 1 by inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
    return sum(
        (hash_value >= int((probability - 0.5) * 2**64)).cast("int")
        for probability in cdf
    )
