"""Reconcile the customer tables with the sales fact to detect inconsistencies caused by partial rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillwise.frames.small import union_by_name
from tillwise.functions.amounts import sum_money


def reconcile(
    labelled_fact: DataFrame,
    households: DataFrame,
    rfm: DataFrame,
    current_status: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Count `failing_households` per check. Checking by household catches errors that cancel out in a grand total.

    `labelled_fact` is the sales fact with a `reject_reason` column from reapplying the cleaning rules.
    """
    source_metrics = union_by_name(
        [
            labelled_fact.groupBy("household_key").agg(
                count("reject_reason").alias("unclean_lines"),
                sum_money().alias("sales"),
                F.max("date").alias("last_sale"),
            ),
            households.select("household_key", lit(True).alias("is_listed")),
            rfm.select("household_key", "recency_days", "monetary"),
            current_status.select(
                "household_key", "last_purchase_date", "current_lapsed_days"
            ),
            snapshots.groupBy("household_key").agg(
                sum_money("monthly_spend").alias("snapshot_sales")
            ),
        ]
    )
    household_metrics = source_metrics.groupBy("household_key").agg(
        *(F.max(name).alias(name) for name in source_metrics.columns[1:])
    )
    checks = {
        "sales_are_clean": coalesce(col("unclean_lines") == 0, lit(True)),
        "household_is_listed": col("is_listed").isNotNull(),
        "rfm_spend_equals_sales": col("monetary").eqNullSafe(col("sales")),
        "snapshot_spend_equals_sales": col("snapshot_sales").eqNullSafe(col("sales")),
        "last_purchase_equals_last_sale": col("last_purchase_date").eqNullSafe(
            col("last_sale")
        ),
        "recency_equals_lapse": col("recency_days").eqNullSafe(
            col("current_lapsed_days")
        ),
    }
    return (
        household_metrics.agg(
            *(count_if(~condition).alias(name) for name, condition in checks.items())
        )
        .unpivot([], list(checks), "check_name", "failing_households")
        .withColumn("passed", col("failing_households") == 0)
    )
