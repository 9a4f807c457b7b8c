"""Streaming jobs. Each returns its stored result after the stream terminates.

Rerunning a job with the same `output` resumes from its checkpoint and processes only new files.
Results are independent of arrival order, batch size and restarts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    trunc,
    when,
)

from tillwise.config import Rules
from tillwise.frames.changes import compare_versions
from tillwise.frames.copies import deduplicate_locally
from tillwise.frames.scratch import materialize
from tillwise.frames.small import create_literal_df, union_by_name
from tillwise.functions.amounts import safe_divide, sum_money
from tillwise.operators.cleaning import label_rejects
from tillwise.operators.corrections import latest_update
from tillwise.operators.dimensions import fact_redemptions
from tillwise.operators.lifecycle import lapse_alerts, with_current_status
from tillwise.sources.rule_files import save_rules
from tillwise.sources.tables import (
    COUPON_REDEMPT,
    FACT_TRANSACTIONS,
    LINE_KEY,
    PRODUCT,
    TRANSACTION_DATA,
    TRANSACTION_UPDATES,
)
from tillwise.streaming.runner import MicroBatch, Pace, StreamRunner
from tillwise.streaming.tables import (
    CLEANING_QUARANTINE,
    CUSTOMER_STATE,
    DAILY_STORE_SALES,
    HOUSEHOLD_DAY_SALES,
    LAPSE_ALERTS,
    LAST_VISITS,
    LATEST_UPDATES,
    REDEMPTION_SALES,
    STREAM_DATES,
)

# Sentinel as-of date for a stream that has not processed any valid transactions yet.
_MIN_DATE = date(1600, 1, 1)


def stream_clean_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append valid lines to the sales fact, quarantine the rest with a reject reason, and return their union."""
    runner = StreamRunner(spark, folder, output, pace, rules)
    labeled_df = label_rejects(
        runner.source(TRANSACTION_DATA), runner.raw.read(PRODUCT), runner.rules
    )
    is_valid = col("reject_reason").isNull()
    outputs = {
        FACT_TRANSACTIONS: labeled_df.filter(is_valid),
        CLEANING_QUARANTINE: labeled_df.filter(~is_valid),
    }
    save_rules(spark, runner.warehouse.folder, runner.rules)
    runner.append(outputs)
    return union_by_name([runner.result(table) for table in outputs])


def stream_daily_store_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain sales, line count, exact basket count and average order value per store and purchase date."""
    runner = StreamRunner(spark, folder, output, pace, rules)
    daily_sales_df = (
        _with_basket_markers(runner.clean_lines(), DAILY_STORE_SALES.key)
        .groupBy(*DAILY_STORE_SALES.key)
        .agg(
            sum_money().alias("gross_sales"),
            count("is_line").alias("transactions"),
            count("is_new_basket").alias("baskets"),
        )
        .withColumn("average_order_value", safe_divide("gross_sales", "baskets"))
    )
    runner.maintain(
        [DAILY_STORE_SALES],
        daily_sales_df,
        lambda batch: batch.upsert(DAILY_STORE_SALES, batch.changed),
    )
    return runner.result(DAILY_STORE_SALES)


def stream_customer_state(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain last purchase date, basket count, spend and status for all households, including inactive ones."""
    runner = StreamRunner(spark, folder, output, pace, rules)
    household_totals_df = (
        _with_basket_markers(runner.clean_lines(), CUSTOMER_STATE.key)
        .groupBy(*CUSTOMER_STATE.key)
        .agg(
            F.max("date").alias("last_purchase_date"),
            count("is_new_basket").alias("frequency"),
            sum_money().alias("monetary"),
        )
    )
    runner.maintain([CUSTOMER_STATE], household_totals_df, _update_customer_state)
    return runner.result(CUSTOMER_STATE)


def stream_lapse_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record at-risk, churn and win-back alerts per household, retracting any that late data invalidates."""
    runner = StreamRunner(spark, folder, output, pace, rules)
    # State per household is its set of purchase dates, so it is bounded by the number of calendar days.
    purchase_dates_df = (
        runner.clean_lines()
        .groupBy("household_key")
        .agg(collect_set("date").alias("dates"))
    )
    runner.maintain(
        [LAPSE_ALERTS, LAST_VISITS, STREAM_DATES], purchase_dates_df, _update_alerts
    )
    return runner.result(LAPSE_ALERTS)


def stream_redemption_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the redemption and transaction streams to get each household's spend on its redemption dates.

    Both sides are aggregated by household and date before the join, so no individual lines are kept in
    state and either side may arrive first.
    """
    runner = StreamRunner(spark, folder, output, pace, rules)
    join_keys = HOUSEHOLD_DAY_SALES.key
    sales_df = runner.clean_lines().select(*join_keys, "sales_value")
    redemptions_df = fact_redemptions(
        runner.source(COUPON_REDEMPT), runner.rules
    ).select(*join_keys, "campaign")
    aggregates_df = (
        union_by_name([sales_df, redemptions_df])
        .groupBy(*join_keys, "campaign")
        .agg(count("*").alias("rows"), sum_money().alias("gross_sales"))
    )
    runner.maintain(
        [REDEMPTION_SALES, HOUSEHOLD_DAY_SALES], aggregates_df, _update_redemption_sales
    )
    return runner.result(REDEMPTION_SALES)


def stream_latest_updates(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest version of each corrected line, handling duplicate and out-of-order updates."""
    runner = StreamRunner(spark, folder, output, pace)
    latest_df = (
        deduplicate_locally(runner.source(TRANSACTION_UPDATES))
        .dropDuplicates([*LINE_KEY, "update_id"])
        .groupBy(*LINE_KEY)
        .agg(latest_update().alias("winner"), count("*").alias("versions"))
        .select("winner.*", "versions")
    )
    runner.maintain(
        [LATEST_UPDATES],
        latest_df,
        lambda batch: batch.upsert(LATEST_UPDATES, batch.changed),
    )
    return runner.result(LATEST_UPDATES)


def _with_basket_markers(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `lines` plus one marker row for the first occurrence of each basket per `key`.

    Streaming aggregations do not support distinct counts. Markers give an exact count using one small state
    entry per basket, distributed across the cluster. A set of baskets per key would skew state toward hot keys.
    """
    markers_df = (
        deduplicate_locally(lines.select(*key, "basket_id"))
        .distinct()
        .withColumn("is_new_basket", lit(True))
    )
    return union_by_name([lines.withColumn("is_line", lit(True)), markers_df])


def _update_customer_state(batch: MicroBatch) -> None:
    """Upsert state for the batch's households, or for all households if the as-of date advances."""
    existing_df = batch.stored(CUSTOMER_STATE)
    # All stored rows share the same as-of date, so it can be derived from any one row.
    previous_as_of_date = _get_max_date(
        existing_df.limit(1), date_add("last_purchase_date", "current_lapsed_days")
    )
    as_of_date = max(
        previous_as_of_date, _get_max_date(batch.changed, "last_purchase_date")
    )
    households_df = (
        _upsert_rows(existing_df, batch.changed, CUSTOMER_STATE.key)
        if as_of_date > previous_as_of_date
        else batch.changed
    )
    batch.upsert(CUSTOMER_STATE, with_current_status(households_df, as_of_date))


def _update_alerts(batch: MicroBatch) -> None:
    """Recompute alerts for the batch's households. If the as-of date advances, add newly due alerts for the rest."""
    households_df = materialize(_with_alert_cutoff_date(batch))
    previous_as_of_date = _get_max_date(batch.stored(STREAM_DATES), "date")
    as_of_date = max(
        previous_as_of_date, _get_max_date(households_df, array_max("dates"))
    )
    alert_date = col("alert_date")

    visits_df = households_df.select(
        "household_key", "dates", posexplode("dates").alias("place", "date")
    )
    revised_alerts_df = lapse_alerts(
        visits_df.withColumn("next_date", get("dates", col("place") + 1))
    )
    months = sequence(
        trunc(F.min("settled"), "month"), lit(as_of_date), expr("interval 1 month")
    )
    existing_df = batch.stored(
        LAPSE_ALERTS, households_df.select(explode(months).alias("alert_date"))
    )
    previous_alerts_df, revised_alerts_df = (
        alerts_df.join(households_df, "household_key")
        .filter(alert_date > col("settled"))
        .select(*LAPSE_ALERTS.columns)
        for alerts_df in (existing_df, revised_alerts_df)
    )
    if as_of_date > previous_as_of_date:
        inactive_df = batch.stored(LAST_VISITS).join(
            households_df, "household_key", "left_anti"
        )
        last_visits_df = inactive_df.withColumn("next_date", lit(None).cast("date"))
        revised_alerts_df = revised_alerts_df.unionByName(
            lapse_alerts(last_visits_df).filter(alert_date > previous_as_of_date)
        )
    batch.merge(
        LAPSE_ALERTS,
        compare_versions(
            previous_alerts_df,
            revised_alerts_df.filter(alert_date <= as_of_date),
            LAPSE_ALERTS.key,
        ),
    )

    # These two tables track progress, so write them last: a retried batch must compute the same alerts.
    batch.upsert(
        LAST_VISITS,
        households_df.withColumns(
            {"date": array_max("dates"), "visits": size("dates")}
        ),
    )
    batch.upsert(
        STREAM_DATES,
        create_literal_df(
            batch.warehouse.spark,
            STREAM_DATES.columns,
            [(LAPSE_ALERTS.name, as_of_date)],
        ),
    )


def _with_alert_cutoff_date(batch: MicroBatch) -> DataFrame:
    """Return the batch's households with sorted `dates` and a `settled` cutoff, after which alerts are recomputed.

    The cutoff is the last stored visit, or the first visit if the household is new or late data added an earlier date.
    """
    last_visits_df = batch.stored(LAST_VISITS, batch.changed)
    has_no_late_visits = size(
        F.filter("dates", lambda visit_date: visit_date <= col("date"))
    ) == col("visits")
    return batch.changed.join(last_visits_df, "household_key", "left").select(
        "household_key",
        sort_array("dates").alias("dates"),
        when(has_no_late_visits, col("date"))
        .otherwise(array_min("dates"))
        .alias("settled"),
    )


def _get_max_date(rows: DataFrame, day: Column | str) -> date:
    return rows.agg(F.max(day)).first()[0] or _MIN_DATE


def _update_redemption_sales(batch: MicroBatch) -> None:
    join_keys = list(HOUSEHOLD_DAY_SALES.key)
    redemption_key = REDEMPTION_SALES.key
    is_sales = col("campaign").isNull()
    sales_df = batch.changed.filter(is_sales).select(
        *join_keys, col("rows").alias("lines"), "gross_sales"
    )
    redemptions_df = batch.changed.filter(~is_sales).select(
        *redemption_key, col("rows").alias("coupons_redeemed")
    )

    affected_df = _upsert_rows(
        batch.stored(REDEMPTION_SALES, sales_df).join(sales_df, join_keys, "left_semi"),
        redemptions_df,
        redemption_key,
    )
    daily_sales_df = _upsert_rows(
        batch.stored(HOUSEHOLD_DAY_SALES, redemptions_df), sales_df, join_keys
    )
    batch.upsert(
        REDEMPTION_SALES,
        affected_df.join(daily_sales_df, join_keys, "left").fillna(
            0, ["lines", "gross_sales"]
        ),
    )
    batch.upsert(HOUSEHOLD_DAY_SALES, sales_df)


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `updates_df` plus the rows of `existing_df` that have no match on `key`."""
    return updates_df.unionByName(
        existing_df.join(updates_df, list(key), "left_anti").select(*updates_df.columns)
    )
