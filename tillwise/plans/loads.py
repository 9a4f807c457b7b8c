"""Jobs that each run one step of the star schema load, overwriting their target tables.

The customer tables are built from the stored sales fact table. Given a processed folder, the jobs reuse its
fact table and rules; given a raw folder, they materialize the fact table first.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwise.config import Rules
from tillwise.frames.concurrency import parallel_map
from tillwise.frames.small import union_by_name
from tillwise.functions.labels import UNKNOWN
from tillwise.operators.integrity import enforce_constraints
from tillwise.operators.rfm import segment_summary
from tillwise.plans.support import ensure_materialized, init_job, publish_reports, store
from tillwise.sources import tables

log = logging.getLogger(__name__)

# Tables written by `build_dimensions`, mapped to the columns used for their min and max dates.
_DATE_COLUMNS = {
    tables.DIM_HOUSEHOLD: None,
    tables.DIM_PRODUCT: None,
    tables.DIM_CAMPAIGN: ("start_date", "end_date"),
    tables.DIM_CALENDAR: ("date", "date"),
    tables.FACT_REDEMPTIONS: ("date", "date"),
}


def clean_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write the sales fact table, excluding fuel, points, outliers, surcharges and the incomplete month."""
    star = init_job(spark, folder, output, rules, reloads_sales=True)
    store(star, tables.FACT_TRANSACTIONS)
    return star.sales


def build_dimensions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write the household, product, campaign and calendar dimensions and the redemptions fact; return row counts."""
    star = init_job(spark, folder, output, rules, share_passes=True)
    star.raw.require(*tables.LOAD_INPUTS)
    parallel_map(spark, partial(store, star), _DATE_COLUMNS)
    log.info(
        "%d households have a known age",
        star.households.filter(col("age_desc") != UNKNOWN).count(),
    )

    def summarize(table: tables.Table) -> DataFrame:
        start_col, end_col = _DATE_COLUMNS[table] or [lit(None).cast("date")] * 2
        return star.table(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(start_col).alias("first_date"),
            F.max(end_col).alias("last_date"),
        )

    return union_by_name([summarize(table) for table in _DATE_COLUMNS])


def build_dim_rfm(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write each household's RFM scores, segment and lifecycle stage."""
    star = init_job(spark, folder, output, rules)
    ensure_materialized(star)
    store(star, tables.DIM_RFM)
    publish_reports(
        star.warehouse, {"segment_summary": lambda: segment_summary(star.rfm)}
    )
    return star.rfm


def build_customer_current(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write each household's last purchase, recency and status, which stores use for win-back targeting."""
    star = init_job(spark, folder, output, rules)
    ensure_materialized(star)
    store(star, tables.DIM_CUSTOMER_CURRENT)
    return star.current


def build_monthly_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write month-end snapshots of each household's spend, recency and status, including months with no purchases."""
    star = init_job(spark, folder, output, rules)
    ensure_materialized(star)
    store(star, tables.FACT_MONTHLY_SNAPSHOTS)
    monthly_counts = star.snapshots.groupBy("month_start").count()
    rows, households, months = (
        monthly_counts.agg(F.sum("count"), F.max("count"), count("*")).fillna(0).first()
    )
    log.info(
        "Wrote %d snapshots; %d households times %d months is %d",
        rows,
        households,
        months,
        households * months,
    )
    return star.snapshots


def status_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write each household's status history as validity periods (SCD Type 2) for point-in-time lookups."""
    star = init_job(spark, folder, output, rules)
    store(star, tables.DIM_STATUS_HISTORY)
    return star.table(tables.DIM_STATUS_HISTORY)


def fact_campaign_enrollment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the bridge table linking each campaign to the households it targeted."""
    star = init_job(spark, folder, output)
    star.raw.require(tables.CAMPAIGN_TABLE)
    store(star, tables.FACT_CAMPAIGN_ENROLLMENT)
    return star.enrollment


def build_dim_promotion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one display and mailer per product, store and week, so promotion reports can run on a processed folder."""
    star = init_job(spark, folder, output)
    star.raw.require(tables.CAUSAL_DATA)
    store(star, tables.DIM_PROMOTION)
    return star.promotions


def conform_fact_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write the cleaned line items that satisfy the primary key and NOT NULL constraints, and quarantine violations."""
    star = init_job(spark, folder, output, rules)
    conformed = enforce_constraints(star.sales, tables.FACT_TRANSACTIONS_CONFORMED)
    outputs = {
        tables.FACT_TRANSACTIONS_CONFORMED: conformed.loaded,
        tables.CONFORM_QUARANTINE: conformed.quarantined,
    }

    def write_and_count(table: tables.Table) -> int:
        # Skip the rebalance: apart from the few rows with duplicate keys, the data is still in source order.
        star.warehouse.write(table, outputs[table], rebalance=False)
        return star.table(table).count()

    counts = parallel_map(spark, write_and_count, outputs)
    log.info(
        "Loaded %d lines, quarantined %d and dropped %d copies",
        *counts,
        conformed.dropped_copies
    )
    return star.table(tables.FACT_TRANSACTIONS_CONFORMED)
