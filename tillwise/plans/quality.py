"""Data quality reports for the raw data and the tables derived from it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.frames.concurrency import parallel_map
from tillwise.frames.small import union_by_name
from tillwise.operators import cleaning, dimensions, integrity, profiling
from tillwise.operators.integrity import ForeignKeys
from tillwise.operators.reconciliation import reconcile
from tillwise.plans.support import publish_reports
from tillwise.sources import tables
from tillwise.sources.raw import RawTableReader
from tillwise.sources.warehouse import Warehouse
from tillwise.star import StarSchema

log = logging.getLogger(__name__)


def raw_data_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a single-row profile of the raw data: filter impact, discount sign errors and demographic coverage.

    Writes table sizes, top quantities, summary statistics, anomalous rows and demographics to `output`/reports.
    """
    star = StarSchema(spark, folder)
    raw_tables = star.raw.require(*tables.SOURCE_TABLES)
    lines = star.lines
    products = star.products
    demographics = star.raw.read(tables.HH_DEMOGRAPHIC)
    merchandise = cleaning.filter_merchandise(lines, products, star.rules)
    reports = publish_reports(
        Warehouse.at(spark, output),
        {
            "describe_metrics": lambda: profiling.describe_metrics(merchandise),
            "raw_data_profile": lambda: profiling.raw_data_profile(
                lines, products, demographics, star.rules
            ),
            "table_census": lambda: profiling.summarize_table_sizes(raw_tables),
            "top_quantities": lambda: profiling.top_quantities(merchandise, products),
            "discount_anomaly_rows": lambda: profiling.discount_anomaly_rows(lines),
            "demographic_distribution": lambda: profiling.demographic_distribution(
                demographics
            ),
        },
    )
    profile = reports["raw_data_profile"]
    if anomaly_count := profile.first().positive_either_rows:
        log.warning(
            "%d lines have a positive discount; see the report discount_anomaly_rows",
            anomaly_count,
        )
    return profile


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns of the eight raw tables as a completeness check."""
    return profiling.summarize_table_sizes(
        RawTableReader(spark, folder).as_delivered(*tables.SOURCE_TABLES)
    )


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Break down all raw line items by the first cleaning rule they fail, and report the revenue retained."""
    star = StarSchema(spark, folder)
    return cleaning.cleaning_report(star.lines, star.products, star.rules)


def filter_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the row count and maximum quantity before and after filtering out fuel and points."""
    star = StarSchema(spark, folder)
    return profiling.filter_impact(star.lines, star.products, star.rules)


def basket_value_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the monthly average basket value before and after cleaning."""
    star = StarSchema(spark, folder)
    return cleaning.basket_value_distortion(star.lines, star.products, star.rules)


def top_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest quantities, excluding fuel and points, to verify that they are real merchandise."""
    star = StarSchema(spark, folder)
    return profiling.top_quantities(
        cleaning.filter_merchandise(star.lines, star.products, star.rules),
        star.products,
    )


def describe_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for quantity, sales, discounts and transaction time, excluding fuel and points."""
    star = StarSchema(spark, folder)
    return profiling.describe_metrics(
        cleaning.filter_merchandise(star.lines, star.products, star.rules)
    )


def discount_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw line items with a positive (price-increasing) loyalty card or coupon discount."""
    return profiling.discount_anomaly_counts(StarSchema(spark, folder).lines)


def discount_anomaly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items with a positive (price-increasing) loyalty card or coupon discount."""
    return profiling.discount_anomaly_rows(StarSchema(spark, folder).lines)


def bulk_low_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw line items with a quantity above 10,000 and a sales value below 5.00."""
    star = StarSchema(spark, folder)
    return profiling.bulk_low_value_rows(star.lines, star.products)


def demographic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many purchasing households have demographic data."""
    star = StarSchema(spark, folder)
    return profiling.demographic_coverage(
        star.lines, star.raw.read(tables.HH_DEMOGRAPHIC)
    )


def demographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count households with demographic data by age, by income and by composition."""
    return profiling.demographic_distribution(
        RawTableReader(spark, folder).read(tables.HH_DEMOGRAPHIC)
    )


def orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows whose product, household or campaign foreign key has no matching dimension row."""
    star = StarSchema(spark, folder)
    foreign_keys = [
        ForeignKeys(
            tables.FACT_TRANSACTIONS.name, star.sales, ["product_id", "household_key"]
        ),
        ForeignKeys(
            tables.FACT_REDEMPTIONS.name,
            star.redemptions,
            ["household_key", "campaign"],
        ),
        ForeignKeys(
            tables.FACT_CAMPAIGN_ENROLLMENT.name,
            star.enrollment,
            ["household_key", "campaign"],
        ),
    ]
    dimensions = {
        "product_id": star.products,
        "household_key": star.households,
        "campaign": star.campaigns,
    }
    return integrity.orphan_check(foreign_keys, dimensions)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the declared primary key and NOT NULL constraints in the six base tables."""
    star = StarSchema(spark, folder)
    base_dfs = {table: star.table(table) for table in tables.BASE_TABLES}
    base_dfs[tables.DIM_PRODUCT] = dimensions.dim_product(star.products)
    return union_by_name(
        [integrity.constraint_audit(df, table) for table, df in base_dfs.items()]
    )


def reconcile_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check per household that the sales fact is clean and reconciles with the scores, current state and snapshots."""
    star = StarSchema(spark, folder, share_passes=True)
    derived_dfs = parallel_map(
        spark, star.table, [tables.DIM_HOUSEHOLD, *tables.CUSTOMER_TABLES]
    )
    return reconcile(
        cleaning.label_rejects(star.sales, star.products, star.rules), *derived_dfs
    )
