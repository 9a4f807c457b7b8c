"""Current and monthly reports on customer lifecycle status: active, at risk or churned."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.measures.selection import SALES_ATTRIBUTES, Dimensions, Filters, Selection
from tillwise.operators import lifecycle, snapshots
from tillwise.sources.warehouse import Warehouse
from tillwise.star import StarSchema


def at_risk_gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of currently at-risk households and their gross sales over the trailing year."""
    star = StarSchema(spark, folder)
    return lifecycle.at_risk_gross_sales(star.sales, star.calendar)


def at_risk_drillthrough(
    spark: SparkSession, folder: str, where: Filters | None = None
) -> DataFrame:
    """Return the purchases of currently at-risk households, for store outreach.

    `where` filters the purchases by store, date, product or household. It does not affect at-risk status.
    """
    return _purchases_at_risk(StarSchema(spark, folder), where)


def at_risk_store_lists(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    where: Filters | None = None,
) -> DataFrame:
    """Return each store's at-risk households and their spend at that store, filtered by `where`.

    The lists and their underlying purchases are written to `output`, partitioned by `store_id`.
    """
    star = StarSchema(spark, folder)
    base_path = Warehouse.at(spark, output).folder

    def write_by_store(name: str, df: DataFrame) -> DataFrame:
        writer = df.hint("rebalance", "store_id").write.partitionBy("store_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{base_path}/{name}"
        )
        return (
            spark.read.schema(df.schema)
            .parquet(f"{base_path}/{name}")
            .select(*df.columns)
        )

    purchases = write_by_store("at_risk_store_lines", _purchases_at_risk(star, where))
    return write_by_store(
        "at_risk_store_lists", lifecycle.store_lists(purchases, star.calendar)
    )


def churn_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each household as churned after more than 30 days without a purchase, otherwise as active."""
    return lifecycle.churn_flag(StarSchema(spark, folder).current)


def lifecycle_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute household counts per status and the churn rate, by age and income and overall."""
    star = StarSchema(spark, folder)
    return lifecycle.lifecycle_kpis(star.current, star.households)


def department_lifecycle_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's lifecycle stage per department, to identify department-level churn."""
    star = StarSchema(spark, folder)
    return lifecycle.department_lifecycle_stage(
        star.sales, star.products, star.calendar
    )


def status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count the households in each status at each month end."""
    return snapshots.status_trend(StarSchema(spark, folder).snapshots)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the households that became at risk, churned, reactivated or kept their status in each month."""
    return snapshots.status_transitions(StarSchema(spark, folder).snapshots)


def spend_decline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find households that still purchase but whose three-month spend has halved, an earlier signal than recency."""
    return snapshots.spend_decline_alerts(StarSchema(spark, folder).snapshots)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and spend in subsequent months for each monthly acquisition cohort."""
    return snapshots.cohort_retention(StarSchema(spark, folder).sales)


def _purchases_at_risk(star: StarSchema, where: Filters | None) -> DataFrame:
    dimensions = Dimensions(star)
    selection = Selection.of(where=where).within(SALES_ATTRIBUTES)
    purchases = lifecycle.at_risk_drillthrough(
        dimensions.sales(selection), star.current
    )
    return dimensions.slice(purchases, selection).select(*purchases.columns)
