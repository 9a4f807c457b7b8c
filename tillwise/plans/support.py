"""Shared helpers for write jobs: open the warehouse, materialize dependencies and publish auxiliary reports."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit, when

from tillwise.config import Rules
from tillwise.frames.concurrency import parallel_map
from tillwise.functions.amounts import safe_divide, sum_money
from tillwise.operators.cleaning import label_rejects
from tillwise.operators.dimensions import dim_product
from tillwise.sources.rule_files import resolve_stored_rules, save_rules
from tillwise.sources.tables import (
    APPENDED_FILES,
    DIM_PRODUCT,
    DIM_RFM,
    FACT_MONTHLY_SNAPSHOTS,
    FACT_TRANSACTIONS,
    PRODUCT,
    RECEIVED_UPDATES,
    TRANSACTION_DATA,
    Table,
)
from tillwise.sources.warehouse import MONTH, Warehouse
from tillwise.star import StarSchema

log = logging.getLogger(__name__)

# Reserved names that undeclared transaction columns cannot use.
RESERVED_COLUMN_NAMES = frozenset(
    {*FACT_TRANSACTIONS.columns, "reject_reason", "change", "file_name", MONTH}
)

# The sales column in each of the three tables that reconcile to total sales.
_SALES_COLUMN_BY_TABLE = {
    FACT_TRANSACTIONS: "sales_value",
    DIM_RFM: "monetary",
    FACT_MONTHLY_SNAPSHOTS: "monthly_spend",
}

_MAX_LOGGED_ROWS = 60


def init_job(
    spark: SparkSession,
    folder: str,
    output: str | None,
    rules: Rules | None = None,
    *,
    reloads_sales: bool = False,
    share_passes: bool = False,
) -> StarSchema:
    """Return the job's target star schema. `output` defaults to `folder` if it contains a sales fact table.

    Unless `reloads_sales` is set, the job must use the rules of any existing sales fact table in the output.
    """
    if output is None and Warehouse(spark, folder).has(FACT_TRANSACTIONS):
        output = folder
    warehouse = Warehouse.at(spark, output)
    if not reloads_sales and warehouse.has(FACT_TRANSACTIONS):
        rules = resolve_stored_rules(spark, folder, warehouse.folder, rules)
    return StarSchema(spark, folder, rules, warehouse, share_passes)


def store(star: StarSchema, table: Table) -> None:
    """Recompute and write a star schema table, including any undeclared columns from its raw input."""
    if table is FACT_TRANSACTIONS:
        _write_sales_fact(star)
        return
    df = star.derive(table, with_undeclared=True)
    undeclared = [name for name in df.columns if name not in table.columns]
    star.warehouse.write(
        table, dim_product(df) if table is DIM_PRODUCT else df, undeclared=undeclared
    )


def ensure_materialized(star: StarSchema, *tables: Table) -> None:
    """Materialize the sales fact table and then `tables`, skipping any that are already fully written."""

    def ensure_table(table: Table) -> None:
        star.warehouse.recover(table)
        if star.warehouse.is_finished(table):
            log.info("Using the stored %s", star.warehouse.path(table))
        else:
            store(star, table)

    ensure_table(FACT_TRANSACTIONS)
    parallel_map(star.spark, ensure_table, tables)


def publish_reports(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Write each auxiliary report to `reports/<name>`, log a preview and return the stored reports by name."""

    def publish_report(name: str) -> DataFrame:
        report_df = reports[name]()
        table = Table(f"reports/{name}", dict(report_df.dtypes))
        warehouse.write(table, report_df)
        stored_df = warehouse.read(table)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                warehouse.path(table),
                stored_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return stored_df

    return dict(zip(reports, parallel_map(warehouse.spark, publish_report, reports)))


def summarize_table(star: StarSchema, table: Table, *extra_aggs: Column) -> DataFrame:
    """Return one row with the table name, row count, household count and sales (where applicable) and `extra_aggs`."""
    aggs = [lit(table.name).alias("table_name"), count("*").alias("row_count")]
    if "household_key" in table.columns:
        aggs.append(countDistinct("household_key").alias("households"))
    if table in _SALES_COLUMN_BY_TABLE:
        aggs.append(sum_money(_SALES_COLUMN_BY_TABLE[table]).alias("gross_sales"))
    return star.table(table).agg(*aggs, *extra_aggs)


def _write_sales_fact(star: StarSchema) -> None:
    """Write the sales fact table and collect cleaning metrics in the same pass.

    Transactions arrive roughly in date order, so the write skips the shuffle. The update and appended-file
    histories are cleared because nothing has been applied to the new table yet.
    """
    star.raw.require(TRANSACTION_DATA, PRODUCT)
    for history_table in filter(star.warehouse.has, (RECEIVED_UPDATES, APPENDED_FILES)):
        star.warehouse.empty(history_table)
    lines_df = star.raw.read_with_undeclared(
        TRANSACTION_DATA, reserved=RESERVED_COLUMN_NAMES
    )
    undeclared = lines_df.columns[len(TRANSACTION_DATA.columns) :]
    observation = Observation()
    is_valid = col("reject_reason").isNull()
    sales = col("sales_value").cast("double")
    labelled_df = label_rejects(lines_df, star.raw.read(PRODUCT), star.rules).observe(
        observation,
        count("*").alias("read"),
        count_if(is_valid).alias("kept"),
        safe_divide(100 * F.sum(when(is_valid, sales)), F.sum(sales)).alias("percent"),
    )
    star.warehouse.write(
        FACT_TRANSACTIONS,
        labelled_df.filter(is_valid),
        rebalance=False,
        undeclared=undeclared,
    )
    save_rules(star.spark, star.warehouse.folder, star.rules)
    n_read, n_valid, revenue_pct = observation.get.values()
    log.info(
        "Cleaning read %d lines, removed %d and kept %d, with %.2f%% of the revenue",
        n_read,
        n_read - n_valid,
        n_valid,
        revenue_pct,
    )
