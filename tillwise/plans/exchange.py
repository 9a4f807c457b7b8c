"""CSV ingestion and export jobs."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    lit,
    map_keys,
    try_element_at,
    when,
)

from tillwise.config import Rules
from tillwise.frames.changes import INSERT
from tillwise.frames.concurrency import parallel_map
from tillwise.frames.joins import join_lookup, split_by_bloom_filter
from tillwise.frames.scratch import materialize
from tillwise.frames.small import union_by_name
from tillwise.functions.amounts import sum_money
from tillwise.operators.cleaning import label_rejects
from tillwise.operators.profiling import summarize_table_sizes
from tillwise.operators.promotions import is_unpromoted, tracked_sales
from tillwise.operators.till_exports import parse_till_exports
from tillwise.plans.refresh import refresh_star_schema
from tillwise.plans.support import (
    RESERVED_COLUMN_NAMES,
    ensure_materialized,
    init_job,
    store,
)
from tillwise.sources import tables
from tillwise.sources.csv_files import (
    normalize_column_name,
    read_csv,
    read_csv_columns,
    write_csv,
)
from tillwise.sources.raw import RawTableReader
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse
from tillwise.star import StarSchema

log = logging.getLogger(__name__)

_MAX_UNDECLARED_COLUMNS = 1000


def ingest_transaction_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse CSV till exports using each file's header and quarantine rows that fail schema validation.

    Returns every data row with an `accepted` flag. The quarantine records the file, position, raw text and reason.
    """
    warehouse = Warehouse.at(spark, output)
    is_rejected = col("reject_reason").isNotNull()
    parsed = parse_till_exports(RawTableReader(spark, folder).till_exports()).drop(
        "undeclared"
    )
    lines = materialize(
        parsed.withColumn("raw_text", when(is_rejected, col("raw_text")))
    )
    table_filters = {
        tables.INGESTED_TRANSACTIONS: ~is_rejected,
        tables.INGEST_QUARANTINE: is_rejected,
    }
    parallel_map(
        spark,
        lambda table: warehouse.write(table, lines.filter(table_filters[table])),
        table_filters,
    )
    stored_dfs = [
        warehouse.read(table).withColumn(
            "accepted", lit(table is tables.INGESTED_TRANSACTIONS)
        )
        for table in table_filters
    ]
    return union_by_name(stored_dfs).select(
        "file_name", "accepted", *tables.LINE_COLUMNS
    )


def append_till_exports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Append valid rows from new CSV till exports to the sales fact table; return it with `file_name` and `till_note`.

    Undeclared columns are preserved. Rows that fail schema validation or a cleaning rule are quarantined.
    Files are marked as loaded only in the last step; until then, a retry replaces rows from any earlier attempt.
    """
    star = init_job(spark, folder, output, rules)
    warehouse = star.warehouse
    is_valid = col("reject_reason").isNull()
    ensure_materialized(star)
    parallel_map(
        spark, warehouse.open, (tables.APPENDED_FILES, tables.APPEND_QUARANTINE)
    )
    new_exports = join_lookup(
        star.raw.till_exports(),
        star.table(tables.APPENDED_FILES),
        ["file_name"],
        "left_anti",
    )
    lines = materialize(
        _validate_lines(star, new_exports).withColumn("change", lit(INSERT))
    )

    undeclared = _undeclared_columns(lines.filter(is_valid))
    sales = lines.filter(is_valid).withColumns(undeclared)
    warehouse.merge(
        tables.FACT_TRANSACTIONS,
        sales,
        key=["file_name"],
        undeclared=["file_name", *undeclared],
    )
    warehouse.merge(tables.APPEND_QUARANTINE, lines.filter(~is_valid))
    warehouse.merge(
        tables.APPENDED_FILES,
        new_exports.select("file_name", lit(INSERT).alias("change")),
    )

    fact_df = warehouse.scan(tables.FACT_TRANSACTIONS)
    extra_cols = {
        name: col(name) if name in fact_df.columns else lit(None)
        for name in ("file_name", "till_note")
    }
    return fact_df.select(
        *tables.FACT_TRANSACTIONS.columns,
        *(extra_cols[name].cast("string").alias(name) for name in extra_cols),
    )


def dim_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the product dimension to CSV with all text preserved, and return the export read back from disk."""
    path = _export_table(
        StarSchema(spark, folder), tables.DIM_PRODUCT, Warehouse.at(spark, output)
    )
    return _read_exported_table(spark, tables.DIM_PRODUCT, path)


def fact_csv_reload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the sales fact table to CSV, read four columns back, and return daily control totals."""
    fact = tables.FACT_TRANSACTIONS
    path = _export_table(StarSchema(spark, folder), fact, Warehouse.at(spark, output))
    read_schema = {
        name: fact.columns[name]
        for name in ("household_key", "basket_id", "sales_value", "date")
    }
    baskets = (
        read_csv_columns(spark, path, read_schema)
        .groupBy("date", "household_key", "basket_id")
        .agg(
            count("*").alias("lines"),
            count("sales_value").alias("priced"),
            F.sum("sales_value").alias("sales"),
        )
    )
    return baskets.groupBy("date").agg(
        F.sum("lines").alias("lines"),
        countDistinct("household_key").alias("households"),
        countDistinct("basket_id").alias("baskets"),
        F.sum(col("lines") - col("priced")).alias("null_sales_lines"),
        sum_money("sales").alias("gross_sales"),
    )


def export_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the eleven model tables to CSV for the reporting tool; return each export's row and column counts."""
    exported = _export_model(
        StarSchema(spark, folder, share_passes=True), Warehouse.at(spark, output)
    )
    return summarize_table_sizes({table.name: df for table, df in exported.items()})


def publish_report_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Load all eleven tables required by the measures, export them to CSV, and verify the exported files.

    Returns each export's row count, with a `control_total` for sales, coupons sent and baseline units.
    """
    output = Warehouse.at(spark, output).folder
    star = init_job(spark, folder, output, rules, reloads_sales=True)
    star.raw.require(tables.CAMPAIGN_TABLE, tables.CAUSAL_DATA)
    refresh_star_schema(spark, folder, output, rules)
    parallel_map(
        spark,
        partial(store, star),
        (tables.FACT_CAMPAIGN_ENROLLMENT, tables.DIM_PROMOTION),
    )
    exported = _export_model(star, star.warehouse)

    sales = exported[tables.FACT_TRANSACTIONS]
    unpromoted = materialize(exported[tables.DIM_PROMOTION].filter(is_unpromoted()))
    baseline_sales, _ = split_by_bloom_filter(
        sales, unpromoted, tables.DIM_PROMOTION.key
    )
    coupons_sent = exported[tables.FACT_CAMPAIGN_ENROLLMENT].groupBy("campaign").count()
    control_values = {
        tables.FACT_TRANSACTIONS: sales.select("sales_value"),
        tables.FACT_CAMPAIGN_ENROLLMENT: coupons_sent.join(
            exported[tables.DIM_CAMPAIGN], "campaign", "semi"
        ).select("count"),
        tables.DIM_PROMOTION: tracked_sales(baseline_sales, unpromoted).select("units"),
    }

    def summarize(table: Table) -> DataFrame:
        stats = exported[table].agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        if table not in control_values:
            return stats
        return stats.withColumn(
            "control_total",
            control_values[table].toDF("amount").agg(sum_money("amount")).scalar(),
        )

    return union_by_name([summarize(table) for table in exported])


def _validate_lines(star: StarSchema, exports: DataFrame) -> DataFrame:
    """Parse all rows of `exports` into the fact table's columns; invalid rows keep their raw text and reject reason."""
    parsed = parse_till_exports(exports).withColumnRenamed("reject_reason", "fault")
    reason = coalesce("fault", "reject_reason")
    labelled = label_rejects(parsed, star.products, star.rules)
    return labelled.withColumns(
        {"reject_reason": reason, "raw_text": when(reason.isNotNull(), col("raw_text"))}
    )


def _undeclared_columns(lines: DataFrame) -> dict[str, Column]:
    """Return a column expression for each key in the `undeclared` map, keyed by a unique normalized column name."""
    headers = (
        lines.select(explode(map_keys("undeclared")))
        .distinct()
        .take(_MAX_UNDECLARED_COLUMNS + 1)
    )
    if len(headers) > _MAX_UNDECLARED_COLUMNS:
        raise ValueError(
            f"The exports have more than {_MAX_UNDECLARED_COLUMNS} undeclared columns"
        )
    columns = {}
    for (header,) in sorted(
        headers, key=lambda row: (row[0] != normalize_column_name(row[0]), row[0])
    ):
        name = normalize_column_name(header)
        while name in columns or name in RESERVED_COLUMN_NAMES:
            name += "_"
        columns[name] = try_element_at("undeclared", lit(header))
    return columns


def _export_model(star: StarSchema, target: Warehouse) -> dict[Table, DataFrame]:
    def export(table: Table) -> tuple[Table, DataFrame]:
        return table, _read_exported_table(
            star.spark, table, _export_table(star, table, target)
        )

    return dict(parallel_map(star.spark, export, tables.REPORT_TABLES))


def _export_table(star: StarSchema, table: Table, target: Warehouse) -> str:
    path = f"{target.path(table)}.csv"
    write_csv(star.table(table), path)
    log.info("Exported %s", path)
    return path


def _read_exported_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return read_csv(
        spark,
        path,
        table.columns,
        multiline="string" in table.columns.values(),
        line_end="\n",
    )
