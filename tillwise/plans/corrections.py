"""Jobs that merge `transaction_updates` into stored tables.

Each job first builds any required tables missing from `output`, using only the transaction log. All jobs
are restartable and idempotent. The processed folder records every update received, so batches may arrive
out of order, overlap or be replayed.
"""

from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillwise.config import Rules
from tillwise.frames.changes import INSERT, UNCHANGED, UPDATE, compare_versions
from tillwise.frames.concurrency import run_concurrently
from tillwise.frames.scratch import materialize
from tillwise.frames.small import union_by_name
from tillwise.functions.labels import AT_RISK
from tillwise.operators.cleaning import day_to_date
from tillwise.operators.corrections import (
    CorrectionScope,
    corrected_log,
    recompute_snapshots,
    recompute_totals,
    build_fact_changes,
    find_correction_scope,
)
from tillwise.operators.dimensions import dim_calendar, dim_household
from tillwise.operators.lifecycle import with_current_status
from tillwise.operators.rfm import score_households
from tillwise.plans.refresh import refresh_star_schema
from tillwise.plans.support import ensure_materialized, init_job, summarize_table
from tillwise.sources.raw import RawTableReader
from tillwise.sources.tables import (
    DIM_CALENDAR,
    DIM_CUSTOMER_CURRENT,
    DIM_HOUSEHOLD,
    DIM_RFM,
    FACT_MONTHLY_SNAPSHOTS,
    FACT_TRANSACTIONS,
    HH_DEMOGRAPHIC,
    LINE_KEY,
    MODEL_TABLES,
    RECEIVED_UPDATES,
    TRANSACTION_UPDATES,
    Table,
)
from tillwise.sources.warehouse import Warehouse
from tillwise.star import StarSchema

# Exclusive `issued_at` cutoff for the first of the two update batches.
FIRST_DELIVERY_END = datetime(2025, 12, 17, tzinfo=timezone.utc)

_STATUS_COLUMN = {
    DIM_RFM: "lifecycle_stage",
    DIM_CUSTOMER_CURRENT: "current_status",
    FACT_MONTHLY_SNAPSHOTS: "status",
}


def upsert_fact_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Upsert a batch of late-arriving and corrected line items into the sales fact table and return the table.

    The batch is read from the `updates` folder if given, otherwise from the raw `folder`. Any stored dimensions,
    scores, current state and snapshots are updated to match a full load of the corrected transaction log.
    """
    batch = _open_correction_batch(spark, folder, output, rules, updates)
    batch.apply_everywhere()
    return batch.star.sales


def incremental_rfm_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Apply corrections to the stored RFM scores and current state; return every household's `change`.

    Scores are rank-based, so households with no corrections of their own can also change.
    """
    batch = _open_correction_batch(spark, folder, output, rules, updates)
    return _merge_scores(batch.star, batch.touched)


def restate_monthly_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Apply corrections to the stored month-end snapshots; return the inserted, updated and deleted rows."""
    batch = _open_correction_batch(spark, folder, output, rules, updates)
    return _merge_snapshots(batch.star, batch.touched)


def correct_star_schema(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
    first_delivery_end: datetime = FIRST_DELIVERY_END,
) -> DataFrame:
    """Run a full load, apply the updates in two batches, and summarize the nine stored tables after each run.

    The summaries show each batch's effect on row counts, sales and at-risk households.
    """
    output = Warehouse.at(spark, output).folder
    updates = _read_updates(spark, folder)
    is_first_batch = col("issued_at") < first_delivery_end
    refresh_star_schema(spark, folder, output, rules)
    star = init_job(spark, folder, output, rules)
    summaries = [_summarize_tables(star, 0)]
    for run_no, batch_df in enumerate(
        [updates.filter(is_first_batch), updates.filter(~is_first_batch)], 1
    ):
        _CorrectionBatch(star, batch_df).apply_everywhere()
        summaries.append(_summarize_tables(star, run_no))
    return union_by_name(summaries)


class _CorrectionBatch:
    """A batch of corrections staged in the warehouse.

    `updates` holds all received updates for line items with a pending update.
    `changes` holds the resulting change set for the sales fact table.
    """

    def __init__(self, star: StarSchema, batch_df: DataFrame):
        self.star = star
        star.warehouse.open(RECEIVED_UPDATES)
        incoming = day_to_date(batch_df, star.rules).distinct()
        new_df = incoming.join(
            star.table(RECEIVED_UPDATES), list(RECEIVED_UPDATES.key), "left_anti"
        )
        star.warehouse.merge(
            RECEIVED_UPDATES,
            new_df.withColumns({"is_pending": lit(True), "change": lit(INSERT)}),
        )
        received = star.table(RECEIVED_UPDATES)
        self.updates = materialize(
            received.join(received.filter("is_pending"), list(LINE_KEY), "left_semi")
        )
        self.changes = materialize(
            build_fact_changes(self.updates, star.products, star.rules)
        )

    @cached_property
    def touched(self) -> CorrectionScope:
        return find_correction_scope(self.changes, self.updates, self.star.sales)

    def apply_everywhere(self) -> None:
        """Merge the batch into all affected stored tables and mark its updates as applied.

        The fact table is merged after the others because the merge overwrites a line item's previous household.
        """
        star, warehouse = self.star, self.star.warehouse
        merges = {
            DIM_HOUSEHOLD: self._merge_households,
            DIM_CALENDAR: self._extend_calendar,
        }
        tasks = [merge for table, merge in merges.items() if warehouse.has(table)]
        if warehouse.has(DIM_RFM) or warehouse.has(DIM_CUSTOMER_CURRENT):
            tasks.append(partial(_merge_scores, star, self.touched))
        if warehouse.has(FACT_MONTHLY_SNAPSHOTS):
            tasks.append(partial(_merge_snapshots, star, self.touched))
        run_concurrently(star.spark, *tasks)
        warehouse.merge(FACT_TRANSACTIONS, self.changes)
        applied = self.updates.filter("is_pending").withColumns(
            {"is_pending": lit(False), "change": lit(UPDATE)}
        )
        warehouse.merge(RECEIVED_UPDATES, applied)

    def _merge_households(self) -> None:
        """Sync the household dimension with the corrected raw log, deleting households left with no line items."""
        star = self.star
        ensure_materialized(star, DIM_HOUSEHOLD)
        lines = corrected_log(star.lines, star.table(RECEIVED_UPDATES))
        source = (
            lines.select("household_key").distinct().withColumn("is_listed", lit(True))
        )
        target = star.households.select("household_key", lit(True).alias("is_listed"))
        changes = materialize(
            compare_versions(target, source, DIM_HOUSEHOLD.key).filter(
                col("change") != UNCHANGED
            )
        )
        households = dim_household(
            changes, star.raw.read_with_undeclared(HH_DEMOGRAPHIC, reserved=["change"])
        )
        dim_changes = households.join(
            changes.select("household_key", "change"), "household_key"
        )
        star.warehouse.merge(
            DIM_HOUSEHOLD,
            dim_changes,
            undeclared=households.columns[len(DIM_HOUSEHOLD.columns) :],
        )

    def _extend_calendar(self) -> None:
        star = self.star
        ensure_materialized(star, DIM_CALENDAR)
        calendar = dim_calendar(
            self.changes.select("day_no").union(star.calendar.select("day_no")),
            star.rules,
        )
        missing_dates = calendar.join(star.calendar, "date", "left_anti")
        star.warehouse.merge(
            DIM_CALENDAR, missing_dates.withColumn("change", lit(INSERT))
        )


def _open_correction_batch(
    spark: SparkSession,
    folder: str,
    output: str | None,
    rules: Rules | None,
    updates: str | None,
):
    batch_df = _read_updates(spark, updates or folder)
    star = init_job(spark, folder, output, rules)
    ensure_materialized(star)
    return _CorrectionBatch(star, batch_df)


def _read_updates(spark: SparkSession, folder: str) -> DataFrame:
    reader = RawTableReader(spark, folder)
    reader.require(TRANSACTION_UPDATES)
    return reader.read(TRANSACTION_UPDATES)


def _summarize_tables(star: StarSchema, run_no: int) -> DataFrame:
    def summarize(table: Table) -> DataFrame:
        at_risk = (
            count_if(col(_STATUS_COLUMN[table]) == AT_RISK)
            if table in _STATUS_COLUMN
            else lit(None)
        )
        return summarize_table(star, table, at_risk.cast("long").alias("at_risk_rows"))

    return materialize(
        union_by_name([summarize(table) for table in MODEL_TABLES]).select(
            lit(run_no).alias("run_no"), "*"
        )
    )


def _merge_scores(star: StarSchema, touched: CorrectionScope) -> DataFrame:
    ensure_materialized(star, DIM_RFM, DIM_CUSTOMER_CURRENT)
    totals = materialize(recompute_totals(star.rfm, star.current, touched))

    def merge_rfm() -> DataFrame:
        scores = score_households(totals)
        changes = compare_versions(
            star.rfm, scores, DIM_RFM.key, {"previous_segment": "rfm_segment"}
        )
        return star.warehouse.merge(DIM_RFM, changes)

    def merge_current() -> None:
        current = with_current_status(totals).select(*DIM_CUSTOMER_CURRENT.columns)
        star.warehouse.merge(
            DIM_CUSTOMER_CURRENT,
            compare_versions(star.current, current, DIM_CUSTOMER_CURRENT.key),
        )

    score_changes, _ = run_concurrently(star.spark, merge_rfm, merge_current)
    return score_changes


def _merge_snapshots(star: StarSchema, touched: CorrectionScope) -> DataFrame:
    ensure_materialized(star, FACT_MONTHLY_SNAPSHOTS)
    restated = recompute_snapshots(star.snapshots, touched)
    changes = compare_versions(
        star.snapshots,
        restated,
        FACT_MONTHLY_SNAPSHOTS.key,
        {"previous_status": "status"},
    )
    return star.warehouse.merge(
        FACT_MONTHLY_SNAPSHOTS, changes.filter(col("change") != UNCHANGED)
    )
