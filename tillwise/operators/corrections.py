"""Apply late-arriving and corrected transaction lines to the sales fact and its derived tables.

Only households affected by a correction are re-aggregated from line level. All others are reused
from the stored tables, which gives the same result as a full rebuild.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, max_by, struct, when

from tillwise.config import DEFAULT_RULES, Rules
from tillwise.frames.changes import DELETE, UPDATE
from tillwise.frames.joins import Lookup, join_sparse, split_by_bloom_filter
from tillwise.frames.scratch import materialize
from tillwise.frames.small import date_span, union_by_name
from tillwise.operators.cleaning import label_rejects
from tillwise.operators.rfm import household_totals
from tillwise.operators.snapshots import shopping_months, snapshots_from_activity
from tillwise.sources.tables import LINE_COLUMNS, LINE_KEY, TRANSACTION_UPDATES


class CorrectionScope(NamedTuple):
    """The `households` with an inserted, updated or deleted line, and the corrected sales of all their `trips`.

    `trips` may include unaffected households, which are cheaper to filter out after aggregation.
    """

    households: DataFrame
    trips: DataFrame


def latest_update() -> Column:
    """Return an aggregate that selects the latest update as a struct, breaking `issued_at` ties by highest `update_id`."""
    return max_by(
        struct(*TRANSACTION_UPDATES.columns), struct("issued_at", "update_id")
    )


def get_latest_lines(updates: DataFrame) -> DataFrame:
    """Return the latest version of each corrected line."""
    return (
        updates.groupBy(*LINE_KEY)
        .agg(latest_update().alias("winner"))
        .select("winner.*")
        .select(*LINE_COLUMNS)
    )


def build_fact_changes(
    updates: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one sales fact `change` per corrected key: an update, or a delete if the latest version fails cleaning."""
    change_type = when(col("reject_reason").isNull(), UPDATE).otherwise(DELETE)
    return (
        label_rejects(get_latest_lines(updates), product, rules)
        .withColumn("change", change_type)
        .drop("reject_reason")
    )


def corrected_log(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the raw log. Only lines in the corrected day range are joined to the corrected keys."""
    latest_lines = Lookup.of(get_latest_lines(updates))
    first_day, last_day = latest_lines.rows.agg(
        F.min("day_no"), F.max("day_no")
    ).first()
    in_range = col("day_no").between(first_day, last_day).eqNullSafe(True)
    unchanged = join_sparse(
        lines.filter(in_range), latest_lines.select(*LINE_KEY), LINE_KEY, "left_anti"
    )
    return union_by_name([lines.filter(~in_range), unchanged, latest_lines.rows])


def find_correction_scope(
    changes: DataFrame, updates: DataFrame, fact: DataFrame
) -> CorrectionScope:
    """Find the households and trips affected by `changes`, given the pre-merge `fact`.

    A line can be reassigned to different households several times, and a derived table may still reflect any of them.
    The scope therefore includes every household in the line's `updates` as well as its household in the fact.
    """
    changed_keys = Lookup.of(changes.select(*LINE_KEY))
    # Corrections are mostly recent, so this date filter lets the scan skip all older files.
    lines_in_range = fact.filter(col("date").between(*date_span(changes)))
    superseded = join_sparse(lines_in_range, changed_keys, LINE_KEY, "left_semi")
    households = materialize(
        superseded.select("household_key")
        .union(updates.select("household_key"))
        .distinct()
    )
    required_cols = [*LINE_KEY, "household_key", "date", "sales_value"]
    candidate_lines, _ = split_by_bloom_filter(
        fact.select(*required_cols), households, ["household_key"]
    )
    upserts = changes.filter(col("change") != DELETE).select(*required_cols)
    lines = join_sparse(
        candidate_lines, changed_keys, LINE_KEY, "left_anti"
    ).unionByName(upserts)
    trips = lines.groupBy("household_key", "basket_id", "date").agg(
        F.sum("sales_value").alias("sales_value")
    )
    return CorrectionScope(households, materialize(trips))


def recompute_totals(
    rfm: DataFrame, current: DataFrame, scope: CorrectionScope
) -> DataFrame:
    """Return every household's last purchase date, frequency and spend after the corrections."""
    recomputed = _filter_affected(household_totals(scope.trips), scope)
    stored = _filter_unaffected(rfm, scope).join(current, "household_key")
    return recomputed.unionByName(stored.select(*recomputed.columns))


def recompute_snapshots(snapshots: DataFrame, scope: CorrectionScope) -> DataFrame:
    """Return all monthly snapshots after the corrections, which may extend or shrink the range of months."""
    recomputed = _filter_affected(shopping_months(scope.trips), scope)
    stored = _filter_unaffected(
        snapshots.filter(col("monthly_visits") > 0), scope
    ).withColumn("last_purchase_date", date_sub("month_end", "lapsed_days"))
    return snapshots_from_activity(
        recomputed.unionByName(stored.select(*recomputed.columns))
    )


def _filter_affected(df: DataFrame, scope: CorrectionScope) -> DataFrame:
    return df.join(scope.households, "household_key", "left_semi")


def _filter_unaffected(df: DataFrame, scope: CorrectionScope) -> DataFrame:
    return df.join(scope.households, "household_key", "left_anti")
