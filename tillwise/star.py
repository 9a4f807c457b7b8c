"""Access to the star schema tables, and the builders that derive them from raw data."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import Rules
from tillwise.frames.scratch import materialize
from tillwise.frames.small import materialize_with_span
from tillwise.operators import (
    campaigns,
    cleaning,
    dimensions,
    lifecycle,
    rfm,
    snapshots,
)
from tillwise.sources import tables
from tillwise.sources.raw import RawTableReader
from tillwise.sources.rule_files import load_rules
from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse

_LAST_PURCHASE = "last_purchase_date"


def _run_once(func: Callable) -> Callable:
    """Return a thread-safe wrapper that calls `func` once and caches the result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper():
        with lock:
            return cached_func()

    return wrapper


def _table_property(table: Table) -> property:
    return property(lambda star: star.table(table), doc=f"The table {table.name}.")


class StarSchema:
    """Provides the fact and dimension tables for a raw or processed data directory.

    Stored tables are read from the warehouse; the rest are derived from the raw tables on first access.
    Reports can therefore run directly on raw data, or on a load's output without cleaning the transactions
    again. `warehouse` overrides `folder` as the location of stored tables, and `rules` overrides the rules
    in `folder`. Enable `share_passes` when using several household tables: the household and calendar
    dimensions then share one scan of the raw transactions, and RFM scores and current state one of the sales fact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules | None = None,
        warehouse: Warehouse | None = None,
        share_passes: bool = False,
    ):
        self.spark = spark
        self.rules = rules or load_rules(spark, folder)
        self.raw = RawTableReader(spark, folder)
        self.warehouse = warehouse or Warehouse(spark, folder)
        self.share_passes = share_passes
        self._derived: dict[Table, DataFrame] = {}
        self._outermost_days = _run_once(
            lambda: materialize(dimensions.household_day_bounds(self.lines))
        )
        self._household_totals = _run_once(
            lambda: materialize_with_span(
                rfm.household_totals(self.sales), _LAST_PURCHASE
            )
        )

    sales = _table_property(tables.FACT_TRANSACTIONS)
    redemptions = _table_property(tables.FACT_REDEMPTIONS)
    enrollment = _table_property(tables.FACT_CAMPAIGN_ENROLLMENT)
    snapshots = _table_property(tables.FACT_MONTHLY_SNAPSHOTS)
    households = _table_property(tables.DIM_HOUSEHOLD)
    products = _table_property(tables.DIM_PRODUCT)
    campaigns = _table_property(tables.DIM_CAMPAIGN)
    calendar = _table_property(tables.DIM_CALENDAR)
    promotions = _table_property(tables.DIM_PROMOTION)
    rfm = _table_property(tables.DIM_RFM)
    current = _table_property(tables.DIM_CUSTOMER_CURRENT)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw transaction lines."""
        return self.raw.read(tables.TRANSACTION_DATA)

    @property
    def cohorts(self) -> DataFrame:
        """Each campaign's treatment and control households."""
        # `campaign_cohorts` deduplicates enrollments, so deriving the bridge table first would only add a shuffle.
        is_stored = self.warehouse.has(tables.FACT_CAMPAIGN_ENROLLMENT)
        enrollment_df = (
            self.enrollment if is_stored else self.raw.read(tables.CAMPAIGN_TABLE)
        )
        return campaigns.campaign_cohorts(
            enrollment_df, self.redemptions, self.campaigns
        )

    def table(self, table: Table) -> DataFrame:
        """Read `table` from the warehouse if it exists, otherwise derive it."""
        if self.warehouse.has(table):
            return self.warehouse.read(table)
        if table not in self._derived:
            self._derived[table] = self.derive(table)
        return self._derived[table]

    def derive(self, table: Table, with_undeclared: bool = False) -> DataFrame:
        """Recompute `table` even if it is stored, optionally including undeclared columns from its raw input."""
        read = (
            partial(self.raw.read_with_undeclared, reserved=table.columns)
            if with_undeclared
            else self.raw.read
        )
        return _TABLE_BUILDERS[table](self, read)

    def create_views(self, model: Sequence[Table] = tables.MODEL_TABLES) -> None:
        """Register each table in `model` as a temporary view of the same name."""
        for table in model:
            self.table(table).createOrReplaceTempView(table.name)

    def _shopping_days(self) -> DataFrame:
        return self._outermost_days() if self.share_passes else self.lines

    def _scores(self) -> DataFrame:
        totals_df, _, as_of_date = self._household_totals()
        return rfm.score_households(totals_df, as_of_date)

    def _current_state(self) -> DataFrame:
        if not self.share_passes:
            return lifecycle.customer_current(self.sales)
        totals_df, _, as_of_date = self._household_totals()
        return lifecycle.with_current_status(
            totals_df.select("household_key", _LAST_PURCHASE), as_of_date
        )


# Maps each table to its builder, which takes the star schema and a function that reads raw tables.
_TABLE_BUILDERS: dict[
    Table, Callable[[StarSchema, Callable[[Table], DataFrame]], DataFrame]
] = {
    tables.FACT_TRANSACTIONS: lambda star, read: cleaning.clean_transactions(
        star.lines, read(tables.PRODUCT), star.rules
    ),
    tables.FACT_REDEMPTIONS: lambda star, read: dimensions.fact_redemptions(
        read(tables.COUPON_REDEMPT), star.rules
    ),
    tables.FACT_CAMPAIGN_ENROLLMENT: lambda _, read: dimensions.fact_campaign_enrollment(
        read(tables.CAMPAIGN_TABLE)
    ),
    tables.DIM_HOUSEHOLD: lambda star, read: dimensions.dim_household(
        star._shopping_days(), read(tables.HH_DEMOGRAPHIC)
    ),
    tables.DIM_PRODUCT: lambda _, read: read(tables.PRODUCT),
    tables.DIM_CAMPAIGN: lambda star, read: dimensions.dim_campaign(
        read(tables.CAMPAIGN_DESC), star.rules
    ),
    tables.DIM_CALENDAR: lambda star, _: dimensions.dim_calendar(
        star._shopping_days(), star.rules
    ),
    tables.DIM_PROMOTION: lambda _, read: dimensions.dim_promotion(
        read(tables.CAUSAL_DATA)
    ),
    tables.DIM_RFM: lambda star, _: star._scores(),
    tables.DIM_CUSTOMER_CURRENT: lambda star, _: star._current_state(),
    tables.DIM_STATUS_HISTORY: lambda star, _: lifecycle.status_history(star.sales),
    tables.FACT_MONTHLY_SNAPSHOTS: lambda star, _: snapshots.monthly_snapshots(
        star.sales
    ),
}
