"""Groupings and filters, and their propagation from dimensions to fact tables.

Attribute names are unique across dimensions, so a selection only needs column names. Filters propagate
one way, from a dimension to the facts that reference it: a product or date filter restricts sales, but
not households or coupons.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillwise.frames.concurrency import parallel_map
from tillwise.frames.joins import Lookup, join_dimension, join_lookup
from tillwise.frames.labelling import build_map_side_join
from tillwise.frames.scratch import materialize
from tillwise.functions.dates import month_start
from tillwise.functions.labels import UNKNOWN_CATEGORY
from tillwise.operators.dimensions import campaign_type
from tillwise.sources import tables
from tillwise.sources.warehouse import MONTH
from tillwise.star import StarSchema

_HOUSEHOLD_TABLES = (tables.DIM_HOUSEHOLD, tables.DIM_RFM, tables.DIM_CUSTOMER_CURRENT)

# The attributes of each dimension.
HOUSEHOLD = frozenset(name for table in _HOUSEHOLD_TABLES for name in table.columns)
PRODUCT = frozenset(tables.DIM_PRODUCT.columns)
CALENDAR = frozenset(tables.DIM_CALENDAR.columns) | {"month_start"}
CAMPAIGN = frozenset(tables.DIM_CAMPAIGN.columns) | {"campaign_type"}
PROMOTION = frozenset({"display", "mailer"})
STORE = frozenset({"store_id"})

# The attributes that apply to the sales fact, and those that apply to enrolments and redemptions.
SALES_ATTRIBUTES = HOUSEHOLD | PRODUCT | CALENDAR | PROMOTION | STORE
COUPON_ATTRIBUTES = HOUSEHOLD | CAMPAIGN

# Maps each attribute to a value to match, a list of values, or a predicate on that attribute alone.
Filters = Mapping[str, Any]


@dataclass(frozen=True, eq=False)
class Selection:
    """Grouping attributes (`by`) and one predicate per filtered attribute (`where`)."""

    by: tuple[str, ...]
    where: Mapping[str, Column]

    @classmethod
    def of(cls, by: Sequence[str] = (), where: Filters | None = None) -> "Selection":
        """Build a selection, validating attribute names and converting filter values to predicates."""
        where = where or {}
        if unknown := {*by, *where} - SALES_ATTRIBUTES - COUPON_ATTRIBUTES:
            raise ValueError(
                f"Not attributes of the star schema: {', '.join(sorted(unknown))}"
            )
        return cls(
            tuple(dict.fromkeys(by)),
            {name: _build_predicate(name, value) for name, value in where.items()},
        )

    @property
    def attributes(self) -> list[str]:
        """All attributes that are grouped by or filtered on."""
        return list(dict.fromkeys([*self.by, *self.where]))

    def within(self, attributes: Collection[str]) -> "Selection":
        """Return this selection restricted to `attributes`."""
        where = {
            name: predicate
            for name, predicate in self.where.items()
            if name in attributes
        }
        return Selection(tuple(name for name in self.by if name in attributes), where)

    def without(self, attributes: Collection[str]) -> "Selection":
        """Return this selection with the grouping and filters on `attributes` removed."""
        return self.within([name for name in self.attributes if name not in attributes])

    def filter(self, df: DataFrame) -> DataFrame:
        """Apply the filters to `df`, which must already contain the attribute columns."""
        return reduce(DataFrame.filter, self.where.values(), df)

    def aggregate(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Filter, group and aggregate `df`, which must already contain the attribute columns."""
        return self.filter(df).groupBy(*self.by).agg(*agg_exprs)


class Dimensions:
    """The selectable attributes of a star schema. Each dimension is prepared once and reused across fact tables."""

    def __init__(self, star: StarSchema):
        self.star = star
        self._households: dict[frozenset[str], Lookup] = {}
        self._labellers: dict[
            frozenset[str], Callable[[DataFrame], DataFrame] | None
        ] = {}

    def slice(self, fact: DataFrame, selection: Selection) -> DataFrame:
        """Enrich `fact` with the selection's attributes and apply its filters.

        Only dimensions referenced by the selection are joined. Joins are many-to-one, so there is no fan-out.
        Rows with no match in a dimension get nulls for its attributes, or 'UNKNOWN' for the department.
        """
        df = self._with_small_dimensions(fact, selection)
        remaining = selection.without(df.columns)
        for join_keys, lookup in self._large_dimensions(remaining):
            df = remaining.within(lookup.rows.columns).filter(
                join_lookup(df, lookup, join_keys, "left")
            )
        return df

    def subtotals(
        self, sales: DataFrame, selection: Selection, per: Sequence[str] = ()
    ) -> DataFrame:
        """Like `slice`, but return partial aggregates by the grouping attributes and `per` instead of line items.

        The aggregates are `sales`, `lines`, `units` and `last_sale`. They are computed before any shuffle join,
        which avoids shuffling individual line items and reduces skew from hot household or product keys.
        """
        df = self._with_household_labels(
            self._with_small_dimensions(sales, selection), selection
        )
        remaining = selection.without(df.columns)
        large_dims = self._large_dimensions(remaining)
        df = df.withColumns(
            {
                "sales": col("sales_value"),
                "lines": lit(1),
                "units": col("quantity"),
                "last_sale": col("date"),
            }
        )
        if large_dims:
            grain = [
                *selection.within(df.columns).by,
                *per,
                *(name for join_keys, _ in large_dims for name in join_keys),
            ]
            df = df.groupBy(*dict.fromkeys(grain)).agg(*sum_subtotals())
        for join_keys, lookup in large_dims:
            df = df.join(lookup.joinable(), list(join_keys), "left")
        return remaining.filter(df)

    def sales(self, selection: Selection, days_before: int = 0) -> DataFrame:
        """Return sales from `days_before` days before the first selected date through the last selected date."""
        date_selection = selection.within(CALENDAR)
        if not date_selection.where:
            return self._sales.select(*tables.FACT_TRANSACTIONS.columns)
        first, last = (
            date_selection.filter(self.calendar)
            .agg(F.min("day_no") - days_before, F.max("day_no"))
            .first()
        )
        return self.sales_between(first, last)

    def sales_between(self, first_day: int | None, last_day: int | None) -> DataFrame:
        """Return sales in an inclusive range of day numbers, pruning month partitions if the fact table is stored."""
        sales = self._sales.filter(col("day_no").between(first_day, last_day))
        if MONTH in sales.columns and first_day is not None:
            first_date, last_date = (
                self.star.rules.anchor + timedelta(day - 1)
                for day in (first_day, last_day)
            )
            sales = sales.filter(
                col(MONTH).between(first_date.replace(day=1), last_date)
            )
        return sales.select(*tables.FACT_TRANSACTIONS.columns)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension with all its selectable attributes."""
        return materialize(self.star.calendar.select("*", month_start()))

    @cached_property
    def campaigns(self) -> DataFrame:
        """The campaign dimension with all its selectable attributes."""
        return self.star.campaigns.select("*", campaign_type())

    @cached_property
    def promotions(self) -> Lookup:
        """A lookup of display and mailer for each product, store and week with a promotion record."""
        return Lookup.of(self.star.promotions)

    def households(self, attributes: Collection[str]) -> Lookup:
        """Return a household lookup with `attributes`, joining only the household tables that contain them."""
        columns = frozenset(attributes) - {"household_key"}
        if columns not in self._households:
            sources = [
                table for table in _HOUSEHOLD_TABLES if table.columns.keys() & columns
            ] or [tables.DIM_HOUSEHOLD]
            dfs = parallel_map(self.star.spark, self.star.table, sources)
            joined = reduce(
                lambda left, right: left.join(right, "household_key", "full"), dfs
            )
            self._households[columns] = Lookup.of(
                joined.select("household_key", *sorted(columns))
            )
        return self._households[columns]

    def _with_small_dimensions(
        self, fact: DataFrame, selection: Selection
    ) -> DataFrame:
        """Join the small dimensions first, since they need no shuffle and their filters reduce the row count."""
        df = selection.within(fact.columns).filter(fact)
        remaining = selection.without(fact.columns)
        if columns := remaining.within(CALENDAR).attributes:
            # The calendar has one row per day, so it is small enough to broadcast.
            df = df.join(
                broadcast(self.calendar.select("date", *columns)), "date", "left"
            )
        if columns := remaining.within(CAMPAIGN).attributes:
            df = join_dimension(
                df, self.campaigns.select("campaign", *columns), "campaign", "left"
            )
        if columns := remaining.within(PRODUCT).attributes:
            products = self.star.products.select("product_id", *columns)
            df = fill_missing_department(
                join_dimension(df, products, "product_id", "left")
            )
        return remaining.within(df.columns).filter(df)

    def _with_household_labels(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Add and filter on household attributes if a map-side join is possible; otherwise return `df` unchanged."""
        household_selection = selection.without(df.columns).within(HOUSEHOLD)
        columns = frozenset(household_selection.attributes)
        if columns and columns not in self._labellers:
            self._labellers[columns] = build_map_side_join(
                self.households(columns), "household_key"
            )
        map_side_join = self._labellers.get(columns)
        return household_selection.filter(map_side_join(df)) if map_side_join else df

    def _large_dimensions(
        self, selection: Selection
    ) -> list[tuple[Sequence[str], Lookup]]:
        """Return join keys and lookups for the selection's dimensions that grow with transaction volume."""
        large_dims = []
        if columns := selection.within(HOUSEHOLD).attributes:
            large_dims.append((tables.DIM_HOUSEHOLD.key, self.households(columns)))
        if selection.within(PROMOTION).attributes:
            large_dims.append((tables.DIM_PROMOTION.key, self.promotions))
        return large_dims

    @cached_property
    def _sales(self) -> DataFrame:
        """The sales fact, with its partition column if stored. Reused so its many files are listed only once."""
        warehouse = self.star.warehouse
        return (
            warehouse.scan(tables.FACT_TRANSACTIONS)
            if warehouse.has(tables.FACT_TRANSACTIONS)
            else self.star.sales
        )


def sum_subtotals() -> list[Column]:
    """Return the aggregate expressions that roll up the output of `Dimensions.subtotals`."""
    return [
        *(F.sum(name).alias(name) for name in ("sales", "lines", "units")),
        F.max("last_sale").alias("last_sale"),
    ]


def fill_missing_department(df: DataFrame) -> DataFrame:
    """Replace null departments with `UNKNOWN_CATEGORY` if `df` has a department column."""
    return (
        df.fillna({"department": UNKNOWN_CATEGORY})
        if "department" in df.columns
        else df
    )


def _build_predicate(name: str, value: Any) -> Column:
    if isinstance(value, Column):
        return value
    values = (
        list(value) if isinstance(value, (list, tuple, set, frozenset)) else [value]
    )
    is_match = col(name).isin([item for item in values if item is not None])
    return is_match | col(name).isNull() if None in values else is_match
