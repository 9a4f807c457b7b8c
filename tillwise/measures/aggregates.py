"""The sums and counts that measures are computed from.

Each fact table is aggregated separately, by the grouping attributes that apply to it; fact tables are
never joined to each other. Each method returns those attributes plus its own value columns.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    countDistinct,
    date_sub,
    dayofmonth,
    explode,
    inline,
    last_day,
    sequence,
    struct,
    when,
)

from tillwise.config import ATTRIBUTION_DAYS, TRAILING_DAYS
from tillwise.frames.joins import (
    Lookup,
    join_dimension,
    join_lookup,
    split_by_bloom_filter,
    spread,
)
from tillwise.frames.labelling import build_map_side_join
from tillwise.frames.scratch import materialize
from tillwise.functions.labels import AT_RISK, PRIVATE_BRAND
from tillwise.measures.selection import (
    CALENDAR,
    CAMPAIGN,
    COUPON_ATTRIBUTES,
    HOUSEHOLD,
    PRODUCT,
    PROMOTION,
    SALES_ATTRIBUTES,
    STORE,
    Dimensions,
    Selection,
    sum_subtotals,
    fill_missing_department,
)
from tillwise.operators.attribution import in_post_window, in_pre_window
from tillwise.operators.lifecycle import status_counts
from tillwise.operators.promotions import NO_PROMOTION, is_unpromoted
from tillwise.operators.rfm import rfm_averages, score_display
from tillwise.sources.tables import DIM_PROMOTION

_COUPON_KEYS = ("household_key", "campaign")

# No measure looks back more than one leap year from a selected date.
_MAX_LOOKBACK_DAYS = 366


class Aggregates:
    """Aggregates of a star schema for a given `selection`.

    `overridden` lists the attributes for which a requested measure ignores the selection or applies its
    own filter. They become extra grouping keys in one shared scan of the sales fact.
    """

    def __init__(
        self,
        dimensions: Dimensions,
        selection: Selection,
        overridden: Collection[str] = (),
    ):
        self.star = dimensions.star
        self.dimensions = dimensions
        self.selection = selection
        self.overridden = overridden

    def sales(self) -> DataFrame:
        """Return total sales, line items, units and the last sale date for the selection."""
        return self._sales_without([], *sum_subtotals())

    def sales_and_baskets(self) -> DataFrame:
        """Return the `sales` aggregates and the non-additive distinct basket count, in a single pass."""
        selection = self.selection.within(SALES_ATTRIBUTES)
        baskets = self.dimensions.subtotals(
            self.dimensions.sales(selection), selection, per=["basket_id"]
        )
        return baskets.groupBy(*selection.by).agg(
            *sum_subtotals(), countDistinct("basket_id").alias("baskets")
        )

    def sales_of_all_segments(self) -> DataFrame:
        """Sum sales, ignoring any grouping or filter on RFM segment."""
        return self._sales_without(
            ["rfm_segment"], F.sum("sales").alias("all_segments")
        )

    def sales_of_all_departments(self) -> DataFrame:
        """Sum sales, ignoring any grouping or filter on department."""
        return self._sales_without(
            ["department"], F.sum("sales").alias("all_departments")
        )

    def private_label_sales(self) -> DataFrame:
        """Sum private-label sales, ignoring any grouping or filter on brand."""
        return self._sales_without(
            ["brand"], _sum_if("sales", col("brand") == PRIVATE_BRAND).alias("private")
        )

    def unpromoted_units(self) -> DataFrame:
        """Sum units whose promotion record shows no display and no mailer, ignoring the selected promotion."""
        selection = self.selection.within(SALES_ATTRIBUTES - PROMOTION)
        baseline = Selection.of(
            selection.by, {**selection.where, **dict.fromkeys(PROMOTION, NO_PROMOTION)}
        )
        unpromoted = self.dimensions.promotions.rows.filter(is_unpromoted())
        sales, _ = split_by_bloom_filter(
            self.dimensions.sales(selection).dropna(subset="quantity"),
            unpromoted,
            DIM_PROMOTION.key,
        )
        subtotals = self.dimensions.subtotals(sales, baseline)
        return subtotals.groupBy(*selection.by).agg(F.sum("units").alias("unpromoted"))

    def period(self) -> DataFrame:
        """Return the first and last selected dates."""
        bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
        return self.selection.within(CALENDAR).aggregate(
            self.dimensions.calendar, *bounds
        )

    def trailing_year(self) -> DataFrame:
        """Sum sales for the year ending on the last selected date, for all and for currently at-risk households."""
        trailing_dates = explode(
            sequence(date_sub("last_date", TRAILING_DAYS - 1), "last_date")
        )
        dates = self.period().select(
            *self.selection.within(CALENDAR).by, trailing_dates.alias("sale_date")
        )
        agg_exprs = [F.sum("sales").alias("trailing")]
        if "current_status" in self.overridden:
            agg_exprs.append(
                _sum_if("sales", col("current_status") == AT_RISK).alias(
                    "trailing_at_risk"
                )
            )
        return self._sales_on(dates, *agg_exprs)

    def prior_year(self) -> DataFrame:
        """Sum sales for the same dates a year earlier. A full month maps to the full month, including a leap day."""
        selection = self.selection.within(CALENDAR)
        selected_days = count("*").over(
            Window.partitionBy(*selection.by, "month_start")
        )
        prior_date = add_months("date", -12)
        is_full_month_end = (col("date") == last_day("date")) & (
            selected_days == dayofmonth("date")
        )
        dates = (
            selection.filter(self.dimensions.calendar)
            .withColumn(
                "until",
                when(is_full_month_end, last_day(prior_date)).otherwise(prior_date),
            )
            .select(
                *selection.by, explode(sequence(prior_date, "until")).alias("sale_date")
            )
            .distinct()
        )
        return self._sales_on(dates, F.sum("sales").alias("prior"))

    def statuses(self) -> DataFrame:
        """Count households in each status, ignoring any grouping or filter on status."""
        counts = self._aggregate(
            self.star.current, HOUSEHOLD - {"current_status"}, *status_counts()
        )
        return counts.drop("households", "churn_rate")

    def shoppers(self) -> DataFrame:
        """Count the selected households that have a status."""
        return self._aggregate(
            self.star.current, HOUSEHOLD, count("*").alias("shoppers")
        )

    def scores(self) -> DataFrame:
        """Return RFM averages and shared scores for the selected households, counting each once."""
        return self._aggregate(
            self.star.rfm,
            HOUSEHOLD,
            *rfm_averages(),
            score_display().alias("shared_scores"),
        )

    def campaigns(self) -> DataFrame:
        """Count the selected campaigns."""
        return self.selection.within(CAMPAIGN).aggregate(
            self.dimensions.campaigns, count("*").alias("campaigns")
        )

    def coupons_sent(self) -> DataFrame:
        """Count one coupon per enrolment whose campaign exists in the campaign dimension."""
        enrollments = join_dimension(
            self.star.enrollment, self.star.campaigns, "campaign", "left_semi"
        )
        return self._aggregate(
            enrollments.select(*_COUPON_KEYS),
            COUPON_ATTRIBUTES,
            count("*").alias("sent"),
        )

    def coupons_redeemed(self) -> DataFrame:
        """Count redemptions, regardless of date."""
        redemptions = self.star.redemptions.select(*_COUPON_KEYS)
        return self._aggregate(
            redemptions, COUPON_ATTRIBUTES, count("*").alias("redeemed")
        )

    def redeemer_sales(self) -> DataFrame:
        """Sum redeemers' sales before the earliest start and after the latest end of the selected campaigns."""
        campaigns = self.selection.within(CAMPAIGN)
        span = struct(
            F.min("start_date").alias("start"), F.max("end_date").alias("end")
        ).alias("span")
        redemptions = self.dimensions.slice(
            self.star.redemptions.select(*_COUPON_KEYS), campaigns
        )
        redeemer_spans = spread(
            redemptions.select("household_key", *campaigns.by).distinct(),
            campaigns.aggregate(self.dimensions.campaigns, span),
            campaigns.by,
        )
        non_calendar = self.selection.within(SALES_ATTRIBUTES - CALENDAR)
        bounds = array("start_day", "end_day")
        day_range = (
            F.min(array_min(bounds)) - ATTRIBUTION_DAYS,
            F.max(array_max(bounds)) + ATTRIBUTION_DAYS,
        )
        sales = self.dimensions.sales_between(
            *campaigns.filter(self.dimensions.campaigns).agg(*day_range).first()
        )
        grain = list(dict.fromkeys(["household_key", "date", *non_calendar.by]))
        sales = self.dimensions.subtotals(sales, non_calendar, per=grain[:2])
        redeemers = Lookup.of(redeemer_spans)
        # Grouping by campaign can give a household several date ranges, so pre-aggregate before the join fans out.
        if map_side_join := (
            None if campaigns.by else build_map_side_join(redeemers, "household_key")
        ):
            joined = map_side_join(sales)
        else:
            joined = (
                sales.groupBy(*grain)
                .agg(F.sum("sales").alias("sales"))
                .join(redeemers.joinable(), "household_key")
            )
        is_pre = in_pre_window(start="span.start")
        is_post = in_post_window(end="span.end")
        return (
            joined.filter(is_pre | is_post)
            .groupBy(*campaigns.by, *non_calendar.by)
            .agg(
                _sum_if("sales", is_pre).alias("pre"),
                _sum_if("sales", is_post).alias("post"),
            )
        )

    def members(self) -> DataFrame:
        """Return the group keys for every selected period, including groups with no data.

        For a single dimension, these are all its selected members. For multiple dimensions, they are the
        combinations that occur anywhere in a fact table, since the Cartesian product would be too large.
        """
        non_calendar = Aggregates(self.dimensions, self.selection.without(CALENDAR))
        groups = (
            non_calendar._occurring_groups()
            if non_calendar.selection.by
            else self.star.spark.range(1).select()
        )
        if not (period_cols := self.selection.within(CALENDAR).by):
            return groups
        return groups.select(
            "*", inline(self.period().agg(collect_list(struct(*period_cols))).scalar())
        )

    def _aggregate(
        self,
        fact: DataFrame,
        applicable_attributes: Collection[str],
        *agg_exprs: Column,
    ) -> DataFrame:
        selection = self.selection.within(applicable_attributes)
        return (
            self.dimensions.slice(fact, selection)
            .groupBy(*selection.by)
            .agg(*agg_exprs)
        )

    def _occurring_groups(self) -> DataFrame:
        by = self.selection.by
        if PRODUCT.issuperset(by):
            df = self.selection.within(PRODUCT).filter(
                fill_missing_department(self.star.products)
            )
        elif CAMPAIGN.issuperset(by):
            df = self.selection.within(CAMPAIGN).filter(self.dimensions.campaigns)
        elif HOUSEHOLD.issuperset(by):
            household_selection = self.selection.within(HOUSEHOLD)
            df = household_selection.filter(
                self.dimensions.households(household_selection.attributes).rows
            )
        elif STORE.issuperset(by):
            df = self.selection.within(STORE).filter(
                self.dimensions.sales(self.selection)
            )
        elif SALES_ATTRIBUTES.issuperset(by):
            df = self.dimensions.subtotals(
                self.dimensions.sales(self.selection), self.selection.within(by)
            )
        else:
            df = (
                self.coupons_sent()
                if COUPON_ATTRIBUTES.issuperset(by)
                else self.redeemer_sales()
            )
        return df.select(*by).distinct()

    @cached_property
    def _totals(self) -> DataFrame:
        """Additive totals by the grouping and overridden attributes, with all other filters applied."""
        selection = self.selection.within(SALES_ATTRIBUTES)
        needs_lookback = "date" in self.overridden
        sales = self.dimensions.sales(
            selection, days_before=_MAX_LOOKBACK_DAYS if needs_lookback else 0
        )
        if needs_lookback:
            selection = selection.without(CALENDAR)
        by = tuple(dict.fromkeys([*selection.by, *self.overridden]))
        subtotals = self.dimensions.subtotals(
            sales, Selection(by, selection.without(self.overridden).where)
        )
        totals = subtotals.groupBy(*by).agg(*sum_subtotals())
        return materialize(totals) if self.overridden else totals

    @cached_property
    def _totals_in_period(self) -> DataFrame:
        """The shared totals filtered to the selected dates, with their calendar attributes."""
        if "date" not in self.overridden:
            return self._totals
        return self.dimensions.slice(self._totals, self.selection.within(CALENDAR))

    def _sales_without(
        self, ignored_attributes: Collection[str], *agg_exprs: Column
    ) -> DataFrame:
        return (
            self._still_to_apply()
            .without(ignored_attributes)
            .aggregate(self._totals_in_period, *agg_exprs)
        )

    def _sales_on(self, dates: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate over each period's `sale_date` values in `dates` instead of the selected dates."""
        selection = self._still_to_apply()
        daily_totals = (
            selection.without(CALENDAR)
            .filter(self._totals)
            .withColumnRenamed("date", "sale_date")
        )
        return (
            join_lookup(daily_totals, dates, ["sale_date"])
            .groupBy(*selection.by)
            .agg(*agg_exprs)
        )

    def _still_to_apply(self) -> Selection:
        """Return the grouping and the filters not yet applied to the shared totals."""
        selection = self.selection.within(SALES_ATTRIBUTES)
        deferred_attributes = {
            *self.overridden,
            *(CALENDAR if "date" in self.overridden else ()),
        }
        return Selection(selection.by, selection.within(deferred_attributes).where)


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)))
