"""Definitions and evaluation of the report's 32 measures.

Ratios are fractions, and are 0 when the denominator is zero or null. Sums and counts over no rows are 0.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tillwise.frames.concurrency import parallel_map
from tillwise.frames.joins import spread
from tillwise.frames.scratch import materialize
from tillwise.frames.small import union_by_name
from tillwise.functions.amounts import growth_rate, to_money, zero_if_null, safe_divide
from tillwise.functions.dates import date_range_label
from tillwise.functions.labels import lifecycle_status, no_data_message, fill_null_label
from tillwise.measures.aggregates import Aggregates as A
from tillwise.measures.selection import Dimensions, Filters, Selection
from tillwise.star import StarSchema

# Spark replans a query after each stage. Above this many aggregates, replanning takes longer than the stages.
_MAX_AGGREGATES_PER_PLAN = 3


class Measure(NamedTuple):
    """A measure's expression (`formula`), input aggregates (`needs`) and overridden sales attributes (`overrides`)."""

    formula: Callable[[], Column]
    needs: Sequence[Callable[[A], DataFrame]]
    overrides: Sequence[str] = ()


def _days_since_last_purchase() -> Column:
    return datediff("last_date", "last_sale")


MEASURES = {
    # Sales
    "total_gross_sales": Measure(lambda: to_money("sales"), [A.sales]),
    "total_transactions": Measure(lambda: zero_if_null("lines"), [A.sales]),
    "total_baskets": Measure(lambda: zero_if_null("baskets"), [A.sales_and_baskets]),
    "average_order_value": Measure(
        lambda: safe_divide("sales", "baskets"), [A.sales_and_baskets]
    ),
    # Current state
    "active_households": Measure(
        lambda: zero_if_null("active_households"), [A.statuses]
    ),
    "at_risk_households": Measure(
        lambda: zero_if_null("at_risk_households"), [A.statuses]
    ),
    "churned_households": Measure(
        lambda: zero_if_null("churned_households"), [A.statuses]
    ),
    "churn_rate": Measure(
        lambda: safe_divide("churned_households", "shoppers"), [A.statuses, A.shoppers]
    ),
    "at_risk_gross_sales": Measure(
        lambda: to_money("trailing_at_risk"),
        [A.trailing_year],
        ["date", "current_status"],
    ),
    # Lifecycle of any group, as of its last selected date
    "days_since_last_purchase": Measure(_days_since_last_purchase, [A.sales, A.period]),
    "lifecycle_stage_dynamic": Measure(
        lambda: lifecycle_status(_days_since_last_purchase()), [A.sales, A.period]
    ),
    # Segments
    "avg_recency": Measure(lambda: col("avg_recency"), [A.scores]),
    "avg_frequency": Measure(lambda: col("avg_frequency"), [A.scores]),
    "avg_monetary": Measure(lambda: col("avg_monetary"), [A.scores]),
    "segment_sales_contribution": Measure(
        lambda: safe_divide("sales", "all_segments"),
        [A.sales, A.sales_of_all_segments],
        ["rfm_segment"],
    ),
    "rfm_score_display": Measure(
        lambda: fill_null_label("shared_scores", ""), [A.scores]
    ),
    # Campaigns
    "total_campaigns": Measure(lambda: zero_if_null("campaigns"), [A.campaigns]),
    "coupons_redeemed": Measure(lambda: zero_if_null("redeemed"), [A.coupons_redeemed]),
    "coupons_sent": Measure(lambda: zero_if_null("sent"), [A.coupons_sent]),
    "redemption_rate": Measure(
        lambda: safe_divide("redeemed", "sent"), [A.coupons_redeemed, A.coupons_sent]
    ),
    "redeemer_sales_pre": Measure(lambda: to_money("pre"), [A.redeemer_sales]),
    "redeemer_sales_post": Measure(lambda: to_money("post"), [A.redeemer_sales]),
    "redeemer_lift": Measure(lambda: growth_rate("pre", "post"), [A.redeemer_sales]),
    # Time
    "gross_sales_yoy": Measure(
        lambda: to_money(to_money("sales") - to_money("prior")),
        [A.sales, A.prior_year],
        ["date"],
    ),
    "gross_sales_yoy_pct": Measure(
        lambda: growth_rate("prior", "sales"), [A.sales, A.prior_year], ["date"]
    ),
    "gross_sales_ltm": Measure(
        lambda: to_money("trailing"), [A.trailing_year], ["date"]
    ),
    # Categories
    "category_sales_share": Measure(
        lambda: safe_divide("sales", "all_departments"),
        [A.sales, A.sales_of_all_departments],
        ["department"],
    ),
    "private_label_share": Measure(
        lambda: safe_divide("private", "sales"),
        [A.sales, A.private_label_sales],
        ["brand"],
    ),
    # Promotions
    # Also depend on sales so that groups with sales but no unpromoted units are included.
    "baseline_units": Measure(
        lambda: zero_if_null("unpromoted"), [A.sales, A.unpromoted_units]
    ),
    "promotional_lift": Measure(
        lambda: growth_rate("unpromoted", "units"), [A.sales, A.unpromoted_units]
    ),
    # Captions
    "selected_date_range": Measure(
        lambda: date_range_label("first_date", "last_date"), [A.period]
    ),
    "no_data_flag": Measure(
        lambda: no_data_message(col("sales")), [A.sales, A.members]
    ),
}


def evaluate(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Evaluate `measures` grouped by the `by` attributes, returning one row per group and one column per measure.

    A group is included if any measure has data for it. A measure's value is repeated across grouping
    attributes that do not apply to it, such as department for a household count.
    """
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"Not measures of the report: {', '.join(unknown)}")
    requested = {name: MEASURES[name] for name in measures}
    selection = Selection.of(by, where)
    overridden = sorted(
        {name for measure in requested.values() for name in measure.overrides}
    )
    aggregates = A(Dimensions(star), selection, overridden)
    dependencies = dict.fromkeys(
        dependency for measure in requested.values() for dependency in measure.needs
    )
    if A.sales_and_baskets in dependencies:
        dependencies.pop(A.sales, None)
    aggregate_dfs = [compute(aggregates) for compute in dependencies]
    if len(aggregate_dfs) > _MAX_AGGREGATES_PER_PLAN:
        aggregate_dfs = parallel_map(star.spark, materialize, aggregate_dfs)

    dfs_by_grain: dict[tuple[str, ...], list[DataFrame]] = {}
    for df in aggregate_dfs:
        dfs_by_grain.setdefault(selection.within(df.columns).by, []).append(df)
    result = _full_outer_join_all(
        dfs_by_grain.pop(selection.by, None) or [aggregates.members()], selection.by
    )
    for grain, coarser_dfs in dfs_by_grain.items():
        result = spread(result, _full_outer_join_all(coarser_dfs, grain), grain)
    return result.select(
        *selection.by,
        *(measure.formula().alias(name) for name, measure in requested.items()),
    )


def _full_outer_join_all(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join any number of DataFrames on `join_keys` in a single shuffle."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name not in join_keys]
    return unioned.groupBy(*join_keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
