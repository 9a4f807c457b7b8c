"""Campaign sales attribution: pre/post comparisons of redeemers against a control group.

Redeemers are more active shoppers to begin with, so their change alone overstates a campaign's effect;
difference-in-differences subtracts the control group's change. The windows exclude the campaign period
and are not rescaled where they extend beyond the data. A sale may be attributed to several campaigns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillwise.config import ATTRIBUTION_DAYS
from tillwise.frames.joins import join_dimension, join_lookup, spread
from tillwise.frames.ordering import QUARTILES, describe, with_nearest_values
from tillwise.frames.scratch import materialize
from tillwise.functions.amounts import (
    MONEY,
    growth_rate,
    to_money,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tillwise.operators.campaigns import is_treated, promoted_skus
from tillwise.operators.dimensions import campaign_type
from tillwise.operators.sales import daily_household_sales

COHORT_SALES = ("treatment_pre", "treatment_post", "control_pre", "control_post")

# Attribution window lengths in days, from half the default to one quarter of a year.
CANDIDATE_WINDOWS = (15, ATTRIBUTION_DAYS, 60, 90)


def window_sales(
    households: DataFrame, daily_sales: DataFrame, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Add `pre_sales` before `start_date` and `post_sales` after `end_date`. Rows of `households` must be distinct."""
    is_pre = in_pre_window(days)
    is_post = in_post_window(days)
    return (
        _join_sales(households, daily_sales, is_pre | is_post, "left")
        .groupBy(*households.columns)
        .agg(
            sum_money(where=is_pre).alias("pre_sales"),
            sum_money(where=is_post).alias("post_sales"),
        )
    )


def in_pre_window(
    days: Column | int = ATTRIBUTION_DAYS, start: str = "start_date"
) -> Column:
    """Return whether `date` is between 1 and `days` days before `start`."""
    return datediff(start, "date").between(1, days)


def in_post_window(
    days: Column | int = ATTRIBUTION_DAYS, end: str = "end_date"
) -> Column:
    """Return whether `date` is between 1 and `days` days after `end`."""
    return datediff("date", end).between(1, days)


def with_campaign_details(cohorts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's `campaign_type`, `start_date` and `end_date` to each cohort member."""
    return join_dimension(cohorts, _select_campaign_details(campaigns), "campaign")


def member_sales(
    fact: DataFrame,
    cohorts: DataFrame,
    campaigns: DataFrame,
    days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Return each cohort member with its campaign type and dates, `pre_sales` and `post_sales`."""
    return window_sales(
        with_campaign_details(cohorts.drop("enrolled"), campaigns),
        daily_household_sales(fact),
        days,
    )


def cohort_sales() -> list[Column]:
    """Return aggregate expressions over `member_sales` for the four difference-in-differences totals."""
    return [
        sum_money(f"{period}_sales", is_member).alias(f"{cohort}_{period}")
        for cohort, is_member in (
            ("treatment", is_treated()),
            ("control", ~is_treated()),
        )
        for period in ("pre", "post")
    ]


def campaign_pre_post(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return every campaign with its type, cohort sizes and pre- and post-period sales per cohort."""
    totals = members.groupBy("campaign").agg(
        count_if(is_treated()).alias("treatment_households"),
        count_if(~is_treated()).alias("control_households"),
        *cohort_sales(),
    )
    return (
        campaigns.select("campaign", campaign_type())
        .join(totals, "campaign", "left")
        .fillna(0)
    )


def aggregate_by_campaign_type(pre_post: DataFrame) -> DataFrame:
    """Sum each cohort's pre- and post-period sales by campaign type."""
    return pre_post.groupBy("campaign_type").agg(
        *(sum_money(name).alias(name) for name in COHORT_SALES)
    )


def did_net_lift(pre_post: DataFrame) -> DataFrame:
    """Add `net_lift`: the treatment change minus the control change, divided by control pre-period sales.

    The changes are totals, so this metric depends on the cohort sizes.
    """
    treatment_change = col("treatment_post") - col("treatment_pre")
    control_change = col("control_post") - col("control_pre")
    return pre_post.withColumn(
        "net_lift", safe_divide(treatment_change - control_change, "control_pre")
    )


def with_relative_lifts(totals: DataFrame) -> DataFrame:
    """Add each cohort's growth rate over its own pre-period sales, and their difference as `net_lift`."""
    treatment_growth = growth_rate("treatment_pre", "treatment_post")
    control_growth = growth_rate("control_pre", "control_post")
    return totals.withColumns(
        {
            "redeemer_lift": treatment_growth,
            "control_lift": control_growth,
            "net_lift": treatment_growth - control_growth,
        }
    )


def did_lift_by_type(pre_post: DataFrame) -> DataFrame:
    """Compute relative lifts per campaign type from pooled sales. A type is `cannibalized` if its control grew more."""
    return with_relative_lifts(aggregate_by_campaign_type(pre_post)).withColumn(
        "cannibalized", col("net_lift") < 0
    )


def campaign_efficiency(pre_post: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Compare each campaign's incremental sales with its store workload, measured as the number of coupon codes.

    `incremental_sales` is the relative net lift multiplied by the redeemers' pre-period sales.
    """
    incremental_sales = col("net_lift") * col("treatment_pre")
    return (
        with_relative_lifts(pre_post)
        .join(promoted_skus(redemptions), "campaign", "left")
        .select(
            "campaign",
            "campaign_type",
            zero_if_null("promoted_skus").alias("promoted_skus"),
            "net_lift",
            incremental_sales.alias("incremental_sales"),
            safe_divide(incremental_sales, "promoted_skus").alias("sales_per_sku"),
        )
    )


def attribution_window_sensitivity(
    fact: DataFrame,
    cohorts: DataFrame,
    campaigns: DataFrame,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
) -> DataFrame:
    """Compute relative lifts per campaign type for several window lengths in a single pass over the sales."""
    max_window = max(windows)
    members = with_campaign_details(cohorts, campaigns)
    sales = _join_sales(
        members,
        daily_household_sales(fact),
        in_pre_window(max_window) | in_post_window(max_window),
        "inner",
    )
    daily_totals = sales.groupBy("campaign", "cohort", "date").agg(
        F.sum("sales_value").alias("sales_value")
    )
    days = col("window_days")
    amount = col("sales_value")
    totals = (
        _select_campaign_details(campaigns)
        .join(daily_totals, "campaign", "left")
        .withColumn("window_days", explode(lit(sorted(set(windows)))))
        .withColumn("pre_sales", when(in_pre_window(days), amount))
        .withColumn("post_sales", when(in_post_window(days), amount))
        .groupBy("campaign_type", "window_days")
        .agg(*cohort_sales())
    )
    return with_relative_lifts(totals).drop(*COHORT_SALES)


def redeemer_lift(
    fact: DataFrame,
    redemptions: DataFrame,
    campaigns: DataFrame,
    days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Return redeemers' pre- and post-period sales and lift per campaign and per campaign type (`campaign` is null).

    A campaign type spans its earliest start to its latest end and counts each redeemer once, so its row is
    not the sum of its campaigns' rows.
    """
    group_cols = ["campaign_type", "campaign", "start_date", "end_date"]
    groups = (
        _select_campaign_details(campaigns)
        .withColumn("redeemed", col("campaign"))
        .groupingSets(
            [["campaign_type", "campaign"], ["campaign_type"]],
            "campaign_type",
            "campaign",
        )
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            collect_list("redeemed").alias("redeemed"),
        )
    )
    redeemers = (
        redemptions.select("household_key", col("campaign").alias("redeemed"))
        .transform(
            join_dimension,
            groups.withColumn("redeemed", explode("redeemed")),
            "redeemed",
        )
        .select(*group_cols, "household_key")
        .distinct()
    )
    totals = (
        window_sales(redeemers, daily_household_sales(fact), days)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("redeemers"),
            *(sum_money(name).alias(name) for name in ("pre_sales", "post_sales")),
        )
    )
    all_groups = spread(groups.select(*group_cols), totals, group_cols).fillna(
        0, totals.columns[len(group_cols) :]
    )
    return all_groups.withColumn("lift", growth_rate("pre_sales", "post_sales"))


def cohort_spend_distribution(members: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and exact quartiles of household spend change per campaign and cohort."""
    changes = members.withColumn("change", col("post_sales") - col("pre_sales"))
    return describe(changes, ["campaign", "cohort"], "change").select(
        "campaign",
        "cohort",
        col("count").alias("households"),
        col("mean").alias("mean_change"),
        col("std").alias("std_change"),
        *QUARTILES,
    )


def campaign_weekly_trends(
    fact: DataFrame,
    cohorts: DataFrame,
    campaigns: DataFrame,
    first_week: int = -8,
    last_week: int = 11,
) -> DataFrame:
    """Return each cohort's shoppers and sales by relative week, where week 0 begins on the campaign's start date.

    Difference-in-differences is only valid if the cohorts had parallel trends before the start.
    """
    cohort_keys = ["campaign", "cohort"]
    members = with_campaign_details(cohorts, campaigns)
    relative_week = floor(datediff("date", "start_date") / 7).cast("int")
    weekly_sales = (
        _join_sales(
            members,
            daily_household_sales(fact),
            relative_week.between(first_week, last_week),
            "inner",
        )
        .groupBy(*cohort_keys, relative_week.alias("relative_week"), "household_key")
        .agg(F.sum("sales_value").alias("sales_value"))
        .groupBy(*cohort_keys, "relative_week")
        .agg(count("*").alias("shoppers"), sum_money().alias("gross_sales"))
    )
    week_spine = (
        cohorts.groupBy(*cohort_keys)
        .agg(count("*").alias("households"))
        .withColumn("relative_week", explode(sequence(lit(first_week), lit(last_week))))
    )
    return week_spine.join(
        weekly_sales, [*cohort_keys, "relative_week"], "left"
    ).withColumns(
        {
            "shoppers": zero_if_null("shoppers"),
            "gross_sales": to_money("gross_sales"),
            "sales_per_household": safe_divide("gross_sales", "households"),
        }
    )


def matched_control_lift(members: DataFrame) -> DataFrame:
    """Compare each redeemer with the control household in the same campaign whose pre-period spend is nearest.

    Ties are broken by the smallest household key, and controls are matched with replacement. Matching runs
    on sorted distinct amounts, which avoids a pairwise join of households.
    """
    match_keys = ["campaign", "pre_sales"]
    members = materialize(
        members.select(
            *match_keys, "household_key", "post_sales", is_treated().alias("treated")
        )
    )
    control_struct = struct(
        col("household_key").alias("control_key"),
        col("pre_sales").alias("control_pre"),
        col("post_sales").alias("control_post"),
    )
    distinct_amounts = members.groupBy(*match_keys).agg(
        F.min(when(~col("treated"), control_struct)).alias("control"),
        bool_or("treated").alias("wanted"),
    )

    def build_candidate(side: str) -> Column:
        control = col(side)
        distance = F.abs(control.control_pre - col("pre_sales"))
        return when(
            control.isNotNull(),
            struct(distance.alias("distance"), control.alias("control")),
        )

    nearest_controls = (
        with_nearest_values(distinct_amounts, ["campaign"], "pre_sales", "control")
        .filter("wanted")
        .select(
            *match_keys,
            least(build_candidate("below"), build_candidate("above")).control.alias(
                "control"
            ),
        )
        .select(*match_keys, "control.*")
    )
    effect = (col("post_sales") - col("pre_sales")) - (
        col("control_post") - col("control_pre")
    )
    return join_lookup(members.filter("treated"), nearest_controls, match_keys).select(
        "campaign",
        "household_key",
        "pre_sales",
        "post_sales",
        "control_key",
        "control_pre",
        "control_post",
        effect.cast(MONEY).alias("net_effect"),
    )


def _select_campaign_details(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign", campaign_type(), "start_date", "end_date")


def _join_sales(
    households: DataFrame, daily_sales: DataFrame, in_period: Column, how: str
) -> DataFrame:
    sales = daily_sales.withColumnRenamed("household_key", "_buyer")
    return households.join(
        sales, (col("household_key") == col("_buyer")) & in_period, how
    )
