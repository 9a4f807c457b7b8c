"""Campaign analytics: cohorts, coupon redemptions and the purchases attributed to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    count_if,
    exists,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillwise.config import ATTRIBUTION_DAYS
from tillwise.frames.joins import join_dimension, join_lookup
from tillwise.frames.scratch import materialize
from tillwise.frames.small import union_by_name
from tillwise.functions.amounts import to_money, zero_if_null, safe_divide, sum_money
from tillwise.operators.dimensions import campaign_type
from tillwise.operators.rfm import recency_score

TREATMENT = "Treatment"
CONTROL = "Control"


def is_treated() -> Column:
    """Return whether a row belongs to a campaign's treatment cohort."""
    return col("cohort") == TREATMENT


def campaign_cohorts(
    enrollment: DataFrame, redemptions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Assign households to cohorts for each campaign in `campaigns`, one row per campaign and household.

    The treatment cohort contains households that redeemed a coupon during the campaign, enrolled or not.
    The control cohort contains the remaining enrolled households.
    """
    member_key = ["campaign", "household_key"]
    events = union_by_name(
        [enrollment.select(*member_key), redemptions.select(*member_key, "day_no")]
    )
    is_enrollment = col("day_no").isNull()
    return (
        join_dimension(
            events, campaigns.select("campaign", "start_day", "end_day"), "campaign"
        )
        .filter(is_enrollment | col("day_no").between(col("start_day"), col("end_day")))
        .groupBy(*member_key)
        .agg(
            when(bool_and(is_enrollment), CONTROL).otherwise(TREATMENT).alias("cohort"),
            bool_or(is_enrollment).alias("enrolled"),
        )
    )


def promoted_skus(
    redemptions: DataFrame, group_cols: tuple[str, ...] = ("campaign",)
) -> DataFrame:
    """Count distinct redeemed coupon codes per group, as a proxy for a campaign's in-store workload."""
    return redemptions.groupBy(*group_cols).agg(_promoted_skus())


def campaign_redemption_rates(
    enrollment: DataFrame, redemptions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Roll up coupons sent and redeemed per campaign, per type (campaign null) and overall (both null).

    Each enrollment counts as one coupon sent. A household can redeem several, so the rate can exceed 1.
    """
    campaign_types = campaigns.select(campaign_type(), "campaign")
    activity = union_by_name(
        [
            campaign_types.select("campaign", lit(1).alias("listed")),
            enrollment.groupBy("campaign").agg(count("*").alias("sent")),
            redemptions.groupBy("campaign", "coupon_upc").agg(
                count("*").alias("redeemed")
            ),
        ]
    )
    return (
        join_dimension(activity, campaign_types, "campaign")
        .rollup("campaign_type", "campaign")
        .agg(
            count("listed").alias("total_campaigns"),
            zero_if_null(F.sum("sent")).alias("coupons_sent"),
            zero_if_null(F.sum("redeemed")).alias("coupons_redeemed"),
            _promoted_skus(),
        )
        .withColumn("redemption_rate", safe_divide("coupons_redeemed", "coupons_sent"))
    )


def campaign_overlap(
    cohorts: DataFrame, campaigns: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Count households exposed to other campaigns during the measurement window, per campaign and cohort."""
    members = join_dimension(
        cohorts, campaigns.select("campaign", "start_day", "end_day"), "campaign"
    )
    # The collected list is bounded: a household has at most one membership per row of the campaign dimension.
    membership = struct(
        "campaign", "start_day", "end_day", is_treated().alias("treated")
    )
    members = members.withColumn(
        "all", collect_list(membership).over(Window.partitionBy("household_key"))
    )

    def is_concurrent(other: Column) -> Column:
        overlaps = (other.start_day <= col("end_day") + window_days) & (
            other.end_day >= col("start_day") - window_days
        )
        return overlaps & (other.campaign != col("campaign"))

    return (
        members.groupBy("campaign", "cohort")
        .agg(
            count("*").alias("households"),
            count_if(exists("all", is_concurrent)).alias("exposed_households"),
            count_if(
                exists("all", lambda other: other.treated & is_concurrent(other))
            ).alias("treated_elsewhere"),
        )
        .withColumn("exposed_share", safe_divide("exposed_households", "households"))
    )


def coupon_purchase_match(
    fact: DataFrame, redemptions: DataFrame, coupon: DataFrame
) -> DataFrame:
    """Match each distinct redemption to same-day purchases of eligible products and label its `outcome`."""
    visit_key = ["household_key", "date"]
    coupon_key = ["campaign", "coupon_upc"]
    coupon_products = coupon.select(*coupon_key, "product_id").distinct()
    # Filter to coupon-eligible products and redemption dates before joining lines to coupons.
    eligible_lines = join_dimension(
        fact.select(*visit_key, "product_id", "sales_value"),
        coupon,
        "product_id",
        "left_semi",
    )
    candidates = join_lookup(
        eligible_lines,
        redemptions.select(*visit_key).distinct(),
        visit_key,
        "left_semi",
    )
    matches = (
        join_dimension(candidates, coupon_products, "product_id")
        .groupBy(*visit_key, *coupon_key)
        .agg(count("*").alias("lines"), sum_money().alias("sales"))
    )
    known_coupons = (
        coupon.select(*coupon_key).distinct().withColumn("is_known", lit(True))
    )
    outcome = (
        when(col("is_known").isNull(), "unknown_coupon")
        .when(col("lines").isNull(), "no_purchase")
        .otherwise("matched")
    )
    return (
        redemptions.select(*visit_key, *coupon_key)
        .distinct()
        .join(matches, [*visit_key, *coupon_key], "left")
        .transform(join_dimension, known_coupons, coupon_key, "left")
        .select(
            *visit_key,
            *coupon_key,
            zero_if_null("lines").alias("matched_lines"),
            to_money("sales").alias("matched_sales"),
            outcome.alias("outcome"),
        )
    )


def coupon_subsidy(
    fact: DataFrame,
    redemptions: DataFrame,
    coupon: DataFrame,
    campaigns: DataFrame,
    window_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Aggregate coupon lines and discounts per campaign, with the share that subsidized habitual purchases.

    A coupon line is habitual if the household bought the same product in the `window_days` before the campaign.
    """
    visit_key = ["household_key", "day_no"]
    purchase_key = ["household_key", "product_id"]
    eligible_lines = join_dimension(
        fact, coupon.select("product_id"), "product_id", "left_semi"
    )
    purchases = materialize(
        eligible_lines.groupBy(*purchase_key, "day_no").agg(
            count("*").alias("lines"), F.sum(-fact.coupon_disc).alias("discount")
        )
    )
    # A coupon can cover hundreds of products, so restrict it to purchased products before joining to redemptions.
    redeemed = join_dimension(purchases, coupon, "product_id").join(
        redemptions, [*visit_key, "campaign", "coupon_upc"], "semi"
    )
    lines = join_dimension(
        redeemed.drop("coupon_upc").distinct(),
        campaigns.select("campaign", "start_day"),
        "campaign",
    )

    def is_prior_purchase(day: Column) -> Column:
        return (col("start_day") - day).between(1, window_days) & (day < col("day_no"))

    is_habitual = exists("purchase_days", is_prior_purchase)
    totals = (
        lines.join(
            purchases.groupBy(*purchase_key).agg(
                collect_list("day_no").alias("purchase_days")
            ),
            purchase_key,
        )
        .groupBy("campaign")
        .agg(
            F.sum("lines").alias("coupon_lines"),
            F.sum(when(is_habitual, col("lines"))).alias("habitual_lines"),
            sum_money("discount").alias("coupon_discount"),
            sum_money("discount", is_habitual).alias("habitual_discount"),
        )
    )
    campaign_totals = (
        campaigns.select("campaign").join(totals, "campaign", "left").fillna(0)
    )
    return campaign_totals.withColumn(
        "subsidy_share", safe_divide("habitual_discount", "coupon_discount")
    )


def campaign_winback(
    fact: DataFrame, enrollment: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Count households that purchased during each campaign, by recency score at campaign start and enrollment.

    Each household's daily sales are collected into one array (at most one element per date) and evaluated per campaign.
    """
    daily_sales = fact.groupBy("household_key", "day_no").agg(
        sum_money().alias("sales")
    )
    histories = (
        union_by_name([daily_sales, enrollment.select("household_key", "campaign")])
        .groupBy("household_key")
        .agg(
            collect_list(
                when(col("day_no").isNotNull(), struct("day_no", "sales"))
            ).alias("days"),
            collect_set("campaign").alias("enrolled_in"),
        )
    )
    schedule = campaigns.agg(
        collect_list(struct("campaign", "start_day", "end_day"))
    ).scalar()
    start, end = col("start_day"), col("end_day")
    prior_purchase_day = array_max(F.filter("days.day_no", lambda day: day < start))
    campaign_visits = F.filter("days", lambda day: day.day_no.between(start, end))
    household_campaigns = histories.select("*", inline(schedule)).select(
        "campaign",
        (start - 1 - prior_purchase_day).alias("recency_days"),
        array_contains("enrolled_in", col("campaign")).alias("enrolled"),
        campaign_visits["sales"].alias("sales"),
    )
    spend = aggregate(
        "sales", to_money(lit(0)), lambda total, sales: to_money(total + sales)
    )
    return (
        recency_score(household_campaigns.dropna(subset="recency_days"))
        .groupBy("campaign", "r_score", "enrolled")
        .agg(
            count("*").alias("households"),
            count_if(size("sales") > 0).alias("returned_households"),
            sum_money(spend).alias("gross_sales"),
        )
        .withColumn("return_rate", safe_divide("returned_households", "households"))
    )


def _promoted_skus() -> Column:
    return countDistinct("coupon_upc").alias("promoted_skus")
