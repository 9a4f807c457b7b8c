"""Reports on coupon campaign reach and effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import attribution, campaigns
from tillwise.sources.tables import COUPON
from tillwise.star import StarSchema


def campaign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each campaign's households into in-campaign redeemers and an enrolled control group."""
    return StarSchema(spark, folder).cohorts


def campaign_redemption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report coupons sent, coupons redeemed and codes in use per campaign, per campaign type and overall."""
    star = StarSchema(spark, folder)
    return campaigns.campaign_redemption_rates(
        star.enrollment, star.redemptions, star.campaigns
    )


def promoted_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Count the coupon codes redeemed in each campaign, as a proxy for in-store workload."""
    return campaigns.promoted_skus(StarSchema(spark, folder).redemptions)


def campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each cohort's exposure to concurrent campaigns, which confounds its lift."""
    star = StarSchema(spark, folder)
    return campaigns.campaign_overlap(star.cohorts, star.campaigns)


def coupon_purchase_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match redemptions to same-day purchases and identify unmatched redemptions."""
    star = StarSchema(spark, folder)
    return campaigns.coupon_purchase_match(
        star.sales, star.redemptions, star.raw.read(COUPON)
    )


def coupon_subsidy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each campaign's coupon discount went to products that the household was already buying."""
    star = StarSchema(spark, folder)
    return campaigns.coupon_subsidy(
        star.sales, star.redemptions, star.raw.read(COUPON), star.campaigns
    )


def campaign_winback(spark: SparkSession, folder: str) -> DataFrame:
    """Measure win-back of lapsing households by comparing enrolled and non-enrolled households by recency."""
    star = StarSchema(spark, folder)
    return campaigns.campaign_winback(star.sales, star.enrollment, star.campaigns)


def campaign_pre_post(spark: SparkSession, folder: str) -> DataFrame:
    """Report cohort sizes and sales in the 30 days before and after each campaign."""
    star = StarSchema(spark, folder)
    return attribution.campaign_pre_post(_member_sales(star), star.campaigns)


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's net lift as the difference-in-differences of redeemer and control sales."""
    return attribution.did_net_lift(campaign_pre_post(spark, folder)).drop(
        "campaign_type"
    )


def did_net_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net lift as in `campaign_attribution`, with sales aggregated by campaign type."""
    return attribution.did_net_lift(
        attribution.aggregate_by_campaign_type(campaign_pre_post(spark, folder))
    )


def did_lift_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compare redeemer and control sales growth per campaign type, and flag types that cannibalize sales."""
    return attribution.did_lift_by_type(campaign_pre_post(spark, folder))


def campaign_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's incremental sales with its coupon code count to assess the return on complexity."""
    return attribution.campaign_efficiency(
        campaign_pre_post(spark, folder), StarSchema(spark, folder).redemptions
    )


def attribution_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lift per campaign type over 15, 30, 60 and 90 days to test sensitivity to the attribution window."""
    star = StarSchema(spark, folder)
    return attribution.attribution_window_sensitivity(
        star.sales, star.cohorts, star.campaigns
    )


def redeemer_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare redeemers' pre- and post-campaign sales per campaign and campaign type, without a control group."""
    star = StarSchema(spark, folder)
    return attribution.redeemer_lift(star.sales, star.redemptions, star.campaigns)


def cohort_spend_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of household spend changes within each campaign cohort."""
    return attribution.cohort_spend_distribution(
        _member_sales(StarSchema(spark, folder))
    )


def campaign_weekly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly cohort spend around each campaign's start to check the parallel trends assumption."""
    star = StarSchema(spark, folder)
    return attribution.campaign_weekly_trends(star.sales, star.cohorts, star.campaigns)


def matched_control_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each redeemer with its nearest-neighbour control household, matched on pre-campaign spend."""
    return attribution.matched_control_lift(_member_sales(StarSchema(spark, folder)))


def _member_sales(star: StarSchema) -> DataFrame:
    return attribution.member_sales(star.sales, star.cohorts, star.campaigns)
