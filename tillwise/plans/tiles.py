"""Standard report tiles, each evaluating a measure with its default grouping."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.measures.catalog import evaluate
from tillwise.star import StarSchema


def total_gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross sales by month."""
    return evaluate(StarSchema(spark, folder), ["total_gross_sales"], ["year_month"])


def total_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count line items by store and day of week."""
    return evaluate(
        StarSchema(spark, folder), ["total_transactions"], ["store_id", "day_name"]
    )


def total_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct baskets by department."""
    return evaluate(StarSchema(spark, folder), ["total_baskets"], ["department"])


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return average sales per basket by income band."""
    return evaluate(StarSchema(spark, folder), ["average_order_value"], ["income_desc"])


def active_households(spark: SparkSession, folder: str) -> DataFrame:
    """Count active households by age band."""
    return evaluate(StarSchema(spark, folder), ["active_households"], ["age_desc"])


def at_risk_households(spark: SparkSession, folder: str) -> DataFrame:
    """Count at-risk households by spend quartile."""
    return evaluate(StarSchema(spark, folder), ["at_risk_households"], ["m_score"])


def churned_households(spark: SparkSession, folder: str) -> DataFrame:
    """Count churned households by household composition."""
    return evaluate(StarSchema(spark, folder), ["churned_households"], ["hh_comp_desc"])


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the household churn rate by purchase frequency quartile."""
    return evaluate(StarSchema(spark, folder), ["churn_rate"], ["f_score"])


def days_since_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return days since the last sale of each sold product, as of the last calendar date."""
    return evaluate(
        StarSchema(spark, folder), ["days_since_last_purchase"], ["product_id"]
    )


def lifecycle_stage_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's year-end lifecycle stage for every year with a purchase."""
    return evaluate(
        StarSchema(spark, folder),
        ["lifecycle_stage_dynamic"],
        ["household_key", "year"],
    )


def avg_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return average days since last purchase by lifecycle stage."""
    return evaluate(StarSchema(spark, folder), ["avg_recency"], ["lifecycle_stage"])


def avg_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average basket count by household size."""
    return evaluate(
        StarSchema(spark, folder), ["avg_frequency"], ["household_size_desc"]
    )


def avg_monetary(spark: SparkSession, folder: str) -> DataFrame:
    """Return average household lifetime spend by income band."""
    return evaluate(StarSchema(spark, folder), ["avg_monetary"], ["income_desc"])


def segment_sales_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's share of annual sales."""
    return evaluate(
        StarSchema(spark, folder),
        ["segment_sales_contribution"],
        ["year", "rfm_segment"],
    )


def rfm_score_display(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RFM scores shared by the households in each segment and spend quartile."""
    return evaluate(
        StarSchema(spark, folder), ["rfm_score_display"], ["rfm_segment", "m_score"]
    )


def total_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns and coupons sent by campaign type."""
    return evaluate(
        StarSchema(spark, folder),
        ["total_campaigns", "coupons_sent"],
        ["campaign_type"],
    )


def coupons_redeemed(spark: SparkSession, folder: str) -> DataFrame:
    """Count redeemed coupons by campaign."""
    return evaluate(StarSchema(spark, folder), ["coupons_redeemed"], ["campaign"])


def coupons_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Count coupons sent to each household."""
    return evaluate(StarSchema(spark, folder), ["coupons_sent"], ["household_key"])


def redemption_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of coupons redeemed to coupons sent by campaign type and age band."""
    return evaluate(
        StarSchema(spark, folder), ["redemption_rate"], ["campaign_type", "age_desc"]
    )


def redeemer_sales_pre(spark: SparkSession, folder: str) -> DataFrame:
    """Return redeemer spend by campaign and department for the 30 days before the campaign."""
    return evaluate(
        StarSchema(spark, folder), ["redeemer_sales_pre"], ["campaign", "department"]
    )


def redeemer_sales_post(spark: SparkSession, folder: str) -> DataFrame:
    """Return redeemer spend by campaign and department for the 30 days after the campaign."""
    return evaluate(
        StarSchema(spark, folder), ["redeemer_sales_post"], ["campaign", "department"]
    )


def gross_sales_yoy_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales growth relative to the same dates in the prior year."""
    return evaluate(StarSchema(spark, folder), ["gross_sales_yoy_pct"], ["month_start"])


def category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's share of sales within each store."""
    return evaluate(
        StarSchema(spark, folder), ["category_sales_share"], ["store_id", "department"]
    )


def private_label_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the private-label share of sales by quarter."""
    return evaluate(
        StarSchema(spark, folder), ["private_label_share"], ["year", "quarter"]
    )


def baseline_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold without a display or mailer promotion, by store."""
    return evaluate(StarSchema(spark, folder), ["baseline_units"], ["store_id"])


def promotional_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lift in units sold for each display type, relative to all non-promoted units."""
    return evaluate(StarSchema(spark, folder), ["promotional_lift"], ["display"])


def selected_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range label for each quarter."""
    return evaluate(
        StarSchema(spark, folder), ["selected_date_range"], ["year", "quarter"]
    )


def no_data_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months with no sales data for each department."""
    return evaluate(
        StarSchema(spark, folder), ["no_data_flag"], ["department", "year_month"]
    )
