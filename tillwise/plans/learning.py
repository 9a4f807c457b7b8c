"""Reports based on fitted statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from tillwise.frames.small import scalar_max
from tillwise.models import (
    bootstrap,
    clusters,
    demographics,
    forecasts,
    promo_effects,
    recommendations,
    response,
)
from tillwise.operators.attribution import member_sales
from tillwise.operators.promotions import tracked_sales
from tillwise.sources.tables import HH_DEMOGRAPHIC
from tillwise.star import StarSchema


def intervention_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank current customers by revenue at risk from churn, so stores can prioritize outreach."""
    return forecasts.intervention_list(StarSchema(spark, folder).sales)


def spend_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each household's spend over the next 90 days."""
    return forecasts.spend_outlook(StarSchema(spark, folder).sales)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn for households that were current customers last month, alongside the actual outcome."""
    return forecasts.churn_prediction(StarSchema(spark, folder).sales)


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's forecast and actual 90-day spend, for ranking win-back candidates."""
    return forecasts.spend_forecast(StarSchema(spark, folder).sales)


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group households into six clusters by recency, frequency and spend, alongside their rule-based segment."""
    return clusters.household_clusters(StarSchema(spark, folder).rfm)


def demographic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight households with demographic data to match the RFM score distribution of all customers."""
    star = StarSchema(spark, folder)
    return demographics.demographic_weights(star.rfm, star.raw.read(HH_DEMOGRAPHIC))


def demographic_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each purchasing household's age band from its purchase timing and product mix."""
    star = StarSchema(spark, folder)
    return demographics.demographic_imputation(
        star.sales, star.products, star.households
    )


def product_recommendations(
    spark: SparkSession, folder: str, holdout_days: int = 90
) -> DataFrame:
    """Recommend ten new products per household, holding out the last `holdout_days` days for evaluation."""
    star = StarSchema(spark, folder)
    train_df = star.sales.filter(
        col("date") <= date_sub(scalar_max(star.sales), holdout_days)
    )
    return recommendations.recommend_products(train_df, star.products)


def redemption_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier campaigns to predict redemption propensity for households enrolled in later ones."""
    star = StarSchema(spark, folder)
    return response.redemption_propensity(
        star.sales, star.redemptions, star.cohorts, star.campaigns
    )


def campaign_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate incremental spend per household for each campaign type."""
    star = StarSchema(spark, folder)
    return response.campaign_uplift(
        star.sales, star.redemptions, star.cohorts, star.campaigns, star.households
    )


def bootstrap_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each campaign type's net lift, to avoid dropping a type due to noise."""
    star = StarSchema(spark, folder)
    return bootstrap.bootstrap_lift_interval(
        member_sales(star.sales, star.cohorts, star.campaigns), star.campaigns
    )


def promo_adjusted_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate incremental units per line item for each display and mailer, controlling for product, store and week."""
    star = StarSchema(spark, folder)
    return promo_effects.promo_adjusted_effects(
        tracked_sales(star.sales, star.promotions)
    )
