"""Reports on in-store display and mailer promotions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import promotions
from tillwise.star import StarSchema


def promo_lift_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift in average units over the unpromoted baseline for each display and mailer combination."""
    return promotions.promo_lift_matrix(_get_tracked_sales(StarSchema(spark, folder)))


def promo_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the combined unit lift of a display and a mailer with the sum of their individual lifts."""
    return promotions.promo_synergy(promo_lift_matrix(spark, folder))


def promotional_unit_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each department's units under each promotion with its unpromoted baseline."""
    star = StarSchema(spark, folder)
    return promotions.promotional_unit_lift(_get_tracked_sales(star), star.products)


def _get_tracked_sales(star: StarSchema) -> DataFrame:
    return promotions.tracked_sales(star.sales, star.promotions)
