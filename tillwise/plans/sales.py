"""Reports on sales, baskets and products."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import affinity, sales
from tillwise.star import StarSchema


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line items into baskets with their size, value, discount and time of day."""
    return sales.basket_summary(StarSchema(spark, folder).sales)


def sales_kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of sales, line count, basket count and order value over month, store and department."""
    star = StarSchema(spark, folder)
    return sales.sales_kpi_cube(star.sales, star.products)


def department_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each department's share of monthly sales and the private-label share within the department."""
    star = StarSchema(spark, folder)
    return sales.department_sales_share(star.sales, star.products)


def gross_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's monthly sales with the same dates in the prior year."""
    star = StarSchema(spark, folder)
    return sales.gross_sales_yoy(star.sales, star.calendar)


def gross_sales_ltm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and trailing 365-day sales per store."""
    star = StarSchema(spark, folder)
    return sales.gross_sales_ltm(star.sales, star.calendar)


def no_sales_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual sales for each catalogue product and flag years with no sales."""
    star = StarSchema(spark, folder)
    return sales.no_sales_flags(star.sales, star.products, star.calendar)


def approx_active_households(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct households with a purchase within the churn threshold, per store and day."""
    return sales.approx_active_households(StarSchema(spark, folder).sales)


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly basket value quantiles, per store and across all stores."""
    return sales.approx_basket_quantiles(StarSchema(spark, folder).sales)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs frequently bought together, as upsell candidates."""
    return affinity.product_affinity(StarSchema(spark, folder).sales)
