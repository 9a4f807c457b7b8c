"""Sales reports by basket, store, department and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last_day,
    least,
    percentile_approx,
    row_number,
    sequence,
    when,
    year,
)

from tillwise.config import CHURN_DAYS, TRAILING_DAYS
from tillwise.frames.joins import join_dimension
from tillwise.frames.ordering import QUARTILES
from tillwise.frames.series import fill_days, fill_months
from tillwise.frames.small import (
    date_span,
    scalar_min,
    scalar_max,
    materialize_with_span,
)
from tillwise.functions.amounts import (
    growth_rate,
    to_money,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tillwise.functions.dates import date_range_label, month_start, valid_hhmm_or_null
from tillwise.functions.labels import (
    PRIVATE_BRAND,
    UNKNOWN_CATEGORY,
    no_data_message,
    fill_null_label,
)
from tillwise.operators.cleaning import parse_trans_time, with_category

BASKET_QUANTILES = {**QUARTILES, "p90": 0.9, "p99": 0.99}


def basket_summary(fact: DataFrame) -> DataFrame:
    """Return one row per basket and date, with its size, value, discount and earliest valid transaction time."""
    baskets = fact.groupBy("basket_id", "household_key", "store_id", "date").agg(
        count("*").alias("lines"),
        zero_if_null(F.sum("quantity")).alias("units"),
        sum_money().alias("gross_sales"),
        sum_money("total_discount_abs").alias("total_discount"),
        F.min(valid_hhmm_or_null()).alias("trans_time"),
    )
    return parse_trans_time(baskets).drop("trans_time")


def daily_household_sales(fact: DataFrame) -> DataFrame:
    """Sum `sales_value` per household and date, limiting fan-out in household joins to one row per day."""
    return fact.groupBy("household_key", "date").agg(
        F.sum("sales_value").alias("sales_value")
    )


def sales_kpi_cube(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Build a cube of sales, line count, exact basket count and average order value by month, store and department.

    Rolled-up dimensions are null. A distinct count in a cube would shuffle every basket eight times.
    Counts are additive for baskets confined to one month and store, so only the other baskets keep their IDs.
    """
    dimensions = ["month_start", "store_id", "department"]
    basket_parts = (
        with_category(fact, product, "department")
        .groupBy("basket_id", month_start(), "store_id", "department")
        .agg(F.sum("sales_value").alias("sales_value"), count("*").alias("lines"))
    )
    # Each basket has at most one row (part) per month, store and department.
    basket_window = Window.partitionBy("basket_id").orderBy("month_start", "store_id")
    full_window = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans_months, spans_stores = (
        F.min(dim).over(full_window) < F.max(dim).over(full_window)
        for dim in dimensions[:2]
    )
    pre_aggregated = (
        basket_parts.withColumns(
            {
                "is_first_part": row_number().over(basket_window) == 1,
                "split_basket": when(spans_months | spans_stores, col("basket_id")),
            }
        )
        .groupBy(*dimensions, "split_basket")
        .agg(
            F.sum("sales_value").alias("sales_value"),
            F.sum("lines").alias("lines"),
            count("*").alias("parts"),
            count_if("is_first_part").alias("first_parts"),
        )
    )

    def sum_unsplit(count_col: str) -> Column:
        return zero_if_null(F.sum(when(col("split_basket").isNull(), col(count_col))))

    unsplit_baskets = when(
        grouping("department") == 1, sum_unsplit("first_parts")
    ).otherwise(sum_unsplit("parts"))
    cube = pre_aggregated.cube(*dimensions).agg(
        sum_money().alias("gross_sales"),
        F.sum("lines").alias("transactions"),
        (unsplit_baskets + countDistinct("split_basket")).alias("baskets"),
    )
    return cube.withColumn("average_order_value", safe_divide("gross_sales", "baskets"))


def department_sales_share(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Compute sales, share of monthly sales and private-label share per month and department."""
    is_private = col("brand") == PRIVATE_BRAND
    department_sales = (
        join_dimension(
            fact,
            product.select("product_id", "department", "brand"),
            "product_id",
            "left",
        )
        .groupBy(month_start(), fill_null_label("department", UNKNOWN_CATEGORY))
        .agg(
            sum_money().alias("gross_sales"),
            sum_money(where=is_private).alias("private_sales"),
        )
    )
    return department_sales.select(
        "month_start",
        "department",
        "gross_sales",
        safe_divide(
            "gross_sales", F.sum("gross_sales").over(Window.partitionBy("month_start"))
        ).alias("sales_share"),
        "private_sales",
        safe_divide("private_sales", "gross_sales").alias("private_label_share"),
    )


def gross_sales_yoy(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each store's sales in every calendar month with the same dates a year earlier.

    Complete months are compared with the full prior-year month, including any leap day. A partial
    final month is compared with the matching days only.
    """
    start_date, end_date = date_span(calendar)
    is_comparable = add_months("date", 12) <= end_date
    monthly_sales = fact.groupBy("store_id", month_start()).agg(
        sum_money().alias("sales"),
        sum_money(where=is_comparable).alias("comparable_sales"),
    )
    prior_year_sales = lag("comparable_sales", 12).over(
        Window.partitionBy("store_id").orderBy("month_start")
    )
    date_range = date_range_label(
        greatest("month_start", start_date), least(last_day("month_start"), end_date)
    )
    comparison = fill_months(monthly_sales, ["store_id"], start_date, end_date).select(
        "store_id",
        "month_start",
        date_range.alias("date_range"),
        to_money("sales").alias("gross_sales"),
        to_money(prior_year_sales).alias("prior_sales"),
    )
    yoy_change = to_money(col("gross_sales") - col("prior_sales"))
    return comparison.withColumns(
        {
            "yoy_change": yoy_change,
            "yoy_ratio": growth_rate("prior_sales", "gross_sales"),
        }
    )


def gross_sales_ltm(
    fact: DataFrame, calendar: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each store's sales on every calendar date and over the trailing `window_days` days ending on it."""
    daily_sales = fact.groupBy("store_id", "date").agg(
        F.sum("sales_value").alias("sales")
    )
    store_window = Window.partitionBy("store_id").orderBy("date")
    # Subtracting running totals is O(1) per row, whereas a sliding frame would re-aggregate a year of rows.
    trailing_sales = col("running") - zero_if_null(
        lag("running", window_days).over(store_window)
    )
    return (
        fill_days(daily_sales, ["store_id"], scalar_min(calendar), scalar_max(calendar))
        .withColumn("running", F.sum("sales").over(store_window))
        .select(
            "store_id",
            "date",
            to_money("sales").alias("gross_sales"),
            to_money(trailing_sales).alias("ltm_sales"),
        )
    )


def no_sales_flags(
    fact: DataFrame, product: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sales for every catalogue product and calendar year, with a no-data message where there are none."""
    years = sequence(year(scalar_min(calendar)), year(scalar_max(calendar)))
    yearly_sales = fact.groupBy("product_id", year("date").alias("year")).agg(
        F.sum("sales_value").alias("gross_sales")
    )
    return (
        product.select("product_id", explode(years).alias("year"))
        .join(yearly_sales, ["product_id", "year"], "left")
        .withColumn("message", no_data_message(col("gross_sales")))
    )


def approx_active_households(
    fact: DataFrame, lookback_days: int = CHURN_DAYS, precision: int = 14
) -> DataFrame:
    """Estimate distinct households per store and date, over that day and the preceding `lookback_days` days.

    Builds one HyperLogLog sketch per store and day with 2^`precision` registers (standard error 0.8% at 14).
    The sliding window merges sketches, so household keys are never shuffled.
    """
    daily_sketches, start_date, end_date = materialize_with_span(
        fact.groupBy("store_id", "date").agg(
            hll_sketch_agg("household_key", precision).alias("sketch")
        )
    )
    lookback_window = (
        Window.partitionBy("store_id")
        .orderBy("date")
        .rowsBetween(-lookback_days, Window.currentRow)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(lookback_window))
    gap_filled = fill_days(daily_sketches, ["store_id"], start_date, end_date)
    return gap_filled.select("store_id", "date", estimate.alias("households"))


def approx_basket_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate basket value quantiles by month and store (rank error 1 / `accuracy`). A null store means all stores."""
    baskets = fact.groupBy(month_start(), "store_id", "basket_id").agg(
        sum_money().cast("double").alias("value")
    )
    estimates = percentile_approx("value", list(BASKET_QUANTILES.values()), accuracy)
    return baskets.groupingSets(
        [["month_start", "store_id"], ["month_start"]], "month_start", "store_id"
    ).agg(
        count("*").alias("baskets"),
        *(estimates[index].alias(name) for index, name in enumerate(BASKET_QUANTILES))
    )
