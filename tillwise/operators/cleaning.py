"""Clean raw transaction lines to build the sales fact.

Fuel, reward points and data entry errors have very large quantities that would distort basket metrics.
Each rule is a null-safe predicate, so the same rules can be used to filter, label or count lines.
The transactions are never shuffled, and everything except the reports also supports streaming DataFrames.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lpad,
    when,
)

from tillwise.config import DEFAULT_RULES, Rules
from tillwise.frames.joins import join_dimension
from tillwise.functions.amounts import growth_rate, safe_divide, sum_money
from tillwise.functions.dates import date_of_day, month_start, valid_hhmm_or_null
from tillwise.functions.labels import UNKNOWN_CATEGORY, fill_null_label
from tillwise.sources.tables import AMOUNT_TYPE

# Reject reasons, in rule evaluation order.
FUEL, POINTS, OVER_CAP, DISCOUNT, AFTER_CUTOFF = REJECT_REASONS = (
    "fuel",
    "points",
    "over_cap",
    "discount",
    "after_cutoff",
)

# Nearly every line has at most this many units.
_TYPICAL_QUANTITY = 6


def clean_transactions(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the sales fact from the lines that pass every rule, adding `date` and `total_discount_abs`."""
    return (
        filter_merchandise(lines, product, rules)
        .transform(cap_quantity, rules)
        .transform(filter_positive_discount)
        .transform(apply_cutoff, rules)
        .transform(day_to_date, rules)
        .transform(total_discount)
    )


def filter_merchandise(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop fuel and reward point lines without applying the other cleaning rules."""
    return filter_non_merchandise(filter_fuel(lines, product, rules), rules)


def label_rejects(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all lines with the sales fact columns and `reject_reason` (the first failed rule, or null)."""
    fuel_products = _fuel_products(product, rules).withColumn("_is_fuel", lit(True))
    reason = (
        when(col("_is_fuel"), FUEL)
        .when(_is_below_price_floor(rules), POINTS)
        .when(_is_over_cap(rules), OVER_CAP)
        .when(~_has_valid_discount(), DISCOUNT)
        .when(~_is_within_cutoff(rules), AFTER_CUTOFF)
    )
    enriched = total_discount(day_to_date(lines, rules))
    return join_dimension(enriched, fuel_products, "product_id", "left").select(
        *enriched.columns, reason.alias("reject_reason")
    )


def enrich_commodity(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Add the product's `commodity_desc`."""
    return with_category(lines, product, "commodity_desc")


def with_category(rows: DataFrame, product: DataFrame, level: str) -> DataFrame:
    """Add one `level` of the product hierarchy, defaulting to 'UNKNOWN' for nulls and unmatched products."""
    joined = join_dimension(
        rows, product.select("product_id", level), "product_id", "left"
    )
    return joined.select(*rows.columns, fill_null_label(level, UNKNOWN_CATEGORY))


def filter_fuel(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop lines whose commodity contains a fuel keyword. The regex is evaluated per product, not per line."""
    return join_dimension(
        lines, _fuel_products(product, rules), "product_id", "left_anti"
    ).select(*lines.columns)


def filter_non_merchandise(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop lines with positive sales and a unit price below the floor. Zero-quantity lines have no unit price and are kept."""
    return lines.filter(~_is_below_price_floor(rules))


def cap_quantity(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop lines above the quantity cap; they are not clamped."""
    return lines.filter(~_is_over_cap(rules))


def filter_positive_discount(lines: DataFrame) -> DataFrame:
    """Drop lines whose loyalty card discount is positive (a surcharge) or null."""
    return lines.filter(_has_valid_discount())


def apply_cutoff(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows up to and including the cutoff day, dropping the incomplete final month."""
    return rows.filter(_is_within_cutoff(rules))


def day_to_date(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a `date` column derived from `day_no`."""
    return rows.withColumn("date", date_of_day("day_no", rules.anchor))


def total_discount(lines: DataFrame) -> DataFrame:
    """Add `total_discount_abs`, the absolute value of card plus coupon discount, excluding the coupon match discount."""
    return lines.withColumn(
        "total_discount_abs",
        F.abs(col("retail_disc") + col("coupon_disc")).try_cast(AMOUNT_TYPE),
    )


def parse_trans_time(rows: DataFrame) -> DataFrame:
    """Add `trans_hour`, `trans_minute` and an 'HH:mm' `time_label`, all null if `trans_time` is invalid."""
    time = valid_hhmm_or_null()
    digits = lpad(time.cast("string"), 4, "0")
    return rows.withColumns(
        {
            "trans_hour": (time / 100).cast("int"),
            "trans_minute": time % 100,
            "time_label": concat(digits.substr(1, 2), lit(":"), digits.substr(3, 2)),
        }
    )


def cleaning_report(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a one-row summary of input rows, rejects per rule, output rows and the percentage of revenue retained."""
    reason = col("reject_reason")
    sales_in = sum_money()
    sales_out = sum_money(where=reason.isNull())
    return label_rejects(lines, product, rules).agg(
        count("*").alias("rows_in"),
        *(count_if(reason == name).alias(f"{name}_rows") for name in REJECT_REASONS),
        count_if(reason.isNull()).alias("rows_out"),
        sales_in.alias("sales_in"),
        sales_out.alias("sales_out"),
        safe_divide(sales_out * 100, sales_in).alias("revenue_kept_pct"),
    )


def basket_value_distortion(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the average basket value before and after cleaning for each complete month."""
    is_clean = col("reject_reason").isNull()
    baskets = (
        label_rejects(apply_cutoff(lines, rules), product, rules)
        .groupBy(month_start(), "basket_id")
        .agg(
            F.sum("sales_value").alias("raw"),
            F.sum(when(is_clean, col("sales_value"))).alias("clean"),
            bool_or(is_clean).alias("survives"),
        )
    )
    monthly_totals = baskets.groupBy("month_start").agg(
        sum_money("raw").alias("raw_sales"),
        count("*").alias("raw_baskets"),
        sum_money("clean").alias("clean_sales"),
        count_if("survives").alias("clean_baskets"),
    )
    raw_value = safe_divide("raw_sales", "raw_baskets")
    clean_value = safe_divide("clean_sales", "clean_baskets")
    return monthly_totals.withColumns(
        {
            "raw_basket_value": raw_value,
            "clean_basket_value": clean_value,
            "distortion": growth_rate(clean_value, raw_value),
        }
    )


def _fuel_products(product: DataFrame, rules: Rules) -> DataFrame:
    pattern = "(?i)" + "|".join(map(re.escape, rules.fuel_keywords))
    is_fuel = (
        col("commodity_desc").rlike(pattern) if rules.fuel_keywords else lit(False)
    )
    return product.filter(is_fuel).select("product_id")


def _is_below_price_floor(rules: Rules) -> Column:
    sales = col("sales_value")
    quantity = col("quantity")
    min_price = rules.min_unit_price
    # Multiplication keeps the comparison exact but is slow on decimals, so a cheap check short-circuits typical lines.
    needs_check = (quantity > _TYPICAL_QUANTITY) | (
        sales < min_price * _TYPICAL_QUANTITY
    )
    is_below_floor = (quantity < 0) | (needs_check & (sales < quantity * min_price))
    return coalesce(is_below_floor & (sales > 0), lit(False))


def _is_over_cap(rules: Rules) -> Column:
    quantity = col("quantity")
    return quantity.isNotNull() & (quantity > rules.quantity_cap)


def _has_valid_discount() -> Column:
    discount = col("retail_disc")
    return discount.isNotNull() & (discount <= 0)


def _is_within_cutoff(rules: Rules) -> Column:
    day = col("day_no")
    return day.isNotNull() & (day <= rules.cutoff_day)
