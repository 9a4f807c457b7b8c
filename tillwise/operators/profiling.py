"""Data profiling for raw input: table sizes, outliers, discount sign anomalies and demographic coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from tillwise.config import DEFAULT_RULES, Rules
from tillwise.frames.ordering import describe, with_rank
from tillwise.frames.small import create_literal_df, union_by_name
from tillwise.functions.amounts import zero_if_null, safe_divide
from tillwise.functions.labels import UNKNOWN
from tillwise.operators.cleaning import FUEL, POINTS, enrich_commodity, label_rejects

PROFILED_METRICS = (
    "quantity",
    "sales_value",
    "retail_disc",
    "coupon_disc",
    "trans_time",
)
PROFILED_DEMOGRAPHICS = ("age_desc", "income_desc", "hh_comp_desc")


def summarize_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column count of each table."""
    return union_by_name(
        [
            table.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                lit(len(table.columns)).alias("column_count"),
            )
            for name, table in tables.items()
        ]
    )


def filter_impact(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the row count and maximum quantity before and after the fuel and points filters."""
    return label_rejects(lines, product, rules).agg(
        *_alias_aggregates({**_removal_counts(), **_max_quantity_aggregates()})
    )


def discount_anomaly_counts(lines: DataFrame) -> DataFrame:
    """Return one row counting line items with a positive (price-raising) retail discount, coupon discount or either."""
    return lines.agg(*_alias_aggregates(_positive_discount_counts()))


def demographic_coverage(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return one row with demographic records as a percentage of shoppers and the count of shoppers of known age."""
    return _with_age(lines.select("household_key").distinct(), demographics).agg(
        *_coverage_aggregates(demographics)
    )


def raw_data_profile(
    lines: DataFrame,
    product: DataFrame,
    demographics: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return filter impact, discount anomaly counts and demographic coverage in one row, scanning `lines` once."""
    removal_aggs = _removal_counts()
    max_aggs = _max_quantity_aggregates()
    anomaly_aggs = _positive_discount_counts()
    shoppers = (
        label_rejects(lines, product, rules)
        .groupBy("household_key")
        .agg(*_alias_aggregates(removal_aggs | max_aggs | anomaly_aggs))
    )
    total_aggs = [
        (F.max(name) if name in max_aggs else zero_if_null(F.sum(name))).alias(name)
        for name in (*removal_aggs, *max_aggs, *anomaly_aggs)
    ]
    return _with_age(shoppers, demographics).agg(
        *total_aggs, *_coverage_aggregates(demographics)
    )


def top_quantities(lines: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` line items by quantity, to check whether they are real merchandise."""
    sort_order = [desc("quantity"), asc("product_id"), asc_nulls_last("sales_value")]
    top_k = (
        lines.select("product_id", "quantity", "sales_value")
        .dropna(subset="quantity")
        .orderBy(sort_order)
        .limit(k)
    )
    ranked = top_k.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )
    return enrich_commodity(ranked, product)


def describe_metrics(
    lines: DataFrame, metrics: Sequence[str] = PROFILED_METRICS
) -> DataFrame:
    """Compute each metric's mean, sample stddev, min, max and exact quartiles; all are null if it has no values."""
    unpivoted = lines.select(*metrics).unpivot([], list(metrics), "metric", "value")
    metric_names = create_literal_df(
        lines.sparkSession, ["metric"], [(name,) for name in metrics]
    )
    return metric_names.join(
        describe(unpivoted, ["metric"], "value"), "metric", "left"
    ).select(
        "metric",
        *(col(name).alias(f"{name}_value") for name in ("mean", "std", "min")),
        "p25",
        "p50",
        "p75",
        col("max").alias("max_value"),
    )


def discount_anomaly_rows(lines: DataFrame) -> DataFrame:
    """Return line items with a positive retail or coupon discount, with a flag for each discount type."""
    retail_positive, coupon_positive = _positive_discount_flags()
    flags = {
        "retail_positive": retail_positive.eqNullSafe(True),
        "coupon_positive": coupon_positive.eqNullSafe(True),
    }
    return lines.filter(retail_positive | coupon_positive).withColumns(flags)


def bulk_low_value_rows(
    lines: DataFrame,
    product: DataFrame,
    quantity_threshold: int = 10_000,
    sales_threshold: int = 5,
) -> DataFrame:
    """Return high-quantity, low-value line items, which indicate points or fuel recorded as merchandise."""
    outliers = lines.filter(
        (col("quantity") > quantity_threshold) & (col("sales_value") < sales_threshold)
    )
    return enrich_commodity(outliers, product)


def demographic_distribution(
    demographics: DataFrame, attributes: Sequence[str] = PROFILED_DEMOGRAPHICS
) -> DataFrame:
    """Count households per attribute value; `position` ranks each attribute's values by descending count."""
    unpivoted = demographics.unpivot(
        [], list(attributes), "attribute", "attribute_value"
    ).dropna()
    counts = unpivoted.groupBy("attribute", "attribute_value").agg(
        count("*").alias("households")
    )
    # Values are free text, so an attribute's cardinality can approach the number of households.
    ranked = with_rank(counts, [desc("households"), "attribute_value"], ["attribute"])
    return ranked.select(*counts.columns, col("rank").cast("int").alias("position"))


def _removal_counts() -> dict[str, Column]:
    is_removed = _is_fuel_or_points()
    return {
        "raw_rows": count("*"),
        "removed_rows": count_if(is_removed),
        "remaining_rows": count_if(~is_removed),
    }


def _max_quantity_aggregates() -> dict[str, Column]:
    remaining_quantity = when(~_is_fuel_or_points(), col("quantity"))
    return {
        "raw_max_quantity": F.max("quantity"),
        "remaining_max_quantity": F.max(remaining_quantity),
    }


def _positive_discount_counts() -> dict[str, Column]:
    retail_positive, coupon_positive = _positive_discount_flags()
    return {
        "positive_retail_rows": count_if(retail_positive),
        "positive_coupon_rows": count_if(coupon_positive),
        "positive_either_rows": count_if(retail_positive | coupon_positive),
    }


def _coverage_aggregates(demographics: DataFrame) -> list[Column]:
    record_count = demographics.agg(count("*")).scalar()
    return [
        count("*").alias("shoppers"),
        record_count.alias("demographic_rows"),
        safe_divide(record_count * 100, count("*")).alias("coverage_pct"),
        count_if(col("age_desc") != UNKNOWN).alias("shoppers_with_age"),
    ]


def _with_age(shoppers: DataFrame, demographics: DataFrame) -> DataFrame:
    return shoppers.join(
        demographics.select("household_key", "age_desc"), "household_key", "left"
    )


def _is_fuel_or_points() -> Column:
    return col("reject_reason").isin(FUEL, POINTS).eqNullSafe(True)


def _positive_discount_flags() -> tuple[Column, Column]:
    return col("retail_disc") > 0, col("coupon_disc") > 0


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
