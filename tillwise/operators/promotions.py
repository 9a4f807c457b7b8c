"""Unit sales lift from in-store displays and mailers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwise.functions.amounts import growth_rate, zero_if_null, safe_divide
from tillwise.operators.cleaning import with_category
from tillwise.sources.tables import DIM_PROMOTION

# The display or mailer code for "none".
NO_PROMOTION = "0"


def is_unpromoted() -> Column:
    """Return a predicate for baseline rows, which have neither a display nor a mailer."""
    return (col("display") == NO_PROMOTION) & (col("mailer") == NO_PROMOTION)


def tracked_sales(
    fact: DataFrame, promotions: DataFrame, untracked_as_baseline: bool = False
) -> DataFrame:
    """Aggregate `lines` and `units` by product, store and week, and join that week's display and mailer.

    Line items with a null quantity are dropped. Weeks without a promotion record are also dropped because
    their promotion status is unknown. Set `untracked_as_baseline` to treat them as unpromoted instead.
    """
    join_keys = list(DIM_PROMOTION.key)
    valid_lines = fact.dropna(subset="quantity")
    weekly_sales = valid_lines.groupBy(*join_keys).agg(
        count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    if untracked_as_baseline:
        return weekly_sales.join(promotions, join_keys, "left").fillna(
            NO_PROMOTION, ["display", "mailer"]
        )
    return weekly_sales.join(promotions, join_keys)


def promo_lift_matrix(weekly_sales: DataFrame) -> DataFrame:
    """Compute average units per line item and lift over the unpromoted baseline, by display and mailer."""
    totals = weekly_sales.groupBy("display", "mailer").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    baseline = _cell_value("avg_units", is_unpromoted())
    return totals.withColumn("avg_units", safe_divide("units", "lines")).withColumn(
        "lift", growth_rate(baseline, "avg_units")
    )


def promo_synergy(lift_matrix: DataFrame) -> DataFrame:
    """Compute the combined lift minus the sum of the individual lifts for each display and mailer pair."""
    no_display = col("display") == NO_PROMOTION
    no_mailer = col("mailer") == NO_PROMOTION
    lifts = lift_matrix.select(
        "display",
        "mailer",
        col("lift").alias("combined_lift"),
        _cell_value("lift", no_mailer, "display").alias("display_lift"),
        _cell_value("lift", no_display, "mailer").alias("mailer_lift"),
    )
    synergy = col("combined_lift") - col("display_lift") - col("mailer_lift")
    return lifts.filter(~no_display & ~no_mailer).withColumn("synergy", synergy)


def promotional_unit_lift(weekly_sales: DataFrame, product: DataFrame) -> DataFrame:
    """Compare total units per department, display and mailer with the department's unpromoted total.

    This compares volumes, not averages, so a rarely used promotion shows a negative lift.
    """
    return (
        with_category(weekly_sales, product, "department")
        .groupBy("department", "display", "mailer")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "baseline_units",
            zero_if_null(_cell_value("units", is_unpromoted(), "department")),
        )
        .withColumn("lift", growth_rate("baseline_units", "units"))
    )


def _cell_value(column: str, condition: Column, *partition_cols: str) -> Column:
    """Propagate `column` from the matrix row matching `condition` to every row in its window partition."""
    return F.max(when(condition, col(column))).over(Window.partitionBy(*partition_cols))
