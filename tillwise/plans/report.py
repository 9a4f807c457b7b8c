"""Interactive report queries: evaluate measures and aggregate sales with configurable grouping and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from tillwise.frames.concurrency import run_concurrently
from tillwise.frames.scratch import materialize
from tillwise.functions.amounts import zero_if_null, sum_money
from tillwise.functions.labels import ACTIVE, AT_RISK, PRIVATE_BRAND
from tillwise.measures.catalog import MEASURES, evaluate
from tillwise.measures.selection import (
    HOUSEHOLD,
    Dimensions,
    Filters,
    Selection,
    sum_subtotals,
)
from tillwise.star import StarSchema

WEEKEND_PRIVATE_LABEL_FILTERS = {
    "year": 2025,
    "is_weekend": True,
    "brand": PRIVATE_BRAND,
    "lifecycle_stage": (ACTIVE, AT_RISK),
}


def measures_any_selection(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "rfm_segment", "department"),
    where: Filters | None = None,
) -> DataFrame:
    """Evaluate measures with the given grouping and filters. Defaults to all 32 by year, segment and department."""
    return evaluate(StarSchema(spark, folder, share_passes=True), measures, by, where)


def star_slice(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("department", "age_desc", "rfm_segment"),
    where: Filters = WEEKEND_PRIVATE_LABEL_FILTERS,
) -> DataFrame:
    """Aggregate filtered sales. Defaults to 2025 weekend private-label sales to active and at-risk households."""
    dimensions = Dimensions(StarSchema(spark, folder, share_passes=True))
    selection = Selection.of(by, where)
    household_selection = selection.within(HOUSEHOLD - {"household_key"})
    line_selection = selection.without(household_selection.attributes)
    basket_keys = ["household_key", "basket_id"]

    def aggregate_baskets() -> DataFrame:
        subtotals_df = dimensions.subtotals(
            dimensions.sales(line_selection), line_selection, per=basket_keys
        )
        return materialize(
            subtotals_df.groupBy(
                *dict.fromkeys([*line_selection.by, *basket_keys])
            ).agg(*sum_subtotals())
        )

    def prepare_households() -> None:
        if household_selection.attributes:
            dimensions.households(household_selection.attributes)

    baskets_df, _ = run_concurrently(spark, aggregate_baskets, prepare_households)
    return (
        dimensions.slice(baskets_df, household_selection)
        .groupBy(*selection.by)
        .agg(
            zero_if_null(F.sum("lines")).alias("transactions"),
            sum_money("sales").alias("gross_sales"),
            countDistinct("basket_id").alias("baskets"),
            countDistinct("household_key").alias("households"),
        )
    )
