"""Physical plan tests for the main queries' scans and shuffles, which determine their cost at scale."""

import re
from itertools import takewhile
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import get_physical_plan, sorted_rows
from tillwise.frames.copies import deduplicate_locally
from tillwise.frames.joins import (
    DIMENSION_BYTES,
    _find_hot_keys,
    join_dimension,
    join_lookup,
)
from tillwise.operators.lifecycle import last_purchases
from tillwise.operators.rfm import fm_scores_ranked
from tillwise.plans import churn, exchange, promotions, report, sales, tiles
from tillwise.star import StarSchema


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def capture_plans(query, *args) -> str:
    """Return the physical plans of a query's intermediate checkpoints and final result."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    with patch.object(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    ):
        plans.append(get_physical_plan(query(*args)))
    return "\n".join(plans)


def get_scanned_log_columns(df) -> set[str]:
    (schema,) = re.findall(
        r"transaction_data.*ReadSchema: struct<(.*)>", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cleaning_pushes_down_filters_without_shuffling(spark, small_folder):
    sales_df = StarSchema(spark, small_folder).sales
    assert count_shuffles(sales_df) == 0
    assert "LessThanOrEqual(day_no,700)" in get_physical_plan(sales_df)
    assert "LessThanOrEqual(retail_disc,0.00)" in get_physical_plan(sales_df)


def test_date_filter_is_pushed_down(spark, small_folder):
    march_plans = capture_plans(
        report.star_slice, spark, small_folder, ["store_id"], {"year_month": "2024-03"}
    )
    assert "GreaterThanOrEqual(day_no,61), LessThanOrEqual(day_no,91)" in march_plans


def test_unused_columns_are_pruned(spark, small_folder):
    columns = get_scanned_log_columns(
        last_purchases(StarSchema(spark, small_folder).sales)
    )
    assert columns == {
        "household_key",
        "day_no",
        "product_id",
        "quantity",
        "sales_value",
        "retail_disc",
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_preserves_column_pruning(spark, small_folder):
    joined_df = join_lookup(
        StarSchema(spark, small_folder).lines,
        spark.range(9).toDF("store_id"),
        ["store_id"],
    )
    assert get_scanned_log_columns(joined_df.select("quantity")) == {
        "store_id",
        "quantity",
    }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sales.basket_summary, 1),
        (churn.purchase_intervals, 2),
        (promotions.promo_lift_matrix, 3),
    ],
)
def test_number_of_shuffles(spark, small_folder, query, expected):
    assert count_shuffles(query(spark, small_folder)) == expected


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("1MB", True), ("16000b", True), ("15k", False), ("-1", False)],
)
def test_lookup_is_broadcast_only_within_threshold(spark, settings, threshold, fits):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    joined_df = join_lookup(spark.range(5000), spark.range(1000), ["id"])
    assert ("_salt" not in get_physical_plan(joined_df)) == fits


def test_oversized_dimension_is_salted_instead_of_broadcast(spark, as_on_a_cluster):
    fact_df = spark.range(10**6)
    max_broadcast_keys = DIMENSION_BYTES // 8
    assert (
        count_shuffles(join_dimension(fact_df, spark.range(max_broadcast_keys), "id"))
        == 0
    )
    salted_df = join_dimension(fact_df, spark.range(max_broadcast_keys + 1), "id")
    assert count_shuffles(salted_df) == 2 and "_salt" in get_physical_plan(salted_df)


@pytest.mark.parametrize(("partitions", "is_split"), [(8, False), (20_000, True)])
def test_hot_key_detection_depends_on_partition_count(
    spark, settings, partitions, is_split
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(10**6, numPartitions=1).select((col("id") % 4000).alias("key"))
    assert _find_hot_keys(df, ["key"]).isEmpty() != is_split


@pytest.fixture(scope="module")
def processed_folder(spark, odd_folder, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("processed"))
    exchange.publish_report_model(spark, odd_folder, output_dir)
    return output_dir


def get_operators_before_shuffle(plans: str) -> list[str]:
    """For each scan of the stored fact table, return the operators up to the first exchange."""
    lines, operator_chains = plans.splitlines(), []
    for scan_index in (
        i
        for i, line in enumerate(lines)
        if re.search("FileScan.*/fact_transactions", line)
    ):
        operators, depth = [], len(lines[scan_index])
        for line in reversed(lines[: scan_index + 1]):
            if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
                operators.append(line[indent:])
                depth = indent
        operator_chains.append(
            "\n".join(
                takewhile(
                    lambda operator: not operator.startswith("Exchange"), operators
                )
            )
        )
    return operator_chains


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (report.measures_any_selection, 5),
        (report.star_slice, 1),
        (tiles.average_order_value, 1),
        (tiles.segment_sales_contribution, 1),
        (tiles.promotional_lift, 2),
        (tiles.redeemer_sales_pre, 1),
    ],
)
def test_measures_limit_scans_and_aggregate_before_shuffle(
    spark, processed_folder, as_on_a_cluster, query, scans
):
    operator_chains = get_operators_before_shuffle(
        capture_plans(query, spark, processed_folder)
    )
    assert len(operator_chains) == scans and all(
        "HashAggregate" in chain for chain in operator_chains
    )


def test_date_and_campaign_filters_prune_month_partitions(spark, processed_folder):
    march_plans = capture_plans(
        report.star_slice,
        spark,
        processed_folder,
        ["store_id"],
        {"year_month": "2024-03"},
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*stored_month#\d+ >= 2024-03-01[^]]*<= 2024-03-31",
        march_plans,
    )
    lift_plan = get_physical_plan(
        report.measures_any_selection(
            spark, processed_folder, ["redeemer_lift"], [], {"campaign": 2}
        )
    )
    assert "GreaterThanOrEqual(day_no,370), LessThanOrEqual(day_no,470)" in lift_plan
    assert re.search(
        r"PartitionFilters: \[[^]]*stored_month#\d+ >= 2025-01-01", lift_plan
    )


def test_household_join_does_not_reshuffle_scores(spark, as_on_a_cluster):
    metrics_df = spark.range(50).selectExpr(
        "id AS household_key", "id % 7 AS frequency", "id % 5 AS monetary"
    )
    scores_df = fm_scores_ranked(metrics_df)
    households_df = spark.range(9).selectExpr("2 * id AS household_key")
    assert (
        count_shuffles(scores_df.join(households_df, "household_key", "full"))
        == count_shuffles(scores_df) + 1
    )


def test_deduplicates_within_partitions_without_shuffling(spark):
    key = when(col("id") % 3 > 0, col("id") % 2)
    deduplicated_df = deduplicate_locally(
        spark.range(9000, numPartitions=2).select(key.alias("key"))
    )
    assert count_shuffles(deduplicated_df) == 0
    assert sorted_rows(deduplicated_df) == [(0,), (0,), (1,), (1,), (None,), (None,)]
