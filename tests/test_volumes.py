"""Test job shuffle volume and memory usage when lookups are too large to broadcast. All data is synthetic."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from tests.comparing import assert_results_equal, run_sql_definition, sorted_rows
from tests.deliveries import write_raw_tables, make_line_item, make_update
from tillwise.frames import joins, sizing
from tillwise.frames.labelling import build_map_side_join
from tillwise.models.recommendations import recommend_products
from tillwise.operators.corrections import corrected_log
from tillwise.plans import churn, corrections, exchange, loads, refresh, report
from tillwise.sources import tables
from tillwise.star import StarSchema
from tillwise.streaming.jobs import stream_clean_transactions

HOUSEHOLDS = range(1, 21)
DAYS = (5, 40)
PRODUCTS = range(1, 501)
LINE_COUNT = len(HOUSEHOLDS) * len(DAYS) * len(PRODUCTS)


class ActionProfile(NamedTuple):
    """The result of an action and the Spark metrics for each stage it ran."""

    result: Any
    stages: list

    @property
    def shuffled_rows(self) -> int:
        return sum(stage.shuffleWriteRecords() for stage in self.stages)


def profile_action(spark: SparkSession, action: Callable[[], Any]) -> ActionProfile:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = jvm_sc.statusStore()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages first. Every completed task must still be accounted for.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_tasks = sum(store.job(job_id).numCompletedTasks() for job_id in job_ids)
    assert sum(stage.numCompleteTasks() for stage in stages) == completed_tasks > 0
    return ActionProfile(result, stages)


@pytest.fixture
def without_broadcasts(settings) -> None:
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory) -> str:
    """Write raw tables with a few large baskets, one duplicate line, and a correction per household except the first."""
    line_items = [
        make_line_item(household, day, product_id=product, store_id=household)
        for household in HOUSEHOLDS
        for day in DAYS
        for product in PRODUCTS
    ]
    header = "household_key,BASKET_ID,DAY,PRODUCT_ID,STORE_ID,WEEK_NO,QUANTITY,SALES_VALUE,RETAIL_DISC"
    return write_raw_tables(
        tmp_path_factory.mktemp("busy"),
        transaction_data=[*line_items, line_items[0]],
        transaction_updates=[
            make_update(household, 0, make_line_item(household, DAYS[household % 2], 7))
            for household in HOUSEHOLDS[1:]
        ],
        transaction_files=[
            ("a.csv", "\n".join([header, *(f"1,9,{day},1,1,1,1,2,0" for day in DAYS)]))
        ],
        causal_data=[(1, 2, 1, "0", "0"), (2, 2, 1, "1", "0")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_with_saturated_bloom_filter(
    spark, without_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    df = spark.range(900).select(
        "id", when(col("id") % 7 > 0, col("id") % 300).cast("int").alias("key")
    )
    lookup_df = spark.range(80).select(
        when(col("id") > 0, col("id") % 60).alias("key"), col("id").alias("value")
    )
    assert_results_equal(
        joins.join_sparse(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_log_corrections_do_not_shuffle_unaffected_rows(
    spark, busy_folder, without_broadcasts
):
    star = StarSchema(spark, busy_folder)
    profile = profile_action(
        spark,
        lambda: corrected_log(
            star.lines, star.raw.read(tables.TRANSACTION_UPDATES)
        ).toArrow(),
    )
    assert sorted_rows(profile.result) == sorted_rows(
        run_sql_definition(busy_folder, "corrected_log"), *tables.LINE_COLUMNS
    )
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_map_side_join_matches_left_join_without_shuffling_input(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = spark.range(LINE_COUNT).selectExpr("nullif(id % 400 - 50, 9) AS key", "id")
    lookup_df = spark.range(300).selectExpr(
        "nullif(id - 20, 7) AS key", "string(nullif(id % 3, 0)) AS a", "id % 2 AS b"
    )
    profile = profile_action(
        spark,
        lambda: build_map_side_join(joins.Lookup.of(lookup_df), "key")(df).toArrow(),
    )
    assert_results_equal(profile.result, df.join(lookup_df, "key", "left"))
    assert profile.shuffled_rows < LINE_COUNT / 10
    assert (
        build_map_side_join(joins.Lookup.of(lookup_df.union(lookup_df)), "key") is None
    )
    assert (
        build_map_side_join(
            joins.Lookup.of(lookup_df.withColumn("b", col("key"))), "key"
        )
        is None
    )


def test_measures_by_segment_shuffle_few_rows_when_households_exceed_broadcast_threshold(
    spark, busy_folder, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "500b"})
    measures = ["total_transactions", "baseline_units"]
    group_cols = ["rfm_segment"]
    profile = profile_action(
        spark,
        lambda: report.measures_any_selection(
            spark, busy_folder, measures, group_cols
        ).toArrow(),
    )
    assert [sum(profile.result[name].to_pylist()) for name in measures] == [
        LINE_COUNT + 1,
        1,
    ]
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_upsert_does_not_shuffle_unaffected_rows(
    spark, busy_folder, without_broadcasts
):
    profile = profile_action(
        spark, lambda: corrections.upsert_fact_transactions(spark, busy_folder)
    )
    assert_results_equal(
        profile.result, run_sql_definition(busy_folder, "upsert_fact_transactions")
    )
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_validated_load_shuffles_keys_once_without_shuffling_valid_rows(
    spark, busy_folder, without_broadcasts
):
    profile = profile_action(
        spark, lambda: loads.conform_fact_transactions(spark, busy_folder)
    )
    assert_results_equal(
        profile.result, run_sql_definition(busy_folder, "conform_fact_transactions")
    )
    assert profile.shuffled_rows < LINE_COUNT * 1.1


def test_validated_load_does_not_shuffle_hot_key_duplicates(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path,
        transaction_data=[
            *[make_line_item(1)] * LINE_COUNT,
            make_line_item(2),
            make_line_item(3),
            make_line_item(3, sales=2),
        ],
    )
    profile = profile_action(
        spark, lambda: loads.conform_fact_transactions(spark, folder)
    )
    assert sorted_rows(profile.result, "household_key") == [(1,), (2,)]
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_append_does_not_shuffle_existing_rows(spark, busy_folder, without_broadcasts):
    profile = profile_action(
        spark, lambda: exchange.append_till_exports(spark, busy_folder)
    )
    assert dict(profile.result.groupBy("file_name").count().collect()) == {
        None: LINE_COUNT + 1,
        "a.csv": 2,
    }
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_snapshot_restatement_aggregates_to_trips_before_shuffle(
    spark, busy_folder, without_broadcasts
):
    profile = profile_action(
        spark, lambda: corrections.restate_monthly_snapshots(spark, busy_folder)
    )
    restated_df = profile.result.filter(col("monthly_spend") == len(PRODUCTS) + 6)
    assert sorted_rows(restated_df, "household_key") == [
        (household,) for household in HOUSEHOLDS[1:]
    ]
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_rfm_refresh_aggregates_to_trips_before_shuffle(
    spark, busy_folder, without_broadcasts
):
    profile = profile_action(
        spark, lambda: corrections.incremental_rfm_refresh(spark, busy_folder)
    )
    expected = [
        (household, len(DAYS), len(DAYS) * len(PRODUCTS) + (1 if household == 1 else 6))
        for household in HOUSEHOLDS
    ]
    assert (
        sorted_rows(profile.result, "household_key", "frequency", "monetary")
        == expected
    )
    assert profile.shuffled_rows < LINE_COUNT / 10


def test_control_totals_shuffle_only_potentially_unpromoted_rows(
    spark, busy_folder, without_broadcasts
):
    profile = profile_action(
        spark, lambda: exchange.publish_report_model(spark, busy_folder).collect()
    )
    totals = {row.table_name: row.control_total for row in profile.result}
    assert (totals["fact_transactions"], totals["dim_promotion"]) == (LINE_COUNT + 1, 1)
    assert profile.shuffled_rows < LINE_COUNT / 10


def measure_sales_write_memory(spark: SparkSession, job: Callable, folder: str) -> int:
    """Run `job` in a new session and return the peak execution memory, in bytes, of the sales fact write stage."""
    profile = profile_action(spark, lambda: job(spark.newSession(), folder))
    (write_stage,) = (
        stage for stage in profile.stages if stage.outputRecords() == LINE_COUNT + 1
    )
    return write_stage.peakExecutionMemory()


@pytest.mark.parametrize(
    "job",
    [
        loads.build_customer_current,
        loads.build_dim_rfm,
        loads.build_monthly_snapshots,
        churn.churn_threshold_study,
        loads.clean_transactions,
        refresh.refresh_star_schema,
    ],
)
def test_batch_sales_write_does_not_buffer_rows(spark, busy_folder, job):
    assert measure_sales_write_memory(spark, job, busy_folder) < LINE_COUNT * 8 * len(
        tables.FACT_TRANSACTIONS.columns
    )


def test_streaming_sales_write_does_not_buffer_rows(spark, busy_folder):
    peak_memory = measure_sales_write_memory(
        spark, stream_clean_transactions, busy_folder
    )
    assert peak_memory < LINE_COUNT * 8 * len(tables.FACT_TRANSACTIONS.columns)


def test_recommendation_partition_count_scales_with_purchase_count(spark, monkeypatch):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 9
    history_df = spark.range(10 * num_partitions).selectExpr(
        "id div 5 AS household_key", "id % 23 AS product_id"
    )
    product_df = spark.range(23).selectExpr(
        "id AS product_id", "string(id % 3) AS department"
    )
    expected = recommend_products(history_df, product_df).toArrow()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    recommendations_df = recommend_products(history_df, product_df)
    assert recommendations_df.rdd.getNumPartitions() == num_partitions
    assert_results_equal(recommendations_df, expected)
