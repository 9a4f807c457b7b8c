"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_results_equal, run_sql_definition, sorted_rows
from tests.deliveries import (
    day_to_date,
    write_raw_tables,
    make_line_item,
    make_edge_case_rows,
)
from tests.side_by_side import run_cases_concurrently
from tests.stops import stopping
from tillwise.plans.loads import clean_transactions
from tillwise.streaming import jobs, tables
from tillwise.streaming.runner import Pace

STREAMED_TABLES = ("transaction_data", "coupon_redempt", "transaction_updates")

# Failure injection points: (streaming job, warehouse method, table, whether to fail after the method completes).
CRASH_POINTS = [
    (jobs.stream_daily_store_sales, "_publish", tables.DAILY_STORE_SALES, False),
    (jobs.stream_customer_state, "merge", tables.CUSTOMER_STATE, True),
    (jobs.stream_lapse_alerts, "merge", tables.LAPSE_ALERTS, True),
    (jobs.stream_lapse_alerts, "merge", tables.LAST_VISITS, True),
    (jobs.stream_redemption_sales, "merge", tables.HOUSEHOLD_DAY_SALES, False),
    (jobs.stream_latest_updates, "_publish", tables.LATEST_UPDATES, True),
]


def write_incremental_batches(raw_dir):
    """Return an iterator that writes the shuffled edge-case dataset in three batches, one per iteration."""
    raw_tables = make_edge_case_rows(seed=1, size=300)
    for name in STREAMED_TABLES:
        random.Random(1).shuffle(raw_tables[name])
    write_raw_tables(raw_dir, product=raw_tables["product"])
    return (
        write_raw_tables(
            raw_dir,
            **{name: raw_tables[name][batch_index::3] for name in STREAMED_TABLES}
        )
        for batch_index in range(3)
    )


def crash_and_resume(spark, base_dir, job, method_name, table, fail_after):
    batches = write_incremental_batches(base_dir / "raw")
    output_dir = str(base_dir / "processed")
    raw_dir = next(batches)
    assert_results_equal(
        job(spark, raw_dir, output_dir), run_sql_definition(raw_dir, job.__name__)
    )

    next(batches)
    with stopping(method_name, output_dir, table, afterwards=fail_after), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        job(spark, raw_dir, output_dir)

    next(batches)
    return job(spark, raw_dir, output_dir), run_sql_definition(raw_dir, job.__name__)


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    base_dirs = {
        crash_point: tmp_path_factory.mktemp("stream") for crash_point in CRASH_POINTS
    }
    return run_cases_concurrently(
        lambda *crash_point: crash_and_resume(
            spark, base_dirs[crash_point], *crash_point
        ),
        CRASH_POINTS,
    )


def test_cleaning_replays_uncommitted_batch_without_duplicates(spark, tmp_path):
    batches = write_incremental_batches(tmp_path / "raw")
    output_dir = tmp_path / "processed"
    jobs.stream_clean_transactions(spark, next(batches), str(output_dir))
    # Simulate a crash after the output files are written but before the batch is committed to the checkpoint.
    for commit_file in output_dir.glob("_checkpoints/*/commits/*0*"):
        commit_file.unlink()
    *_, raw_dir = batches
    result = jobs.stream_clean_transactions(
        spark, raw_dir, str(output_dir), pace=Pace(files_per_batch=1)
    )
    assert_results_equal(
        result, run_sql_definition(raw_dir, "stream_clean_transactions")
    )


def test_inactivity_triggers_alerts_and_late_data_retracts_them(spark, tmp_path):
    def ingest_and_get_alerts(*line_items):
        raw_dir = write_raw_tables(tmp_path / "raw", transaction_data=line_items)
        alerts_df = jobs.stream_lapse_alerts(
            spark, raw_dir, str(tmp_path / "processed")
        )
        return sorted_rows(alerts_df.filter("household_key = 1"), "alert_date", "alert")

    assert ingest_and_get_alerts(make_line_item(1, 10), make_line_item(2, 24)) == []
    assert ingest_and_get_alerts(make_line_item(2, 41)) == [
        (day_to_date(25), "at_risk"),
        (day_to_date(41), "churned"),
    ]
    assert ingest_and_get_alerts(make_line_item(1, 30)) == [
        (day_to_date(25), "at_risk")
    ]


def test_stream_rejects_append_to_batch_loaded_table(spark, tmp_path):
    raw_dir = write_raw_tables(tmp_path / "raw", transaction_data=[make_line_item()])
    output_dir = str(tmp_path / "processed")
    clean_transactions(spark, raw_dir, output_dir)
    with pytest.raises(ValueError, match="not written by this stream"):
        jobs.stream_clean_transactions(spark, raw_dir, output_dir)


def test_stream_leaves_session_state_unchanged(spark, empty_folder):
    original_conf = spark.conf.getAll
    assert jobs.stream_latest_updates(spark, empty_folder).isEmpty()
    assert spark.conf.getAll == original_conf and not spark.streams.active
