"""Test batch job outputs, logging, failure recovery and reruns."""

import json
import logging
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_results_equal, run_sql_definition, sorted_rows
from tests.deliveries import make_arrow_table, write_raw_tables, make_line_item
from tests.stops import Stop, stopping
from tillwise import cli
from tillwise.config import Rules
from tillwise.plans import campaigns, churn, lifecycle, loads, quality, segments
from tillwise.plans.refresh import refresh_star_schema
from tillwise.sources import tables
from tillwise.sources.raw import IncompleteDelivery
from tillwise.sources.warehouse import UnfinishedTable, Warehouse
from tillwise.star import StarSchema


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the name of each table written through `Warehouse.write`."""
    table_names, original_write = [], Warehouse.write

    def write_and_record(warehouse, table, *args, **kwargs):
        original_write(warehouse, table, *args, **kwargs)
        table_names.append(table.name)

    monkeypatch.setattr(Warehouse, "write", write_and_record)
    return table_names


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "processed")


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "tillwise")
    return caplog


def test_refresh_resumes_after_crash_and_rebuilds_after_success(
    spark, tmp_path, output, written
):
    raw_dir = write_raw_tables(
        tmp_path / "raw", transaction_data=[make_line_item(1, 1), make_line_item(2, 40)]
    )
    with stopping("write", output, tables.DIM_RFM), pytest.raises(Stop):
        refresh_star_schema(spark, raw_dir, output)
    # Remove a completed table's _SUCCESS marker to simulate a partial write.
    (tmp_path / "processed" / "dim_calendar" / "_SUCCESS").unlink()

    written.clear()
    assert_results_equal(
        refresh_star_schema(spark, raw_dir, output),
        run_sql_definition(raw_dir, "refresh_star_schema"),
    )
    assert written == ["dim_calendar", "dim_rfm"]

    written.clear()
    assert_results_equal(
        refresh_star_schema(spark, raw_dir, output),
        run_sql_definition(raw_dir, "refresh_star_schema"),
    )
    assert len(written) == 9


def test_interrupted_refresh_restarts_when_input_changes(spark, tmp_path, output):
    raw_dir = write_raw_tables(
        tmp_path / "raw", transaction_data=[make_line_item(1, 1)]
    )
    with stopping("write", output, tables.DIM_PRODUCT), pytest.raises(Stop):
        refresh_star_schema(spark, raw_dir, output)
    write_raw_tables(tmp_path / "raw", transaction_data=[make_line_item(2, 40)])
    assert_results_equal(
        refresh_star_schema(spark, raw_dir, output),
        run_sql_definition(raw_dir, "refresh_star_schema"),
    )


def test_missing_table_or_column_fails_before_any_write(
    spark, tmp_path, output, written
):
    with pytest.raises(IncompleteDelivery, match="no table transaction_data"):
        refresh_star_schema(spark, str(tmp_path), output)
    raw_dir = write_raw_tables(tmp_path / "raw")
    pq.write_table(
        make_arrow_table(tables.PRODUCT, []).drop_columns("brand"),
        f"{raw_dir}/product.parquet/part-000.parquet",
    )
    with pytest.raises(IncompleteDelivery, match="product .* lacks brand"):
        refresh_star_schema(spark, raw_dir, output)
    assert written == []


def test_reading_partially_written_fact_table_raises(spark, tmp_path, output):
    loads.clean_transactions(
        spark,
        write_raw_tables(tmp_path / "raw", transaction_data=[make_line_item()]),
        output,
    )
    (tmp_path / "processed" / "fact_transactions" / "_SUCCESS").unlink()
    with pytest.raises(UnfinishedTable):
        lifecycle.churn_flag(spark, output)


def test_cleaning_rerun_overwrites_all_months_and_logs_counts(
    spark, tmp_path, output, job_log
):
    loads.clean_transactions(
        spark,
        write_raw_tables(tmp_path / "first", transaction_data=[make_line_item(day=1)]),
        output,
    )
    second_raw_dir = write_raw_tables(
        tmp_path / "second",
        transaction_data=[
            make_line_item(day=40, sales=3),
            make_line_item(day=701, sales=1),
        ],
    )
    assert sorted_rows(
        loads.clean_transactions(spark, second_raw_dir, output), "day_no"
    ) == [(40,)]
    assert (
        "read 2 lines, removed 1 and kept 1, with 75.00% of the revenue" in job_log.text
    )


def test_cleaning_returns_empty_table_and_logs_counts_when_all_rows_are_dropped(
    spark, tmp_path, job_log
):
    assert loads.clean_transactions(
        spark, write_raw_tables(tmp_path, transaction_data=[make_line_item(day=701)])
    ).isEmpty()
    assert (
        "read 1 lines, removed 1 and kept 0, with 0.00% of the revenue" in job_log.text
    )


def test_downstream_steps_and_reports_need_only_processed_dir(
    spark, odd_folder, output, written
):
    for job in (
        loads.clean_transactions,
        loads.build_dimensions,
        loads.fact_campaign_enrollment,
    ):
        job(spark, odd_folder, output)
    written.clear()
    steps = (
        loads.build_dim_rfm,
        loads.build_customer_current,
        loads.build_monthly_snapshots,
    )
    for query in (
        *steps,
        segments.segment_scorecard,
        lifecycle.status_transitions,
        campaigns.campaign_attribution,
    ):
        assert_results_equal(
            query(spark, output), run_sql_definition(odd_folder, query.__name__)
        )
    assert written == [
        "dim_rfm",
        "reports/segment_summary",
        "dim_customer_current",
        "fact_monthly_snapshots",
    ]


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            churn.churn_threshold_study,
            "interval_histogram threshold_sensitivity segment_validation",
        ),
        (
            quality.raw_data_profile,
            "table_census top_quantities describe_metrics discount_anomaly_rows demographic_distribution",
        ),
    ],
)
def test_auxiliary_reports_are_written_in_full(
    spark, odd_folder, output, job_log, job, reports
):
    job(spark, odd_folder, output)
    for name in reports.split():
        assert_results_equal(
            spark.read.parquet(f"{output}/reports/{name}"),
            run_sql_definition(odd_folder, name),
        )
    assert ("have a positive discount" in job_log.text) == (
        job is quality.raw_data_profile
    )


def test_conforming_loads_quarantines_or_deduplicates_every_row(
    spark, tmp_path, output, job_log
):
    line_items = [
        make_line_item(1),
        *[make_line_item(2, trans_time=None)] * 3,
        *[
            make_line_item(3, sales=1),
            make_line_item(3, sales=1),
            make_line_item(3, sales=2),
        ],
        *[
            make_line_item(4),
            make_line_item(4, quantity=None),
            make_line_item(4, quantity=None),
        ],
        *[make_line_item(5, coupon_match_disc=None), make_line_item(5)],
    ]
    loaded = loads.conform_fact_transactions(
        spark, write_raw_tables(tmp_path / "raw", transaction_data=line_items), output
    )
    assert sorted_rows(loaded, "household_key") == [(1,), (2,), (4,)]
    quarantined = sorted_rows(
        Warehouse(spark, output).read(tables.CONFORM_QUARANTINE),
        "household_key",
        "broken_rule",
    )
    assert (
        quarantined
        == [(3, "conflicting_key")] * 3
        + [(4, "null_quantity")] * 2
        + [(5, "conflicting_key")] * 2
    )
    assert "Loaded 3 lines, quarantined 7 and dropped 2 copies" in job_log.text


def test_reconciliation_detects_households_with_stale_data(spark, tmp_path, output):
    def get_failed_checks():
        checks = quality.reconcile_star_schema(spark, output).filter("NOT passed")
        return dict(sorted_rows(checks, "check_name", "failing_households"))

    refresh_star_schema(
        spark,
        write_raw_tables(
            tmp_path / "old",
            transaction_data=[make_line_item(1, 1, 2), make_line_item(2, 1, 3)],
        ),
        output,
    )
    assert get_failed_checks() == {}

    # Swap the spend of two households, and load a third under a quantity cap that is then lowered.
    new_raw_dir = write_raw_tables(
        tmp_path / "new",
        transaction_data=[
            make_line_item(1, 1, 3),
            make_line_item(2, 1, 2),
            make_line_item(3, 1, 0, quantity=200),
        ],
    )
    loads.clean_transactions(spark, new_raw_dir, output, Rules(quantity_cap=500))
    loads.build_customer_current(spark, output)
    (tmp_path / "processed" / "rules.json").write_text('{"quantity_cap": 150}')
    assert get_failed_checks() == {
        "sales_are_clean": 1,
        "household_is_listed": 1,
        "rfm_spend_equals_sales": 3,
        "snapshot_spend_equals_sales": 3,
        "recency_equals_lapse": 1,
    }


def test_raw_dir_rules_apply_to_reports_and_are_persisted_with_output(
    spark, tmp_path, output
):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=[
            make_line_item(1, 2, 99, quantity=200),
            make_line_item(2, 2, 0.09),
            make_line_item(3, 32),
        ],
    )
    rules = {
        "anchor": "2030-01-01",
        "cutoff": "2030-01-31",
        "min_unit_price": 0.1,
        "quantity_cap": 200,
    }
    (tmp_path / "raw" / "rules.json").write_text(json.dumps(rules))
    assert sorted_rows(
        quality.cleaning_report(spark, raw_dir),
        "points_rows",
        "after_cutoff_rows",
        "rows_out",
    ) == [(1, 1, 1)]
    assert sorted_rows(loads.clean_transactions(spark, raw_dir, output), "date") == [
        (date(2030, 1, 2),)
    ]
    assert StarSchema(spark, output).rules == StarSchema(spark, raw_dir).rules


def test_unknown_rule_key_is_rejected():
    with pytest.raises(ValueError, match="cut_off"):
        Rules.from_json('{"cut_off": "2030-01-31"}')


def test_star_schema_views_can_be_queried_with_sql(spark, tmp_path):
    session = spark.newSession()
    StarSchema(
        session,
        write_raw_tables(
            tmp_path,
            transaction_data=[make_line_item(1, 1, 2), make_line_item(2, 40, 3)],
        ),
    ).create_views()
    sales = session.sql(
        "SELECT rfm_segment, sales_value FROM fact_transactions JOIN dim_rfm USING (household_key)"
    )
    assert sorted_rows(sales) == [("Champions", 3), ("Hibernating", 2)]


def test_cli_runs_loads_and_reports(spark, tmp_path, output, capsys):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=[
            make_line_item(1, 1, 2),
            make_line_item(2, 2, 3, store_id=5),
            make_line_item(3, 40, 4),
        ],
    )
    cli.main(
        ["clean_transactions", raw_dir, "--output", output, "--cutoff", "2024-01-31"]
    )
    assert "2024-01-02" in capsys.readouterr().out

    csv_path = str(tmp_path / "sales.csv")
    selection_args = [
        "--by",
        "store_id",
        "--where",
        "household_key=2",
        "household_key=3",
    ]
    cli.main(
        [
            "measures_any_selection",
            output,
            "--measures",
            "total_gross_sales",
            *selection_args,
            "--save",
            csv_path,
        ]
    )
    assert sorted_rows(spark.read.csv(csv_path, header=True)) == [("5", "3.00")]

    with pytest.raises(SystemExit, match=re.escape(f"{tmp_path} has no table")):
        cli.main(["dim_calendar", str(tmp_path)])
