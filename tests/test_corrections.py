"""Tests that merging corrections matches a full rebuild from the corrected transaction log."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from tests.comparing import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    run_sql,
)
from tests.deliveries import day_to_date, write_raw_tables, make_line_item, make_update
from tests.side_by_side import run_cases_concurrently
from tests.stops import Stop, stopping
from tillwise.config import Rules
from tillwise.plans import corrections, loads
from tillwise.plans.quality import reconcile_star_schema
from tillwise.plans.refresh import refresh_star_schema
from tillwise.sources.rule_files import ConflictingRulesError
from tillwise.sources.tables import (
    DIM_CALENDAR,
    DIM_CUSTOMER_CURRENT,
    DIM_HOUSEHOLD,
    DIM_RFM,
    FACT_MONTHLY_SNAPSHOTS,
    FACT_TRANSACTIONS,
)
from tillwise.sources.warehouse import UnfinishedTable, Warehouse

SQL_DEFINITIONS = {
    DIM_RFM: "dim_rfm",
    DIM_CUSTOMER_CURRENT: "customer_current",
    FACT_MONTHLY_SNAPSHOTS: "monthly_snapshots",
}

# Jobs that return a change set, mapped to their target table and the column whose previous value they report.
RESTATEMENT_JOBS = {
    corrections.incremental_rfm_refresh: (DIM_RFM, "rfm_segment"),
    corrections.restate_monthly_snapshots: (FACT_MONTHLY_SNAPSHOTS, "status"),
}


@pytest.fixture(scope="module")
def shifting_folder(tmp_path_factory) -> str:
    """Write a dataset whose corrections empty January, add May, fix an invalid row and reassign one to another household."""
    return write_raw_tables(
        tmp_path_factory.mktemp("raw"),
        transaction_data=[
            make_line_item(1, 5),
            make_line_item(2, 40),
            make_line_item(3, 45),
            make_line_item(4, 70),
            make_line_item(4, 100, retail_disc=1),
        ],
        transaction_updates=[
            make_update(1, 1, make_line_item(1, 5, quantity=999)),
            make_update(2, 0, make_line_item(1, 5, 50)),
            make_update(3, 0, make_line_item(2, 45, 6, basket_id=30_045)),
            make_update(4, 0, make_line_item(4, 100, 7)),
            make_update(5, 0, make_line_item(5, 130, 8)),
        ],
    )


def write_corrected_dataset(folder: str, tmp_path: Path) -> str:
    """Write a raw dataset with the corrections already applied to its transaction log."""
    transactions = run_sql_definition(folder, "corrected_log")
    products = run_sql(folder, "SELECT * FROM product")
    return write_raw_tables(
        tmp_path / "corrected",
        transaction_data=transactions.to_pylist(),
        product=products.to_pylist(),
    )


def compute_expected_changes(old, new, key_columns, tracked_column):
    """Yield each key with its change type, new values and the previous value of `tracked_column`."""
    key_length = len(key_columns)
    tracked_index = old.column_names.index(tracked_column)
    old_by_key, new_by_key = (
        {row[:key_length]: row for row in sorted_rows(version)}
        for version in (old, new)
    )
    null_row = (None,) * old.num_columns
    for key in sorted(old_by_key.keys() | new_by_key.keys()):
        old_row = old_by_key.get(key, null_row)
        new_row = new_by_key.get(key, null_row)
        change_type = (
            "insert"
            if old_row is null_row
            else (
                "delete"
                if new_row is null_row
                else "same" if old_row == new_row else "update"
            )
        )
        yield (*key, change_type, *new_row[key_length:], old_row[tracked_index])


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory, odd_folder, shifting_folder):
    """Run each job twice per dataset, capturing the returned changes and the stored table after each run."""
    output_dirs = {
        case: tmp_path_factory.mktemp("processed")
        for case in product(RESTATEMENT_JOBS, (odd_folder, shifting_folder))
    }

    def run_twice(job, folder):
        output_dir, (table, _) = str(output_dirs[job, folder]), RESTATEMENT_JOBS[job]
        return [
            (
                sorted_rows(job(spark, folder, output_dir)),
                Warehouse(spark, output_dir).read(table).toArrow(),
            )
            for _ in range(2)
        ]

    return run_cases_concurrently(run_twice, output_dirs)


@pytest.mark.parametrize("delivery", ["odd_folder", "shifting_folder"])
@pytest.mark.parametrize("job", RESTATEMENT_JOBS)
def test_restatement_matches_full_rebuild_and_is_idempotent(
    request, tmp_path, two_runs, delivery, job
):
    folder, (table, tracked_column) = (
        request.getfixturevalue(delivery),
        RESTATEMENT_JOBS[job],
    )
    old = run_sql_definition(folder, SQL_DEFINITIONS[table])
    new = run_sql_definition(
        write_corrected_dataset(folder, tmp_path), SQL_DEFINITIONS[table]
    )
    expected = [
        row
        for row in compute_expected_changes(old, new, table.key, tracked_column)
        if table is DIM_RFM or "same" not in row
    ]
    assert {"insert", "update", "delete"} <= {row[len(table.key)] for row in expected}

    (changes, stored), (rerun_changes, rerun_stored) = two_runs[job, folder].result()
    assert changes == expected
    assert_results_equal(stored, new)
    assert all(row[len(table.key)] == "same" for row in rerun_changes)
    assert_results_equal(rerun_stored, new)


def test_upsert_keeps_customer_tables_in_sync(spark, shifting_folder, tmp_path):
    output_dir = str(tmp_path / "processed")
    corrected_dir = write_corrected_dataset(shifting_folder, tmp_path)
    refresh_star_schema(spark, shifting_folder, output_dir)
    with stopping("merge", output_dir, DIM_CUSTOMER_CURRENT), pytest.raises(Stop):
        corrections.upsert_fact_transactions(spark, shifting_folder, output_dir)
    corrections.upsert_fact_transactions(spark, shifting_folder, output_dir)
    for table, name in {
        **SQL_DEFINITIONS,
        DIM_CALENDAR: "dim_calendar",
        DIM_HOUSEHOLD: "dim_household",
    }.items():
        assert_results_equal(
            Warehouse(spark, output_dir).read(table),
            run_sql_definition(corrected_dir, name),
        )
    assert sorted_rows(
        Warehouse(spark, output_dir).read(DIM_HOUSEHOLD), "household_key"
    ) == [(1,), (2,), (4,), (5,)]
    assert reconcile_star_schema(spark, output_dir).filter("NOT passed").isEmpty()


def test_merge_recovers_from_partial_partition_overwrite(
    spark, shifting_folder, tmp_path
):
    output_dir = str(tmp_path / "processed")
    with stopping("_publish", output_dir, FACT_TRANSACTIONS), pytest.raises(Stop):
        corrections.upsert_fact_transactions(spark, shifting_folder, output_dir)
    table_dir = Path(output_dir, "fact_transactions")
    for february_file in table_dir.glob("*=2024-02-01/*.parquet"):
        february_file.unlink()
    march_files = list(table_dir.glob("*=2024-03-01/*.parquet"))
    with pytest.raises(UnfinishedTable):
        Warehouse(spark, output_dir).read(FACT_TRANSACTIONS)

    expected_sales = [(40, 2, 1), (45, 2, 6), (70, 4, 1), (100, 4, 7), (130, 5, 8)]
    for _ in range(2):
        merged_df = corrections.upsert_fact_transactions(
            spark, shifting_folder, output_dir
        )
        assert sorted_rows(merged_df, "date", "household_key", "sales_value") == [
            (day_to_date(day), *rest) for day, *rest in expected_sales
        ]
    assert march_files and march_files == list(table_dir.glob("*=2024-03-01/*.parquet"))


# A line item worth 100 that one update batch reassigns from household 1 to 2, and another batch to household 3.
SHARED_BASKET_LINES = [
    make_line_item(household_key, 40, 100, basket_id=7) for household_key in (1, 2, 3)
]
BASELINE_LINES = [
    make_line_item(1, 1, 5),
    make_line_item(2, 1, 7),
    make_line_item(3, 1, 9),
]
RFM, SNAPSHOTS = RESTATEMENT_JOBS
UPSERT = corrections.upsert_fact_transactions
JOB_ORDERS = [
    (RFM, RFM),
    (SNAPSHOTS, SNAPSHOTS),
    (RFM, SNAPSHOTS, UPSERT),
    (UPSERT, RFM, SNAPSHOTS, UPSERT),
]


@pytest.fixture(scope="module")
def after_two_moves(spark, tmp_path_factory):
    """Build a warehouse for each job order. The third and later jobs replay the stale first update batch."""
    root_dirs = {jobs: tmp_path_factory.mktemp("moves") for jobs in JOB_ORDERS}

    def run_jobs(*jobs):
        root_dir = root_dirs[jobs]
        raw_dir = write_raw_tables(
            root_dir / "raw", transaction_data=[*BASELINE_LINES, SHARED_BASKET_LINES[0]]
        )
        output_dir = str(root_dir / "processed")
        first_batch, second_batch = (
            write_raw_tables(
                root_dir / f"{n}",
                transaction_updates=[make_update(n, n, SHARED_BASKET_LINES[n])],
            )
            for n in (1, 2)
        )
        for job, batch in zip(
            jobs, (first_batch, second_batch, first_batch, first_batch)
        ):
            job(spark, raw_dir, output_dir, updates=batch)
        return Warehouse(spark, output_dir)

    return run_cases_concurrently(run_jobs, JOB_ORDERS)


@pytest.mark.parametrize("jobs", JOB_ORDERS)
def test_line_item_reassigned_twice_is_counted_once(after_two_moves, tmp_path, jobs):
    warehouse = after_two_moves[jobs].result()
    corrected_dir = write_raw_tables(
        tmp_path, transaction_data=[*BASELINE_LINES, SHARED_BASKET_LINES[2]]
    )
    definitions = SQL_DEFINITIONS | (
        {FACT_TRANSACTIONS: "clean_transactions"} if jobs[-1] is UPSERT else {}
    )
    stored_tables = list(filter(warehouse.has, definitions))
    assert stored_tables
    for table in stored_tables:
        assert_results_equal(
            warehouse.read(table), run_sql_definition(corrected_dir, definitions[table])
        )


def test_all_tables_match_full_load_after_each_batch(spark, tmp_path):
    def make_reassigned_line(household_key: int) -> dict:
        return make_line_item(household_key, 40, 100, basket_id=7)

    # Households 4, 5 and 8 each lose their only line item; household 8's is one that cleaning rejects.
    log_versions = [
        [*BASELINE_LINES, make_reassigned_line(4), make_line_item(8, 3, quantity=999)],
        [
            *BASELINE_LINES,
            make_reassigned_line(5),
            make_line_item(8, 3, quantity=999),
            make_line_item(1, 60),
        ],
        [
            *BASELINE_LINES,
            make_reassigned_line(3),
            make_line_item(2, 3, basket_id=80_003),
            make_line_item(1, 60),
        ],
    ]
    first_batch = [make_reassigned_line(5), make_line_item(1, 60)]
    second_batch = [make_reassigned_line(3), make_line_item(2, 3, basket_id=80_003)]
    updates = [
        make_update(index, 119 + (row in second_batch), row)
        for index, row in enumerate(second_batch + first_batch)
    ]
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=log_versions[0],
        transaction_updates=updates * 2,
    )
    result_df = corrections.correct_star_schema(spark, raw_dir)
    for run_no, transactions in enumerate(log_versions):
        full_load = run_sql_definition(
            write_raw_tables(tmp_path / f"{run_no}", transaction_data=transactions),
            "refresh_star_schema",
        )
        assert_results_equal(
            result_df.filter(result_df.run_no == run_no).drop("run_no", "at_risk_rows"),
            full_load,
        )
    assert [
        row[-1] for row in sorted_rows(result_df.dropna(subset="at_risk_rows"))
    ] == [0, 0, 4, 1, 1, 4, 1, 1, 4]


def test_jobs_reuse_stored_rules_and_reject_conflicting_rules(spark, tmp_path):
    updates = [
        make_update(1, 0, make_line_item(1, 10, 6)),
        make_update(2, 0, make_line_item(2, 10, 70, quantity=400)),
    ]
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=[make_line_item(1, 10), make_line_item(2, 10)],
        transaction_updates=updates,
    )
    output_dir = str(tmp_path / "processed")
    rules = Rules(anchor=date(2023, 1, 1), quantity_cap=500)
    loads.clean_transactions(spark, raw_dir, output_dir, rules)
    for requested_rules in (None, rules):
        merged_df = corrections.upsert_fact_transactions(
            spark, raw_dir, output_dir, requested_rules
        )
        assert sorted_rows(merged_df, "date", "sales_value") == [
            (date(2023, 1, 10), 6),
            (date(2023, 1, 10), 70),
        ]
    for job in (corrections.upsert_fact_transactions, loads.build_dim_rfm):
        with pytest.raises(ConflictingRulesError, match="was made with .*2023-01-01"):
            job(spark, raw_dir, output_dir, Rules(cutoff=date(2024, 1, 5)))
