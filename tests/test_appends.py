"""Tests for appending till exports to the fact table and handling undeclared input columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_results_equal, run_sql_definition, sorted_rows
from tests.deliveries import write_raw_tables, make_line_item, make_update
from tests.stops import Stop, stopping
from tillwise.plans import corrections, exchange, loads
from tillwise.sources import tables
from tillwise.sources.warehouse import Warehouse

HEADER = "household_key,BASKET_ID,DAY,PRODUCT_ID,STORE_ID,WEEK_NO,QUANTITY,SALES_VALUE,RETAIL_DISC"

# Synthetic exports; the second has one malformed line and one over the quantity cap.
EXTRA_COLUMNS_CSV = f"""{HEADER},Till_Note,Cashier No,till_note
2,20,40,1,1,6,1,2,0," Said ""hi"", É",17,later
2,20,40,1,1,6,1,3,0,,,x"""
DIRTY_CSV = f"{HEADER}\r\n3,30,1,1,1,1,1,4,0\r\n3,30,1,1,1,1,1,4,0\r\n3,30,1\r\n3,31,1,1,1,1,151,99,0\r\n"


def add_columns(folder: str, table: tables.Table, **columns: list) -> None:
    path = f"{folder}/{table.name}.parquet/part-000.parquet"
    arrow_table = pq.read_table(path)
    pq.write_table(
        pa.table(
            {**dict(zip(arrow_table.column_names, arrow_table.columns)), **columns}
        ),
        path,
    )


def test_appends_each_file_exactly_once_despite_crash_and_redelivery(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=[make_line_item(1, 1)],
        transaction_files=[("a.csv", EXTRA_COLUMNS_CSV), ("none", None)],
    )
    output_dir = str(tmp_path / "processed")
    with stopping("merge", output_dir, tables.APPENDED_FILES), pytest.raises(Stop):
        exchange.append_till_exports(spark, raw_dir, output_dir)
    exchange.append_till_exports(spark, raw_dir, output_dir)

    next_batch_dir = write_raw_tables(
        tmp_path / "later",
        transaction_files=[("a.csv", DIRTY_CSV), ("b.csv", DIRTY_CSV)],
    )
    appended_df = exchange.append_till_exports(spark, next_batch_dir, output_dir)
    assert sorted_rows(
        appended_df, "household_key", "sales_value", "file_name", "till_note"
    ) == [
        (1, 1, None, None),
        (2, 2, "a.csv", ' Said "hi", É'),
        (2, 3, "a.csv", None),
        (3, 4, "b.csv", None),
        (3, 4, "b.csv", None),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert sorted_rows(
        warehouse.scan(tables.FACT_TRANSACTIONS).dropna(subset="cashier__no"),
        "cashier__no",
    ) == [("17",)]
    quarantined = sorted_rows(
        warehouse.read(tables.APPEND_QUARANTINE),
        "file_name",
        "line_no",
        "reject_reason",
    )
    assert quarantined == [("b.csv", 4, "field_count"), ("b.csv", 5, "over_cap")]


def test_append_matches_full_load_of_log_and_accepted_rows(
    spark, small_folder, tmp_path
):
    accepted_rows = (
        exchange.ingest_transaction_files(spark, small_folder)
        .filter("accepted")
        .toArrow()
        .to_pylist()
    )
    transactions, products = (
        pq.read_table(f"{small_folder}/{name}.parquet")
        for name in ("transaction_data", "product")
    )
    combined_dir = write_raw_tables(
        tmp_path,
        transaction_data=transactions.to_pylist() + accepted_rows,
        product=products.to_pylist(),
    )
    appended_df = exchange.append_till_exports(spark, small_folder)
    assert_results_equal(
        appended_df.drop("file_name", "till_note"),
        run_sql_definition(combined_dir, "clean_transactions"),
    )


def test_undeclared_raw_columns_are_preserved_after_upsert(spark, tmp_path, caplog):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        transaction_data=[make_line_item(1), make_line_item(2)],
        transaction_updates=[make_update(1, 0, make_line_item(2, sales=5))],
        product=[(1, 1, "", "Private")],
    )
    add_columns(
        raw_dir,
        tables.TRANSACTION_DATA,
        **{"Lane.No": [4, 5], "date": ["taken", "name"]},
    )
    add_columns(raw_dir, tables.PRODUCT, size=["12 OZ"])
    warehouse = Warehouse(spark, str(tmp_path / "processed"))
    loads.build_dimensions(spark, raw_dir, warehouse.folder)
    corrections.upsert_fact_transactions(spark, raw_dir, warehouse.folder)

    assert sorted_rows(
        warehouse.scan(tables.FACT_TRANSACTIONS), "sales_value", "lane__no"
    ) == [(1, 4), (5, None)]
    assert sorted_rows(warehouse.scan(tables.DIM_PRODUCT), "size") == [("12 OZ",)]
    assert "undeclared column date of transaction_data is left out" in caplog.text
    assert_results_equal(
        warehouse.read(tables.DIM_PRODUCT), exchange.dim_product(spark, raw_dir)
    )
