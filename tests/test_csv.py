"""Tests for CSV round trips, raw CSV input and strict parsing of till exports."""

import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.comparing import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    run_sql,
)
from tests.deliveries import write_raw_tables
from tillwise.plans import exchange, loads
from tillwise.sources import csv_files, tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.jobs import stream_daily_store_sales

KEYS = "household_key,BASKET_ID,DAY,PRODUCT_ID,STORE_ID,WEEK_NO"

# Synthetic lines for the header KEYS + SALES_VALUE + NOTE, mapped to their reject reason (None if valid).
LINES = {
    "1,2,3,4,5,6,7.25,plain": None,
    '1,2,3,4,5,6,"-0.5","said ""no, thanks"""': None,
    '-1,9223372036854775807,0003,4,5,6,"",': None,
    "1,2,3,4,5,6,99999999.99,a\rb": None,
    '1,2,3,4,5,6,1,"' + 'long "" note, ' * 20_000 + '"': None,
    '1,2,3,4,5,6,1,"open': "broken_quoting",
    '1,2,3,4,5,6,1,"closed"early': "broken_quoting",
    '1,2,3,4,5,6,1,5" nail': "broken_quoting",
    "1,2,3,4,5,6,1": "field_count",
    "1,2,3,4,5,6,1,,": "field_count",
    " ": "field_count",
    "1,,3,4,5,6,1,": "missing_basket_id",
    '1,2,3,4,5,"",1,': "missing_week_no",
    "1,9223372036854775808,3,4,5,6,1,": "bad_basket_id",
    "1,2,2147483648,4,5,6,1,": "bad_day_no",
    "1,2,3.0,4,5,6,1,": "bad_day_no",
    "1,2,3, 4,5,6,1,": "bad_product_id",
    "1,2,3,4,+5,6,1,": "bad_store_id",
    "1,2,3,4,5,٦,1,": "bad_week_no",
    **{
        f"1,2,3,4,5,6,{amount},": "bad_sales_value"
        for amount in ("1.005", "1.", ".5", "1e2", "100000000", '"4,20"', "-")
    },
    f"{KEYS},SALES_VALUE,NOTE": "bad_household_key",
}


def ingest(spark, tmp_path, *texts):
    folder = write_raw_tables(
        tmp_path / "raw",
        transaction_files=[(f"{index}.csv", text) for index, text in enumerate(texts)],
    )
    return exchange.ingest_transaction_files(spark, folder, str(tmp_path / "processed"))


def parse_reference_csv(file_name, text):
    """Yield the expected rows of a correctly quoted export, parsed with Python's `csv` module."""
    header, *records = [
        fields for fields in csv.reader(re.split(r"\r?\n", text or "")) if fields
    ] or [[]]
    column_names = [csv_files.column_name(name) for name in header]

    def parse_value(value, sql_type):
        pattern = r"-?\d+(\.\d\d?)?" if sql_type == tables.AMOUNT_TYPE else r"-?\d+"
        limit = {"bigint": 2**63, "int": 2**31, tables.AMOUNT_TYPE: 10**8}[sql_type]
        if value and not (
            re.fullmatch(pattern, value, re.ASCII) and abs(Decimal(value)) < limit
        ):
            raise ValueError(value)
        return Decimal(value) if value else None

    for fields in records:
        try:
            raw_values = dict(reversed(list(zip(column_names, fields, strict=True))))
            values = {
                name: parse_value(raw_values.get(name), sql_type)
                for name, sql_type in tables.LINE_COLUMNS.items()
            }
        except ValueError:
            values = {}
        accepted = all(
            values.get(csv_files.column_name(name)) is not None
            for name in KEYS.split(",")
        )
        yield (
            file_name,
            accepted,
            *(values[name] if accepted else None for name in tables.LINE_COLUMNS),
        )


def test_ingestion_matches_reference_csv_parser(spark, medium_folder):
    exports = sorted_rows(run_sql(medium_folder, "SELECT * FROM transaction_files"))
    expected = [row for export in exports for row in parse_reference_csv(*export)]
    assert Counter(
        sorted_rows(exchange.ingest_transaction_files(spark, medium_folder))
    ) == Counter(expected)


def test_quarantines_rejected_lines_with_line_number_text_and_reason(spark, tmp_path):
    result_df = ingest(
        spark, tmp_path, "\r\n".join([f"{KEYS},SALES_VALUE,NOTE", *LINES])
    )
    quarantine_df = Warehouse(spark, str(tmp_path / "processed")).read(
        tables.INGEST_QUARANTINE
    )
    assert sorted_rows(quarantine_df) == [
        ("0.csv", line_no, *case)
        for line_no, case in enumerate(LINES.items(), 2)
        if case[1]
    ]
    accepted_rows = sorted_rows(
        result_df.filter("accepted"), "sales_value", "day_no", "quantity"
    )
    assert accepted_rows == [
        (sales and Decimal(sales), 3, None)
        for sales in ("-0.5", "1", "7.25", "99999999.99", None)
    ]
    assert set(sorted_rows(result_df.filter("NOT accepted"), *tables.LINE_COLUMNS)) == {
        (None,) * 12
    }


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    result_df = ingest(
        spark,
        tmp_path,
        f"\n\r\n{KEYS}\n\n1,2,3,4,5,6\n1,2,3,4,5,6\n",
        'week_no,"Store_Id",product_id,day_no,DAY,basket_id,household_key,WEEK_NO\n6,5,4,3,x,2,1,x',
        "household_key\n1",
        '"broken\n1',
        KEYS,
        "",
        None,
    )
    assert sorted_rows(
        result_df, "file_name", "accepted", *map(csv_files.column_name, KEYS.split(","))
    ) == [
        *((name, True, 1, 2, 3, 4, 5, 6) for name in ("0.csv", "0.csv", "1.csv")),
        *((name, False, *[None] * 6) for name in ("2.csv", "3.csv")),
    ]


def test_ingests_directory_of_csv_files(spark, tmp_path):
    (tmp_path / "transaction_files").mkdir()
    (tmp_path / "transaction_files" / "till 1+2 100%.csv").write_text(
        f"{KEYS}\n1,2,3,4,5,6\n"
    )
    result_df = exchange.ingest_transaction_files(spark, str(tmp_path))
    assert sorted_rows(result_df, "file_name", "accepted", "week_no") == [
        ("till 1+2 100%.csv", True, 6)
    ]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.text(' \t\r\n,"\\#a\x00\x85\u2028\ufeffé😀', max_size=6),
        min_size=40,
        max_size=120,
    )
)
@example(
    [
        "x" * 50_000,
        '""',
        '"',
        "\\N",
        "null",
        "\r",
        "\r\n",
        "\n",
        " ",
        "",
        "\\",
        '\\"',
        "\x00",
    ]
)
def test_product_export_round_trip_preserves_text(spark, tmp_path_factory, texts):
    products = [
        (product_id, None, text, None, text, text)
        for product_id, text in enumerate(texts)
    ]
    folder = write_raw_tables(tmp_path_factory.mktemp("raw"), product=products)
    assert_results_equal(
        exchange.dim_product(spark, folder), run_sql_definition(folder, "dim_product")
    )


def test_export_overwrites_existing_files(spark, odd_folder, tmp_path):
    exchange.dim_product(spark, odd_folder, str(tmp_path))
    assert_results_equal(
        exchange.dim_product(spark, odd_folder, str(tmp_path)),
        run_sql_definition(odd_folder, "dim_product"),
    )


def test_casts_ids_and_dates_losslessly(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("BASKET_ID,DATE,note\n9007199254740993,2024-02-29,007\n")
    df = csv_files.cast_ids(csv_files.read_csv_with_dates(spark, str(path)))
    assert sorted_rows(df) == [(2**53 + 1, date(2024, 2, 29), "007")]


def test_read_fails_on_type_mismatch(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("quantity\ntwo\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_csv_columns(spark, str(path), {"quantity": "int"}).collect()
