"""Builders for small raw test datasets. All values are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import tables
from tillwise.sources.tables import Table

RAW_TABLES = (
    *tables.SOURCE_TABLES,
    tables.TRANSACTION_UPDATES,
    tables.TRANSACTION_FILES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.AMOUNT_TYPE: pa.decimal128(10, 2),
    tables.TOTAL_TYPE: pa.decimal128(20, 2),
}

Rows = Sequence[dict | tuple]


def day_of(iso_date: str) -> int:
    """Convert an ISO date to a day number."""
    return (date.fromisoformat(iso_date) - day_to_date(0)).days


def day_to_date(day: int) -> date:
    """Convert a day number to a date."""
    return date(2023, 12, 31) + timedelta(day)


def make_line_item(
    household: int = 1, day: int = 1, sales: float | None = 1, **overrides
) -> dict:
    """Build a line item that is valid unless `overrides` invalidate it. Defaults to one basket per household per day."""
    return {
        "household_key": household,
        "basket_id": household * 10_000 + day,
        "day_no": day,
        "product_id": 1,
        "quantity": 1,
        "sales_value": sales,
        "retail_disc": 0,
        "coupon_disc": 0,
        "coupon_match_disc": 0,
        "trans_time": 1200,
        "store_id": 1,
        "week_no": (day + 6) // 7,
        "date": day_to_date(day),
        **overrides,
    }


def make_update(update_id: int, offset_hours: int, updated_line: dict) -> dict:
    """Build a transaction update issued `offset_hours` hours after the end of the transaction log."""
    issued_at = datetime(2025, 12, 12, tzinfo=timezone.utc) + timedelta(
        hours=offset_hours
    )
    return {**updated_line, "update_id": update_id, "issued_at": issued_at}


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema from dicts or column-ordered tuples. Missing values are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{value:.2f}") for value in values
            ]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in table.columns.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Build a DataFrame from `rows` with the schema of `table`."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_sales_fact(spark: SparkSession, line_items: Rows) -> DataFrame:
    """Build a sales fact DataFrame from `line_items` without cleaning them."""
    return make_df(spark, tables.FACT_TRANSACTIONS, line_items)


def write_raw_tables(folder: Path, **rows: Rows) -> str:
    """Append one Parquet file to each named raw table in `folder`. Any other missing tables are created empty."""
    for table in RAW_TABLES:
        table_dir = folder / f"{table.name}.parquet"
        if table.name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(make_arrow_table(table, rows.get(table.name, [])), part_path)
    return str(folder)


def make_edge_case_rows(seed: int = 0, size: int = 900) -> dict[str, list]:
    """Generate raw rows with many ties, duplicates, nulls, boundary values and orphan keys, skewed to one household."""
    rng = random.Random(seed)

    def sample_value(typical_values: Sequence, *edge_cases):
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.12
            else rng.choice(typical_values)
        )

    def sample_household() -> int:
        return 1 if rng.random() < 0.33 else rng.randint(2, 38)

    def sample_line_item() -> dict:
        household = sample_household()
        day = sample_value(
            range(330, 712, 5), -400, 0, 1, 59, 60, 61, 425, 669, 686, 693, 701, 711
        )
        return make_line_item(
            household,
            day,
            sample_value([1, 2, 2.5, 4, 1500], None, 0, -3, 0.04, 0.05, 0.15),
            basket_id=sample_value([household * 10_000 + day], 7, 2**62),
            product_id=sample_value(range(1, 6), 6, 7, 8, 9, 404),
            quantity=sample_value([1, 2, 3], None, 0, -1, 7, 150, 151, 23_000),
            retail_disc=sample_value([0, -0.5], None, 0.01, -20),
            coupon_disc=sample_value([0, -1], None, 0.25),
            coupon_match_disc=sample_value([0], None, -0.75),
            trans_time=sample_value([905, 1631], None, -1, 0, 5, 1260, 2359, 2400),
            store_id=rng.randint(1, 3),
        )

    def sample_line_with_same_key(line: dict) -> dict:
        return {**sample_line_item(), **{name: line[name] for name in tables.LINE_KEY}}

    def sample_redemption_day(start: int, end: int) -> int:
        return sample_value(
            range(start, max(start, end) + 1, 5), start - 1, end, end + 1
        )

    def sample_promotion_codes() -> tuple:
        return sample_value("001", "A", None), sample_value("00D", "H", None)

    lines = [sample_line_item() for _ in range(size)]
    lines += [sample_line_with_same_key(line) for line in rng.choices(lines, k=30)]
    lines += [
        {**line, "product_id": rng.randint(1, 9)}
        for line in rng.choices(lines, k=size // 3)
    ]
    lines += rng.choices(lines, k=40)
    lines += [
        make_line_item(90, -298),
        make_line_item(91, -299),
        make_line_item(92, 705),
        make_line_item(93, 400, product_id=6),
        make_line_item(94, 650, None),
    ]

    updated_lines = [
        sample_line_with_same_key(line) for line in rng.choices(lines[:40], k=25)
    ]
    updated_lines += [
        sample_line_item(),
        make_line_item(95, 699),
        make_line_item(94, 650, retail_disc=1),
        make_line_item(96, -298, basket_id=899_702),
    ]
    updates = [
        make_update(update_id, rng.randint(0, 2), line)
        for update_id, line in enumerate(updated_lines)
    ]

    campaigns = [
        (1, "TypeA", 20, 70),
        (2, "TypeA", 400, 440),
        (3, "TypeB", 470, 500),
        (4, "TypeC", 531, 560),
        (5, "typec ", 600, 600),
        (6, None, 680, 720),
        (7, "TypeB", 650, 640),
        (8, "TypeC", 360, 380),
    ]
    redemptions = [
        (
            sample_value([sample_household()], 999),
            sample_redemption_day(start, end),
            rng.randint(1, 4),
            campaign_id,
        )
        for campaign_id, _, start, end in rng.choices(
            [*campaigns[:-1], (77, None, 400, 450)], k=size // 6
        )
    ]
    return {
        "transaction_data": lines,
        "transaction_updates": updates + rng.choices(updates, k=8),
        "product": [
            (1, 1, "PANTRY", "Private", "SOUP", 'Says "hot", or\\ not\r\nат all '),
            (2, 1, "PANTRY", "National", "RICE", " "),
            (3, 2, "Pantry", "private", None, ""),
            (4, None, None, None, "SOUP", None),
            (5, 2, "UNKNOWN", "Private", " ", "\ttabbed"),
            (6, 3, "FORECOURT", "National", "Gasoline-Reg", "x"),
            (7, 3, "HOME", "Private", "BIOFUELS", "x"),
            (8, 3, "FUEL", "Private", "F U E L", "FUEL"),
            (9, 4, " ", "National", "TOKENS", "x"),
            (10, 4, "UNSOLD", "Private", "DUST", "x"),
        ],
        "hh_demographic": [
            (
                household,
                *(
                    sample_value(["19-24", "65+"], None, "Unknown", "65+ ", "é")
                    for _ in tables.DEMOGRAPHIC_COLUMNS
                ),
            )
            for household in (*range(1, 38, 2), 92, 999)
        ],
        "campaign_desc": campaigns,
        "campaign_table": [
            (
                sample_value([sample_household()], 999),
                sample_value(range(1, 7), 7, 77),
                sample_value(["TypeA"], None, "TypeB"),
            )
            for _ in range(size // 4)
        ],
        "coupon_redempt": redemptions + rng.choices(redemptions, k=10),
        "coupon": [
            (
                rng.randint(1, 3),
                sample_value(range(1, 6), None, 404),
                sample_value(range(1, 7), None),
            )
            for _ in range(45)
        ],
        "causal_data": [
            (
                line["product_id"],
                line["store_id"],
                line["week_no"],
                *sample_promotion_codes(),
            )
            for line in rng.choices(lines, k=size // 2)
        ],
    }
