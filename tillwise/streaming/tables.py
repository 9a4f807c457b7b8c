"""Definitions of the tables maintained by the streaming jobs."""

from tillwise.config import DEFAULT_RULES
from tillwise.sources.tables import (
    FACT_TRANSACTIONS,
    LINE_KEY,
    TOTAL_TYPE,
    TRANSACTION_UPDATES,
    Table,
)

# Each micro-batch rewrites only the hash buckets containing the households it updates.
HOUSEHOLD_BUCKETS = 32

CLEANING_QUARANTINE = Table(
    "cleaning_quarantine", {**FACT_TRANSACTIONS.columns, "reject_reason": "string"}
)
DAILY_STORE_SALES = Table(
    "daily_store_sales",
    {
        "store_id": "bigint",
        "date": "date",
        "gross_sales": TOTAL_TYPE,
        "transactions": "bigint",
        "baskets": "bigint",
        "average_order_value": "double",
    },
    key=("store_id", "date"),
    month_of="date",
)
CUSTOMER_STATE = Table(
    "customer_state",
    {
        "household_key": "bigint",
        "last_purchase_date": "date",
        "frequency": "bigint",
        "monetary": TOTAL_TYPE,
        "current_lapsed_days": "int",
        "current_status": "string",
    },
    key=("household_key",),
    buckets=HOUSEHOLD_BUCKETS,
)
LAPSE_ALERTS = Table(
    "lapse_alerts",
    {
        "household_key": "bigint",
        "alert_date": "date",
        "alert": "string",
        "last_purchase_date": "date",
    },
    key=("household_key", "alert_date"),
    month_of="alert_date",
)
LAST_VISITS = Table(
    "last_visits",
    {"household_key": "bigint", "date": "date", "visits": "int"},
    key=("household_key",),
    buckets=HOUSEHOLD_BUCKETS,
)
STREAM_DATES = Table(
    "stream_dates", {"stream": "string", "date": "date"}, key=("stream",)
)
REDEMPTION_SALES = Table(
    "redemption_sales",
    {
        "household_key": "bigint",
        "date": "date",
        "campaign": "bigint",
        "coupons_redeemed": "bigint",
        "lines": "bigint",
        "gross_sales": TOTAL_TYPE,
    },
    key=("household_key", "date", "campaign"),
    month_of="date",
)
HOUSEHOLD_DAY_SALES = Table(
    "household_day_sales",
    {
        "household_key": "bigint",
        "date": "date",
        "lines": "bigint",
        "gross_sales": TOTAL_TYPE,
    },
    key=("household_key", "date"),
    month_of="date",
)
LATEST_UPDATES = Table(
    "latest_updates",
    {**TRANSACTION_UPDATES.columns, "versions": "bigint"},
    key=LINE_KEY,
    month_of=f"date_add(date'{DEFAULT_RULES.anchor}', day_no - 1)",
)
