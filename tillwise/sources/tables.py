"""Schemas, keys and partitioning for the raw input and star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillwise.functions.labels import UNKNOWN

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: schema, constraints and partitioning.

    Attributes:
        columns: ordered mapping of column name to Spark SQL type.
        key: primary key columns. Not enforced on load; used by audits and merges.
        required: non-key columns that should never be null.
        defaults: fill values for missing data, by column name.
        month_of: optional SQL date expression used to partition the table by month.
        buckets: optional number of hash partitions on the key, as an alternative to `month_of`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None
    buckets: int | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


LINE_KEY = ("basket_id", "product_id", "day_no")
LINE_COLUMNS = {
    "household_key": "bigint",
    "basket_id": "bigint",
    "day_no": "int",
    "product_id": "bigint",
    "quantity": "int",
    "sales_value": AMOUNT_TYPE,
    "retail_disc": AMOUNT_TYPE,
    "coupon_disc": AMOUNT_TYPE,
    "coupon_match_disc": AMOUNT_TYPE,
    "trans_time": "int",
    "store_id": "bigint",
    "week_no": "int",
}
DEMOGRAPHIC_COLUMNS = (
    "age_desc",
    "marital_status_code",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)

# Raw inputs

TRANSACTION_DATA = Table(
    "transaction_data",
    LINE_COLUMNS,
    key=LINE_KEY,
    required=("household_key", "store_id", "week_no"),
)
TRANSACTION_UPDATES = Table(
    "transaction_updates",
    {"update_id": "bigint", "issued_at": "timestamp", **LINE_COLUMNS},
)
TRANSACTION_FILES = Table(
    "transaction_files", {"file_name": "string", "csv_text": "string"}
)
HH_DEMOGRAPHIC = Table(
    "hh_demographic",
    {"household_key": "bigint", **dict.fromkeys(DEMOGRAPHIC_COLUMNS, "string")},
)
PRODUCT = Table(
    "product",
    {
        "product_id": "bigint",
        "manufacturer": "bigint",
        "department": "string",
        "brand": "string",
        "commodity_desc": "string",
        "sub_commodity_desc": "string",
    },
)
CAMPAIGN_DESC = Table(
    "campaign_desc",
    {
        "campaign": "bigint",
        "description": "string",
        "start_day": "int",
        "end_day": "int",
    },
)
CAMPAIGN_TABLE = Table(
    "campaign_table",
    {"household_key": "bigint", "campaign": "bigint", "description": "string"},
)
COUPON = Table(
    "coupon", {"coupon_upc": "bigint", "product_id": "bigint", "campaign": "bigint"}
)
COUPON_REDEMPT = Table(
    "coupon_redempt",
    {
        "household_key": "bigint",
        "day_no": "int",
        "coupon_upc": "bigint",
        "campaign": "bigint",
    },
)
CAUSAL_DATA = Table(
    "causal_data",
    {
        "product_id": "bigint",
        "store_id": "bigint",
        "week_no": "int",
        "display": "string",
        "mailer": "string",
    },
)

# Tables read by the load, and the full set of source tables. Updates and point-of-sale exports arrive separately.
LOAD_INPUTS = (TRANSACTION_DATA, HH_DEMOGRAPHIC, PRODUCT, CAMPAIGN_DESC, COUPON_REDEMPT)
SOURCE_TABLES = (*LOAD_INPUTS, CAMPAIGN_TABLE, COUPON, CAUSAL_DATA)

# Star schema

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    {**LINE_COLUMNS, "date": "date", "total_discount_abs": AMOUNT_TYPE},
    key=LINE_KEY,
    required=("quantity", "sales_value", "retail_disc", "coupon_disc"),
    month_of="date",
)
FACT_REDEMPTIONS = Table(
    "fact_redemptions",
    {**COUPON_REDEMPT.columns, "date": "date"},
    key=("household_key", "coupon_upc", "day_no"),
    required=("campaign",),
)
FACT_CAMPAIGN_ENROLLMENT = Table(
    "fact_campaign_enrollment",
    CAMPAIGN_TABLE.columns,
    key=("household_key", "campaign"),
)
FACT_MONTHLY_SNAPSHOTS = Table(
    "fact_monthly_snapshots",
    {
        "household_key": "bigint",
        "month_start": "date",
        "month_end": "date",
        "monthly_spend": TOTAL_TYPE,
        "monthly_visits": "bigint",
        "rolling_3m_spend": TOTAL_TYPE,
        "lapsed_days": "int",
        "status": "string",
    },
    key=("household_key", "month_start"),
    month_of="month_start",
)
DIM_HOUSEHOLD = Table(
    "dim_household",
    HH_DEMOGRAPHIC.columns,
    key=("household_key",),
    required=("age_desc", "income_desc", "hh_comp_desc"),
    defaults=dict.fromkeys(DEMOGRAPHIC_COLUMNS, UNKNOWN),
)
DIM_PRODUCT = Table(
    "dim_product",
    PRODUCT.columns,
    key=("product_id",),
    required=("department", "commodity_desc"),
)
DIM_CAMPAIGN = Table(
    "dim_campaign",
    {
        **CAMPAIGN_DESC.columns,
        "campaign_type_label": "string",
        "start_date": "date",
        "end_date": "date",
        "duration_days": "int",
    },
    key=("campaign",),
    required=("description", "campaign_type_label"),
)
DIM_CALENDAR = Table(
    "dim_calendar",
    {
        "date": "date",
        "day_no": "int",
        "day_of_week": "int",
        "day_name": "string",
        "day_of_month": "int",
        "week_of_year": "int",
        "month": "int",
        "month_name": "string",
        "month_short": "string",
        "quarter": "int",
        "quarter_name": "string",
        "year": "int",
        "year_month": "string",
        "is_weekend": "boolean",
    },
    key=("date",),
)
DIM_PROMOTION = Table(
    "dim_promotion", CAUSAL_DATA.columns, key=("product_id", "store_id", "week_no")
)
DIM_RFM = Table(
    "dim_rfm",
    {
        "household_key": "bigint",
        "recency_days": "int",
        "frequency": "bigint",
        "monetary": TOTAL_TYPE,
        "r_score": "int",
        "f_score": "int",
        "m_score": "int",
        "rfm_score": "string",
        "rfm_segment": "string",
        "lifecycle_stage": "string",
    },
    key=("household_key",),
)
DIM_CUSTOMER_CURRENT = Table(
    "dim_customer_current",
    {
        "household_key": "bigint",
        "last_purchase_date": "date",
        "current_lapsed_days": "int",
        "current_status": "string",
    },
    key=("household_key",),
)
DIM_STATUS_HISTORY = Table(
    "dim_status_history",
    {
        "household_key": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "status": "string",
        "is_current": "boolean",
    },
    key=("household_key", "valid_from"),
)

# A full load writes nine tables: base tables from raw inputs, and customer tables from the stored sales fact table.
BASE_TABLES = (
    FACT_TRANSACTIONS,
    DIM_HOUSEHOLD,
    DIM_PRODUCT,
    DIM_CAMPAIGN,
    DIM_CALENDAR,
    FACT_REDEMPTIONS,
)
CUSTOMER_TABLES = (DIM_RFM, DIM_CUSTOMER_CURRENT, FACT_MONTHLY_SNAPSHOTS)
MODEL_TABLES = (*BASE_TABLES, *CUSTOMER_TABLES)

# Tables required to evaluate all report measures.
REPORT_TABLES = (*MODEL_TABLES, FACT_CAMPAIGN_ENROLLMENT, DIM_PROMOTION)

# Updates and files received since the sales fact table was loaded. An update is pending until applied to that table.

RECEIVED_UPDATES = Table(
    "received_updates",
    {**TRANSACTION_UPDATES.columns, "date": "date", "is_pending": "boolean"},
    key=("update_id", *LINE_KEY),
    month_of="date",
)
APPENDED_FILES = Table("appended_files", {"file_name": "string"}, key=("file_name",))

# Validated load outputs and their quarantine tables

FACT_TRANSACTIONS_CONFORMED = Table(
    "fact_transactions_conformed",
    {
        "household_key": "bigint",
        "basket_id": "bigint",
        "day_no": "int",
        "date": "date",
        **FACT_TRANSACTIONS.columns,
    },
    key=LINE_KEY,
    required=FACT_TRANSACTIONS.required,
    month_of="date",
)
CONFORM_QUARANTINE = Table(
    "conform_quarantine",
    {**FACT_TRANSACTIONS_CONFORMED.columns, "broken_rule": "string"},
)
INGESTED_TRANSACTIONS = Table(
    "ingested_transactions", {"file_name": "string", **LINE_COLUMNS}
)
INGEST_QUARANTINE = Table(
    "ingest_quarantine",
    {
        "file_name": "string",
        "line_no": "int",
        "raw_text": "string",
        "reject_reason": "string",
    },
)
APPEND_QUARANTINE = Table(
    "append_quarantine", INGEST_QUARANTINE.columns, key=("file_name",)
)
