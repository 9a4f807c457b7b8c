"""Status and placeholder labels used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillwise.config import ACTIVE_DAYS, CHURN_DAYS, NO_PURCHASE_DAYS

ACTIVE = "Active"
AT_RISK = "At-Risk"
CHURNED = "Churned"
NOT_YET_SHOPPING = "New/Unknown"

# Default labels for a missing household attribute, product category and campaign type.
UNKNOWN = "Unknown"
UNKNOWN_CATEGORY = "UNKNOWN"
OTHER_CAMPAIGN_TYPE = "Other"

PRIVATE_BRAND = "Private"
NO_DATA_MESSAGE = "No data for selected filters"


def lifecycle_status(recency_days: Column, unknown_label: str | None = None) -> Column:
    """Classify days since the last purchase as Active, At-Risk or Churned. Null input returns null.

    If `unknown_label` is set, values of `NO_PURCHASE_DAYS` or more get that label instead of Churned.
    """
    status = when(recency_days <= ACTIVE_DAYS, ACTIVE).when(
        recency_days <= CHURN_DAYS, AT_RISK
    )
    if unknown_label is not None:
        status = status.when(recency_days >= NO_PURCHASE_DAYS, unknown_label)
    return status.when(recency_days.isNotNull(), CHURNED)


def fill_null_label(column: str, label: str) -> Column:
    """Replace nulls in a string column with `label`, keeping the column name."""
    return coalesce(column, lit(label)).alias(column)


def no_data_message(sales: Column) -> Column:
    """Return `NO_DATA_MESSAGE` when `sales` is null, otherwise null. Sales that sum to zero still count as data."""
    return when(sales.isNull(), NO_DATA_MESSAGE)
