"""Null-safe sums and ratios for reports. Monetary totals are exact decimals, and missing values default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast `value` to the `MONEY` decimal type, replacing nulls with 0."""
    return zero_if_null(value).cast(MONEY)


def sum_money(
    value: Column | str = "sales_value", where: Column | None = None
) -> Column:
    """Sum `value` as `MONEY` over the rows matching `where`, returning 0 if no rows match."""
    if where is not None:
        value = when(where, _to_column(value))
    return to_money(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning 0 if the denominator is 0 or either operand is null."""
    return zero_if_null(
        try_divide(
            _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
        )
    )


def growth_rate(previous: Column | str, current: Column | str) -> Column:
    """Return the change from `previous` to `current` as a fraction of `previous`, treating nulls as 0."""
    return safe_divide(zero_if_null(current) - zero_if_null(previous), previous)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
