"""Read and write CSV files with headers, the exchange format for point-of-sale systems and the reporting tool."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Header-to-column mappings for names that differ by more than case.
HEADER_ALIASES = {"day": "day_no"}

ID_COLUMNS = (
    "household_key",
    "basket_id",
    "product_id",
    "store_id",
    "coupon_upc",
    "campaign",
)

# RFC 4180 quoting, ISO dates and no trimming.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    **_DIALECT,
    # Fail on header or type mismatches instead of silently producing nulls.
    "enforceSchema": False,
    "mode": "FAILFAST",
    # The parser defaults this option to NUL, which strips NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as CSV files with headers, overwriting `path` by default."""
    df.write.mode(mode).options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV with a header and lowercase the column names. Columns not in `column_types` are read as strings.

    Values containing line breaks require `multiline`, which limits each file to a single task.
    Also set `line_end` to the files' line separator to preserve other kinds of line break inside values.
    """
    options = {
        **READ_OPTIONS,
        "multiLine": multiline,
        **({"lineSep": line_end} if line_end else {}),
    }
    header = read_header(spark, path)
    df = (
        spark.read.options(**options)
        .schema(build_schema_from_header(header, column_types or {}))
        .csv(path)
    )
    return df.toDF(*map(column_name, header))


def read_csv_columns(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read only the columns in `column_types`, regardless of their position in the header."""
    return read_csv(spark, path, column_types).select(*column_types)


def read_csv_with_dates(
    spark: SparkSession, path: str, date_columns: Sequence[str] = ("date",)
) -> DataFrame:
    """Read CSV with a header and parse `date_columns` as ISO dates."""
    return read_csv(spark, path, dict.fromkeys(date_columns, "date"))


def cast_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Cast the ID columns present in `df` to bigint to avoid precision loss in join keys."""
    return df.withColumns(
        {
            name: col(name).cast("bigint")
            for name in df.columns
            if name.lower() in columns
        }
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names as they appear in the header row."""
    return spark.read.options(**_DIALECT).csv(path).columns


def build_schema_from_header(
    header: Sequence[str], column_types: Mapping[str, str]
) -> str:
    """Build a DDL schema in `header` order, because Spark binds CSV columns by position."""
    return ", ".join(
        f"`{name}` {column_types.get(column_name(name), 'string')}" for name in header
    )


def column_name(header_name: str) -> str:
    """Map a header name to its canonical column name."""
    return HEADER_ALIASES.get(header_name.lower(), header_name.lower())


def normalize_column_name(name: str) -> str:
    """Normalize an undeclared column name for storage: lowercase it and replace each non-word character with '__'."""
    return re.sub(r"\W", "__", name.lower()) or "__"
