"""Parse point-of-sale CSV exports with per-file schemas into typed line items.

Spark's CSV reader applies one header to all files and tolerates malformed quoting, so these exports are parsed
with column expressions instead: each line is mapped using its own file's header and strictly validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tillwise.sources.csv_files import HEADER_ALIASES
from tillwise.sources.tables import AMOUNT_TYPE, LINE_COLUMNS, TRANSACTION_DATA

# One RFC 4180 field. Possessive quantifiers keep matching linear and free of recursion on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_MONEY_PATTERN = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"


def parse_till_exports(exports: DataFrame) -> DataFrame:
    """Parse each (`file_name`, `csv_text`) into one row per data line, with typed values or a `reject_reason`.

    `line_no` is 1-based within the file and `raw_text` is the original line. A line is rejected for malformed
    quoting, a field count that differs from the header's, a missing key or required value, or a value that is not
    a plain number fitting its column type. Rejected lines have all-null values. Nothing is trimmed or rounded.
    For accepted lines, `undeclared` maps lowercased extra column names to their values; empty values become null.
    """
    lines = _extract_data_lines(exports).withColumn(
        "fields", _split_fields(col("raw_text"))
    )
    untyped = lines.withColumns(
        {
            name: _get_field(col("places")[index])
            for index, name in enumerate(LINE_COLUMNS)
        }
    )
    typed = untyped.withColumns(
        {f"typed_{name}": _cast_column(name) for name in LINE_COLUMNS}
    )
    reject_reasons = [
        when(col("fields").isNull(), "broken_quoting"),
        when(~array_size("fields").eqNullSafe(col("width")), "field_count"),
        *(
            when(col(name).isNotNull() & col(f"typed_{name}").isNull(), f"bad_{name}")
            for name in LINE_COLUMNS
        ),
        *(
            when(col(name).isNull(), f"missing_{name}")
            for name in TRANSACTION_DATA.key + TRANSACTION_DATA.required
        ),
    ]
    is_accepted = col("reject_reason").isNull()
    return typed.withColumn("reject_reason", coalesce(*reject_reasons)).select(
        "file_name",
        "line_no",
        "raw_text",
        "reject_reason",
        *(when(is_accepted, col(f"typed_{name}")).alias(name) for name in LINE_COLUMNS),
        when(
            is_accepted,
            transform_values("other_places", lambda _, index: _get_field(index)),
        ).alias("undeclared"),
    )


def _extract_data_lines(exports: DataFrame) -> DataFrame:
    """Return non-empty data lines with the header's field count (`width`) and known column indices (`places`)."""
    files = exports.select("file_name", split("csv_text", r"\r?\n").alias("lines"))
    files = files.withColumn("header", get(array_remove("lines", ""), 0))
    files = files.withColumn(
        "names", transform(_split_fields(lower("header")), _resolve_column_name)
    )
    extra_cols = array_except("names", lit(list(LINE_COLUMNS)))
    mapped_files = files.select(
        "file_name",
        "lines",
        array_position("lines", col("header")).alias("header_no"),
        array_size("names").alias("width"),
        transform(lit(list(LINE_COLUMNS)), _column_index).alias("places"),
        map_from_arrays(extra_cols, transform(extra_cols, _column_index)).alias(
            "other_places"
        ),
    )
    return (
        mapped_files.select(
            *mapped_files.drop("lines").columns,
            posexplode("lines").alias("index", "raw_text"),
        )
        .filter((col("index") >= col("header_no")) & (col("raw_text") != ""))
        .select(
            "file_name",
            (col("index") + 1).alias("line_no"),
            "raw_text",
            "width",
            "places",
            "other_places",
        )
        # File sizes are heavily skewed, and validating a line costs far more than shuffling it.
        .repartition("file_name", "line_no")
    )


def _get_field(index: Column) -> Column:
    field = get("fields", index)
    return when(field != "", field)


def _resolve_column_name(header_name: Column) -> Column:
    aliases = create_map(
        *(lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    return coalesce(try_element_at(aliases, header_name), header_name)


def _column_index(column_name: Column) -> Column:
    """Return the 0-based index of the column's first occurrence in the header's `names`, or -1 if absent."""
    return array_position("names", column_name).cast("int") - 1


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    unquoted = transform(fields, _unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), unquoted
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _cast_column(column: str) -> Column:
    sql_type = LINE_COLUMNS[column]
    text = col(column)
    return when(
        text.rlike(_MONEY_PATTERN if sql_type == AMOUNT_TYPE else _INTEGER_PATTERN),
        text.try_cast(sql_type),
    )
