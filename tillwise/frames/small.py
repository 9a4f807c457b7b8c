"""Helpers for scalar values and literal rows embedded in the query plan."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from tillwise.frames.scratch import materialize_with_aggregates


def scalar_max(df: DataFrame, column: str = "date") -> Column:
    """Return the maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def scalar_min(df: DataFrame, column: str = "date") -> Column:
    """Return the minimum of a column as a scalar subquery."""
    return df.agg(F.min(column)).scalar()


def date_span(df: DataFrame, column: str = "date") -> tuple[Column, Column]:
    """Eagerly compute a column's minimum and maximum dates and return them as literals, null if `df` is empty."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def materialize_with_span(
    df: DataFrame, column: str = "date"
) -> tuple[DataFrame, Column, Column]:
    """Materialize `df` and return it with its `date_span`, computed in the same pass."""
    materialized_df, min_date, max_date = materialize_with_aggregates(
        df, F.min(column).cast("string"), F.max(column).cast("string")
    )
    return materialized_df, lit(min_date).cast("date"), lit(max_date).cast("date")


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike with `createDataFrame`, reading it starts no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    ]
    return spark.tvf.inline(array(*structs))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
