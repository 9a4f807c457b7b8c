"""Audit and enforce primary key and not-null constraints, and check foreign keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from tillwise.frames.joins import Lookup, join_lookup, join_sparse
from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.frames.sizing import repartition_by_row_count
from tillwise.frames.small import union_by_name
from tillwise.functions.amounts import zero_if_null
from tillwise.sources.tables import Table

CONFLICTING_KEY = "conflicting_key"

# Sampling only affects where keys are counted, never which keys are reported as duplicates.
_SAMPLE_FRACTION = 0.001


class ForeignKeys(NamedTuple):
    """A fact table and its foreign key `columns`, each of which should reference a dimension row."""

    fact_table: str
    rows: DataFrame
    columns: Sequence[str]


class ConstraintResult(NamedTuple):
    """The rows to load, the rows to quarantine with their `broken_rule`, and the number of exact duplicates dropped."""

    loaded: DataFrame
    quarantined: DataFrame
    dropped_copies: int


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the column order, types and default values declared by `table`."""
    typed = df.select(
        *(
            col(name).cast(sql_type).alias(name)
            for name, sql_type in table.columns.items()
        )
    )
    return typed.fillna(dict(table.defaults)) if table.defaults else typed


def enforce_constraints(df: DataFrame, table: Table) -> ConstraintResult:
    """Split `df` into rows that satisfy the constraints of `table` and rows to quarantine.

    A row with a null in a required column violates 'null_<column>'. Among the rest, exact duplicates are
    deduplicated, and differing rows that share a key all violate 'conflicting_key', since there is no way
    to tell which is correct. Only the key columns are shuffled to find the few rows that need these checks.
    """
    df = conform_schema(df, table)
    null_column = _first_null_column(table)
    keys = df.filter(null_column.isNull()).select(*table.key)
    flagged = join_sparse(
        df, _find_duplicate_keys_high_cardinality(keys, table), table.key, "left"
    )
    needs_check = null_column.isNotNull() | col("_repeated").isNotNull()

    candidates = materialize(flagged.filter(needs_check).select(*table.columns))
    conflicts = _find_duplicate_keys(
        candidates.filter(null_column.isNull()).distinct(), table
    )
    broken_rule = coalesce(
        concat(lit("null_"), null_column), when(col("_repeated"), CONFLICTING_KEY)
    )
    checked = join_lookup(candidates, conflicts, table.key, "left").withColumn(
        "broken_rule", broken_rule
    )
    deduplicated, duplicate_count = materialize_with_aggregates(
        checked.filter(col("broken_rule").isNull()).groupBy(*table.columns).count(),
        zero_if_null(F.sum(col("count") - 1)),
    )
    return ConstraintResult(
        loaded=flagged.filter(~needs_check)
        .select(*table.columns)
        .union(deduplicated.drop("count")),
        quarantined=checked.dropna(subset="broken_rule").select(
            *table.columns, "broken_rule"
        ),
        dropped_copies=duplicate_count,
    )


def constraint_audit(df: DataFrame, table: Table) -> DataFrame:
    """Return a one-row summary counting duplicate keys, surplus rows and rows with a null in a required column."""
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("_rows"), count(_first_null_column(table)).alias("_incomplete")
    )
    return key_counts.agg(
        lit(table.name).alias("table_name"),
        zero_if_null(F.sum("_rows")).alias("row_count"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        zero_if_null(F.sum(col("_rows") - 1)).alias("surplus_rows"),
        zero_if_null(F.sum("_incomplete")).alias("null_rows"),
    )


def orphan_check(
    facts: Sequence[ForeignKeys], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan keys per fact table and foreign key column.

    `dimensions` maps each key column to its dimension table, in which the key must be unique.
    """
    is_orphan = col("_known").isNull()

    def count_orphans(fact: ForeignKeys, column: str) -> DataFrame:
        dimension_keys = dimensions[column].select(column, lit(True).alias("_known"))
        key_counts = (
            fact.rows.groupBy(column).count().join(dimension_keys, column, "left")
        )
        return key_counts.agg(
            lit(fact.fact_table).alias("fact_table"),
            lit(column).alias("key_column"),
            zero_if_null(F.sum("count")).alias("checked_rows"),
            zero_if_null(F.sum(when(is_orphan, col("count")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return union_by_name(
        [count_orphans(fact, column) for fact in facts for column in fact.columns]
    )


def _find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.groupBy(*table.key)
        .agg((count("*") > 1).alias("_repeated"))
        .filter("_repeated")
    )


def _find_duplicate_keys_high_cardinality(keys: DataFrame, table: Table) -> DataFrame:
    """Like `_find_duplicate_keys`, but for mostly unique keys, where map-side aggregation would only waste memory.

    Keys that repeat within a sample are known duplicates and are excluded from the shuffle, where they could cause skew.
    """
    sample = keys.sample(_SAMPLE_FRACTION, seed=0).groupBy(*table.key).count()
    sample_counts, sample_size = materialize_with_aggregates(
        sample, zero_if_null(F.sum("count"))
    )
    hot_keys = Lookup.of(
        sample_counts.filter(col("count") > 1).select(
            *table.key, lit(True).alias("_repeated")
        )
    )
    remaining_keys = repartition_by_row_count(
        join_sparse(keys, hot_keys, table.key, "left_anti"),
        sample_size / _SAMPLE_FRACTION,
        *table.key
    )
    return union_by_name([hot_keys.rows, _find_duplicate_keys(remaining_keys, table)])


def _first_null_column(table: Table) -> Column:
    return coalesce(
        *(when(col(name).isNull(), name) for name in (*table.key, *table.required))
    )
