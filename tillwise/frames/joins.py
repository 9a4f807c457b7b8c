"""Join strategies that handle skewed join keys."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwise.frames.bloom import BloomFilter
from tillwise.frames.scratch import materialize_with_aggregates
from tillwise.frames.small import union_by_name

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01

# Salt buckets are this many times smaller than a partition, so several can share one without causing skew.
# A key is hot if it fills more than one bucket, so there are fewer hot keys than buckets.
_SLICES_PER_PARTITION = 8

_FIELD_BYTES = 16

# Maximum size of a broadcast dimension. It exceeds Spark's default threshold because the fact side is so large.
DIMENSION_BYTES = 32 * 2**20

# Bloom filters of join keys have the same size limit. Additional keys only raise the false positive rate.
_SIEVE_WORDS = DIMENSION_BYTES // 8


class Lookup(NamedTuple):
    """A materialized lookup table and its estimated size, reusable across joins."""

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and estimate its size."""
        return cls(*materialize_with_aggregates(df, estimate_total_bytes(df)))

    def fits(self) -> bool:
        """Return whether the table is within the session's broadcast threshold."""
        return self.size_in_bytes <= _broadcast_threshold(self.rows.sparkSession)

    def joinable(self) -> DataFrame:
        """Return the table, with a broadcast hint if it fits. Use for joins to aggregates, where skew is already reduced."""
        return broadcast(self.rows) if self.fits() else self.rows

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns, keeping the original size estimate as an upper bound."""
        return Lookup(self.rows.select(*columns), self.size_in_bytes)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large or streaming DataFrame to a dimension that does not grow with it, such as the product catalog.

    The dimension size comes from file statistics, so no job is triggered. Above `DIMENSION_BYTES`, hot keys are
    salted, except on a stream, which cannot be sampled.
    """
    size_in_bytes = int(
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if size_in_bytes <= DIMENSION_BYTES:
        return rows.join(broadcast(dimension), on, how)
    if rows.isStreaming:
        return rows.join(dimension, on, how)
    return salted_join(rows, dimension, [on] if isinstance(on, str) else on, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a computed lookup table whose size Spark cannot know in advance.

    The lookup is measured first. If it is within the session's broadcast threshold, it is broadcast and `rows`
    is not shuffled. Otherwise, a salted join distributes hot keys across tasks.
    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    lookup_df, size_in_bytes = (
        lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    )
    if size_in_bytes <= _broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def join_sparse(
    rows: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, optimized for `rows` that are cheap to scan twice and have few matches.

    If the lookup is too large to broadcast, only rows that pass a Bloom filter of its keys are shuffled.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.fits():
        return join_lookup(rows, lookup, keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup.rows, keys)
    joined_df = salted_join(candidates_df, lookup.rows, keys, how)
    return (
        union_by_name([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup_df` and definite non-matches, without shuffling them.

    `lookup_df` is scanned twice, so it should be a stored table or a materialized DataFrame.
    """
    # Equal values have equal hashes only if they have the same data type.
    lookup_key = struct(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    probed_df, passes_filter = BloomFilter.of(
        lookup_df, lookup_key, lookup_df.count(), _SIEVE_WORDS
    ).probe(rows, struct(*keys))
    may_match = reduce(
        lambda acc, name: acc & col(name).isNotNull(), keys, passes_filter
    )
    return probed_df.filter(may_match).select(*rows.columns), probed_df.filter(
        ~may_match
    ).select(*rows.columns)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its frequency and replicating its lookup rows."""
    keys = list(keys)
    hot_keys_df = broadcast(_find_hot_keys(rows, keys))
    num_buckets = coalesce("_slices", lit(1))
    # The partition ID separates even identical rows, needs no input column, and is stable across task retries.
    salt = pmod(spark_partition_id(), num_buckets)
    salted_df = rows.join(hot_keys_df, keys, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def spread(rows: DataFrame, totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the aggregated `rows` to `totals_df`, which must be unique on `keys`.

    The join is null-safe. If `keys` is empty, `totals_df` is a single row that is attached to every row.
    """
    if not keys:
        with_totals_df = rows.withColumn(
            "_totals", totals_df.select(struct(*totals_df.columns)).scalar()
        )
        return with_totals_df.select(*rows.columns, "_totals.*")
    key_aliases = {key: f"_of_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        totals_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return coalesce(F.sum(lit(row_bytes)), lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
        return coalesce(element_bytes, lit(0)) + _FIELD_BYTES
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
    return _FIELD_BYTES


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    sample_df = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    key_counts_df, sample_size = materialize_with_aggregates(
        sample_df.groupBy(*keys).count(), F.sum("count")
    )
    key_fraction = col("count") / (sample_size or 1)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = ceil(key_fraction * num_partitions * _SLICES_PER_PARTITION).cast(
        "int"
    )
    return key_counts_df.filter(num_buckets > 1).select(
        *keys, num_buckets.alias("_slices")
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, parsing values like '-1', '10485760b', '10m' or '10MB'."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)(\w?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
