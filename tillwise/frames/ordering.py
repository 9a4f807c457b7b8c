"""Exact ranks, percentiles and nearest values for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from tillwise.frames.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Amounts have cent precision, so a band of this width holds at most 100,000 distinct values.
_BAND_WIDTH = 1000


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the `group_size`.

    The sort uses range partitioning, which also splits long runs of equal leading values. A row's rank is its
    position in its partition plus the row counts of the preceding partitions. `order_by` must break all ties,
    and group cardinality must be low because one offset per partition and group is broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets_df = partition_stats_df.select(
        *group_cols,
        "_slice",
        (preceding_rows - col("_first") + 1).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return sorted_df.join(broadcast(offsets_df), [*group_cols, "_slice"]).select(
        *df.columns, (col("_serial") + col("_offset")).alias("rank"), "group_size"
    )


def describe(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute `count`, `mean`, sample `std`, `min`, `max` and exact interpolated quartiles per group.

    `value_col` holds integers or amounts with cent precision; nulls are ignored. Rows are aggregated to a count per
    distinct value, and the cumulative count is computed at two levels: across value bands and within each band.
    """
    value_counts_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {value_col: col(value_col).cast("double"), "_band": _band(value_col)}
        )
    )
    value, weight = col(value_col), col("_rows")
    group_window = Window.partitionBy(*group_cols)
    band_totals_df = value_counts_df.groupBy(*group_cols, "_band").agg(
        F.sum(weight).alias("_rows"), F.sum(value * weight).alias("_sum")
    )
    offsets_df = band_totals_df.select(
        *group_cols,
        "_band",
        (F.sum(weight).over(group_window.orderBy("_band")) - weight).alias("_before"),
        F.sum(weight).over(group_window).alias("count"),
        (F.sum("_sum").over(group_window) / F.sum(weight).over(group_window)).alias(
            "mean"
        ),
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    cumulative_df = value_counts_df.join(offsets_df, [*group_cols, "_band"]).withColumn(
        "_through", col("_before") + F.sum(weight).over(band_window)
    )
    sum_squared_deviations = F.sum(weight * F.pow(value - col("mean"), 2))
    return cumulative_df.groupBy(*group_cols, "count", "mean").agg(
        sqrt(try_divide(sum_squared_deviations, col("count") - 1)).alias("std"),
        F.min(value).alias("min"),
        *(
            _interpolate(value, quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(value).alias("max"),
    )


def with_nearest_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, payload_col: str
) -> DataFrame:
    """Add `below` and `above`: the nearest non-null payloads at or below, and at or above, each row's value.

    `df` must have one row per group and value. Payloads are forward- and backward-filled within each value band,
    then across bands using each band's boundary payloads.
    """
    banded_df = materialize(df.withColumn("_band", _band(value_col)))
    candidate_value = when(col(payload_col).isNotNull(), col(value_col))
    boundaries_df = banded_df.groupBy(*group_cols, "_band").agg(
        min_by(payload_col, candidate_value).alias("_lowest"),
        max_by(payload_col, candidate_value).alias("_highest"),
    )
    neighbors_df = boundaries_df.select(
        *group_cols,
        "_band",
        _last_non_null("_highest", group_cols, asc("_band"), until=-1).alias("_under"),
        _last_non_null("_lowest", group_cols, desc("_band"), until=-1).alias("_over"),
    )
    band_keys = [*group_cols, "_band"]
    return banded_df.join(neighbors_df, band_keys).select(
        *df.columns,
        coalesce(
            _last_non_null(payload_col, band_keys, asc(value_col), until=0), "_under"
        ).alias("below"),
        coalesce(
            _last_non_null(payload_col, band_keys, desc(value_col), until=0), "_over"
        ).alias("above"),
    )


def _band(value_col: str) -> Column:
    return floor(col(value_col) / _BAND_WIDTH).cast("long")


def _interpolate(value: Column, quantile: float) -> Column:
    position = (col("count") - 1) * quantile
    lower = F.min(when(col("_through") > floor(position), value))
    upper = F.min(when(col("_through") > ceil(position), value))
    return lower + (upper - lower) * (position - floor(position))


def _last_non_null(
    column: str, partition_cols: Sequence[str], order_by: Column, until: int
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, until)
    )
    return last(column, ignorenulls=True).over(window)
