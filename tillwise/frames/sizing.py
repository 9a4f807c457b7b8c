"""Repartitioning that keeps partition sizes stable as the input grows."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(rows: DataFrame, count: float, *keys: str) -> DataFrame:
    """Repartition about `count` rows by `keys`, with up to roughly `ROWS_PER_TASK` rows per partition.

    At least one partition per core is used. Spark sizes partitions by compressed bytes, so with narrow rows a task
    would otherwise receive far more rows than it can aggregate in memory.
    """
    num_partitions = max(
        math.ceil(count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)
