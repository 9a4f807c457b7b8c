"""Materialize the intermediate tables of multi-step operators in the cluster's shared storage."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.frames.scratch import get_checkpoint_dir
from tillwise.sources import files

# Rows can be several megabytes, so Parquet must check buffer sizes early.
# Dictionary encoding does not benefit hashes or ids.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**24,
    "parquet.enable.dictionary": False,
}


def stored(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write `df` as Parquet to the new directory `path`, optionally partitioned by a column, and read it back."""
    df.write.options(**{**_PARQUET_OPTIONS, **(options or {})}).parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes a DataFrame as a temporary table, deleted when the context exits.

    Unlike a checkpoint, the table is cleaned up deterministically and has accurate size statistics. A checkpoint
    inherits a size estimate that every join multiplies, so in a loop, multiplying huge numbers dominates planning time.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with files.working_folder(spark, checkpoint_dir) as dir_name:
        yield lambda df, partition_by=None: stored(
            df, f"{checkpoint_dir}/{dir_name}/{uuid.uuid4().hex}", partition_by
        )
