"""Shared helpers for reading document tables, processing text in Arrow batches and joining annotations back."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tillwise.frames.scratch import materialize_with_aggregates
from tillwise.llm.arrays import chunk_slices
from tillwise.llm.bloom import BloomFilter

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Sentinel that replaces a null `doc_id` in comparisons, so nulls sort last.
MAX_DOC_ID = 2**63 - 1

# Approximate bytes of text per batch processed in Python. Documents are never split across batches.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(
    spark: SparkSession, base_path: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `table_name` from `base_path`."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{table_name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column cast to string, replacing nulls with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Build a composite (id, text hash) key that identifies and orders documents even with null or duplicate ids."""
    return struct(
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("id"), xxhash64(text()).alias("hash")
    ).alias("doc_key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def join_annotations(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join `annotations` (at most one per `doc_key`) to `docs`, using a Bloom filter to shuffle only candidates.

    Returns the candidates left-joined to their annotations, and the documents that definitely have no annotation.
    Both DataFrames have `row` and `doc_key` columns.
    """
    annotations, count = materialize_with_aggregates(annotations, F.count("*"))
    key = col("doc_key")
    candidates, unmatched_df = BloomFilter.of(annotations, key, count).divide(
        docs.select(row_struct(), doc_key()), key
    )
    return candidates.join(annotations, "doc_key", "left"), unmatched_df


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Replace the `text` column of `df` with the `schema` columns that `func` computes for each batch of texts.

    If the session has no Arrow batch size configured, this sets it to `SLICE_BYTES` for the rest of the session.
    Spark's default is 64 MB, and a task would hold several times that much off-heap.
    """
    conf = df.sparkSession.conf
    passthrough_schema = df.drop("text").schema
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    **func(batch["text"]),
                }
            )

    return map_batches(
        df,
        process_batches,
        StructType(passthrough_schema.fields + StructType.fromDDL(schema).fields),
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `func` with `mapInArrow` after making this package importable on local workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys`. Columns are re-aliased to avoid ambiguity when one derives from the other."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices containing about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            )
        )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the `PYTHONPATH` of local Python workers. Remote workers need `--py-files`."""
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
