"""Streaming deduplication that avoids shuffling all duplicates of a row to a single task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle. Duplicates across batches remain.

    On a stream, Spark's `dropDuplicates` shuffles every row. This provides the missing map-side deduplication.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
