"""Run streaming queries from a raw data directory into the warehouse with exactly-once semantics.

No watermarks are used because data can arrive weeks late and must not be dropped. State therefore grows
with the number of distinct keys, and is kept in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.config import Rules
from tillwise.frames.changes import DELETE, UPDATE
from tillwise.frames.scratch import materialize, is_local_mode
from tillwise.frames.small import union_by_name
from tillwise.operators.cleaning import clean_transactions
from tillwise.sources import files
from tillwise.sources.raw import RawTableReader
from tillwise.sources.rule_files import resolve_stored_rules
from tillwise.sources.tables import PRODUCT, TRANSACTION_DATA, Table
from tillwise.sources.warehouse import (
    Warehouse,
    configure_partitioning,
    create_empty_df,
    select_with_partition_column,
)

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents streams that start concurrently from unsetting each other's session settings.
_STREAM_START_LOCK = Lock()

# Minimum number of state partitions on a cluster, which may still be scaling up when a stream first starts.
_MIN_CLUSTER_PARTITIONS = 200

# Input bytes per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: maximum number of files per micro-batch. By default, batches are limited by bytes.
        interval: processing-time trigger interval, such as '1 minute'; the stream then runs indefinitely.
            By default it processes the available files and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The aggregates updated by one micro-batch, with access to their target tables.

    `changed` holds full values rather than deltas, so upserts by key are idempotent when a batch is retried.
    """

    changed: DataFrame
    warehouse: Warehouse
    is_first: bool

    def stored(
        self, table: Table, partition_filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Read rows written by earlier batches, optionally only from partitions that `partition_filter_df` maps to."""
        if self.is_first:
            return create_empty_df(self.warehouse.spark, table)
        if partition_filter_df is None:
            return self.warehouse.read(table)
        return self.warehouse.read_folders_of(table, partition_filter_df)

    def merge(self, table: Table, changes_df: DataFrame) -> None:
        """Merge rows into `table` according to their `change` column. The first batch overwrites the table."""
        if self.is_first:
            self.warehouse.write(table, changes_df.filter(col("change") != DELETE))
        else:
            self.warehouse.merge(table, changes_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` into `table` by key."""
        self.merge(table, df.withColumn("change", lit(UPDATE)))


class StreamRunner:
    """Streams raw data into warehouse tables, storing checkpoints in the same warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None,
        pace: Pace,
        rules: Rules | None = None,
    ):
        self.spark = spark
        self.pace = pace
        self.raw = RawTableReader(spark, folder)
        self.warehouse = Warehouse.at(spark, output)
        self.rules = resolve_stored_rules(spark, folder, self.warehouse.folder, rules)

    def source(self, table: Table) -> DataFrame:
        """Read a raw table as a rate-limited stream."""
        if self.pace.files_per_batch:
            return self.raw.read_stream(
                table, maxFilesPerTrigger=self.pace.files_per_batch
            )
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.raw.read_stream(table, maxBytesPerTrigger=batch_bytes)

    def clean_lines(self) -> DataFrame:
        """Return the transaction stream, cleaned against the static product table."""
        return clean_transactions(
            self.source(TRANSACTION_DATA), self.raw.read(PRODUCT), self.rules
        )

    def append(self, streams: Mapping[Table, DataFrame]) -> None:
        """Append each stream to its table using Spark's file sink, which commits each batch exactly once."""
        writers = []
        for table, stream_df in streams.items():
            path = self.warehouse.path(table)
            if self.warehouse.has(table) and not files.exists(
                self.spark, self._checkpoint(table)
            ):
                raise ValueError(
                    f"{path} was not written by this stream; use another folder"
                )
            writer = (
                self._paced(select_with_partition_column(table, stream_df), table)
                .format("parquet")
                .option("path", path)
            )
            writers.append(configure_partitioning(self.spark, table, writer))
        self._run(writers)

    def maintain(
        self,
        tables: Sequence[Table],
        aggregates_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
    ) -> None:
        """Stream `aggregates_df` in update mode, calling `batch_handler` on each micro-batch to update `tables`."""
        for table in tables:
            self.warehouse.recover(table)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union rebinds the DataFrame to the main session, since AQE is disabled in the stream's own session.
            changed_df = union_by_name(
                [self.spark.range(0).select(), materialize(batch_df)]
            )
            batch_handler(
                MicroBatch(changed_df, self.warehouse, is_first=batch_id == 0)
            )

        self._run(
            [
                self._paced(aggregates_df, tables[0])
                .outputMode("update")
                .foreachBatch(process_batch)
            ]
        )

    def result(self, table: Table) -> DataFrame:
        """Read `table`, or return an empty DataFrame if no input files have arrived yet."""
        return (
            self.warehouse.read(table)
            if self.warehouse.has(table)
            else create_empty_df(self.spark, table)
        )

    def _checkpoint(self, table: Table) -> str:
        return f"{self.warehouse.folder}/_checkpoints/{table.name}"

    def _paced(self, stream_df: DataFrame, table: Table) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self._checkpoint(table)
        )
        if self.pace.interval:
            return writer.trigger(processingTime=self.pace.interval)
        return writer.trigger(availableNow=True)

    def _state_settings(self) -> dict[str, str]:
        """Return state store settings. The partition count is fixed at first start, so it is based on core count."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = (
            num_cores
            if is_local_mode(self.spark)
            else max(num_cores, _MIN_CLUSTER_PARTITIONS)
        )
        return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}

    def _run(self, writers: Sequence[DataStreamWriter]) -> None:
        """Start the queries and await termination. If one fails, stop the others and propagate the error."""
        queries: list[StreamingQuery] = []
        try:
            with _STREAM_START_LOCK, _temporary_default_settings(
                self.spark, self._state_settings()
            ):
                queries.extend(writer.start() for writer in writers)
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set in the session, so a stream can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
