"""The processed layer: plain Parquet tables that support overwrite and merge by key.

Each table supports a single writer at a time. Reads fail if the last write or merge did not complete.
Input columns outside the declared schema can be stored with a table and are preserved by merges.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    lit,
    pmod,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.frames.changes import DELETE, UNCHANGED
from tillwise.frames.joins import Lookup, join_sparse, estimate_total_bytes
from tillwise.frames.scratch import materialize_with_aggregates, new_scratch_path
from tillwise.frames.small import union_by_name
from tillwise.sources import files
from tillwise.sources.tables import Table

log = logging.getLogger(__name__)

Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)

# Partition columns for tables partitioned by month and by key hash, respectively.
MONTH, BUCKET = "stored_month", "stored_bucket"

_SUCCESS_MARKER = "_SUCCESS"
_STREAM_METADATA_DIR = "_spark_metadata"

# Allow each task open writers for three years of monthly partitions. Beyond that, Spark sorts the remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 37

# Each open file buffers one row group.
_ROW_GROUP_BYTES = 16 * 2**20


class UnfinishedTable(Exception):
    """Raised when a table is missing, partially written or has a pending merge."""


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes declared tables, each in a subdirectory of `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Return the warehouse at `folder`, or a new one in the shared scratch directory if `folder` is None."""
        if folder is None:
            folder = new_scratch_path(spark)
            log.info("No output folder given; writing to %s", folder)
        return cls(spark, folder)

    def path(self, table: Table) -> str:
        """Return the storage path of `table`."""
        return f"{self.folder}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether `table` exists, even if it is only partially written."""
        return files.exists(self.spark, self.path(table))

    def is_finished(self, table: Table) -> bool:
        """Return whether `table` is complete. Streaming file sinks qualify, as they expose only committed batches."""
        is_committed = self._has_marker(table, _SUCCESS_MARKER) or self._has_marker(
            table, _STREAM_METADATA_DIR
        )
        return is_committed and self._pending_merge(table) is None

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of `table`."""
        return self.scan(table).select(*table.columns)

    def scan(self, table: Table) -> DataFrame:
        """Read all columns of `table`. Filter on the partition column to enable partition pruning."""
        if not self.is_finished(table):
            raise UnfinishedTable(
                f"{self.path(table)} is missing or unfinished; run the job that writes it"
            )
        return self.spark.read.schema(self._stored_schema(table)).parquet(
            self.path(table)
        )

    def read_folders_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions of `table` that `rows` map to."""
        partition_values = _collect_partition_values(table, rows.select(_folder(table)))
        return (
            self.scan(table)
            .filter(col(_get_partition_column_name(table)).isin(partition_values))
            .select(*table.columns)
        )

    def undeclared(self, table: Table) -> dict[str, str]:
        """Return a name-to-type mapping of the undeclared columns stored with `table`."""
        return _read_json(self.spark, self._columns_note(table)) or {}

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        undeclared: Sequence[str] = (),
    ) -> None:
        """Overwrite `table` with the declared columns of `rows` plus those listed in `undeclared`.

        Partitioned tables are first shuffled by partition column to avoid small files.
        Disable `rebalance` if the input is already roughly clustered by partition.
        """
        rows = select_with_partition_column(table, rows, undeclared)
        if _get_partition_column_name(table) and rebalance:
            rows = rows.hint("rebalance", _get_partition_column_name(table))
        self._note_undeclared(table, dict(rows.select(*undeclared).dtypes))
        _build_overwrite_writer(table, rows).option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path(table))
        if self._pending_merge(table):
            files.write_metadata_file(self.spark, self._journal(table), "")

    def empty(self, table: Table) -> None:
        """Overwrite `table` with an empty DataFrame."""
        self.write(table, create_empty_df(self.spark, table))

    def open(self, table: Table) -> None:
        """Prepare `table` for merges: recover any pending merge, then write it empty if missing or incomplete."""
        self.recover(table)
        if not self.is_finished(table):
            self.empty(table)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        *,
        key: Sequence[str] = (),
        undeclared: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert or delete rows according to their `change` column, matching on `key` (default: the table key).

        Each change replaces or deletes all stored rows with its key. Only affected partitions are read
        and rewritten. They are fully staged and journaled before the table is modified, so an
        interrupted merge loses no data and is completed by the next one. Merges are idempotent.
        Returns the materialized changes, which remain readable even if they were derived from `table`.
        """
        if self._has_marker(table, _STREAM_METADATA_DIR):
            raise ValueError(
                f"{table.name} belongs to an appending stream and cannot be merged into"
            )
        self.recover(table)
        may_have_duplicate_keys = bool(key)
        key = key or table.key
        is_changed = col("change") != UNCHANGED
        changes_df, change_count, key_bytes, affected_partitions = (
            materialize_with_aggregates(
                changes_df,
                count_if(is_changed),
                estimate_total_bytes(changes_df.select(*key)),
                concat_ws(
                    " ", collect_set(when(is_changed, _folder(table).cast("string")))
                ),
            )
        )
        if change_count:
            self._note_undeclared(
                table,
                dict(changes_df.select(*undeclared).dtypes) | self.undeclared(table),
            )
            upserts_df = select_with_partition_column(
                table,
                changes_df.filter(is_changed & (col("change") != DELETE)),
                undeclared,
            )
            changed_keys = Lookup(changes_df.filter(is_changed).select(*key), key_bytes)
            if may_have_duplicate_keys and not changed_keys.fits():
                changed_keys = Lookup.of(changed_keys.rows.distinct())
            self._replace(table, affected_partitions.split(), changed_keys, upserts_df)
        return changes_df

    def recover(self, table: Table) -> None:
        """Complete a merge into `table` that was interrupted after staging."""
        if pending := self._pending_merge(table):
            log.warning(
                "Completing an interrupted merge into %s from %s",
                table.name,
                pending["staging"],
            )
            self._publish(table, **pending)

    def _replace(
        self,
        table: Table,
        folders: list[str],
        changed_keys: Lookup,
        upserts_df: DataFrame,
    ) -> None:
        existing_df = self.scan(table)
        if _get_partition_column_name(table):
            existing_df = existing_df.filter(
                col(_get_partition_column_name(table)).isin(folders)
            )
        undeclared_types = {
            name: sql_type
            for name, sql_type in self.undeclared(table).items()
            if name in upserts_df.columns
        }
        upserts_df = upserts_df.withColumns(
            {
                name: col(name).cast(sql_type)
                for name, sql_type in undeclared_types.items()
            }
        )
        merged_df = union_by_name(
            [
                join_sparse(
                    existing_df, changed_keys, changed_keys.rows.columns, "left_anti"
                ),
                upserts_df,
            ]
        )
        with files.working_folder(self.spark, self._merges) as staging:
            merged_df.write.parquet(f"{self._merges}/{staging}")
            files.write_metadata_file(
                self.spark,
                self._journal(table),
                json.dumps({"staging": staging, "folders": folders}),
            )
            self._publish(table, staging, folders)

    def _publish(self, table: Table, staging: str, folders: list[str]) -> None:
        staged_df = self.spark.read.schema(self._stored_schema(table)).parquet(
            f"{self._merges}/{staging}"
        )
        _build_overwrite_writer(table, staged_df).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(table))
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
        partition_column = _get_partition_column_name(table)
        for partition_value in (
            set(folders).difference(_collect_partition_values(table, staged_df))
            if folders
            else ()
        ):
            staged_df.drop(partition_column).limit(0).write.mode("overwrite").parquet(
                f"{self.path(table)}/{partition_column}={partition_value}"
            )
        files.write_metadata_file(self.spark, self._journal(table), "")

    def _stored_schema(self, table: Table) -> str:
        partition_schema = (
            {MONTH: "date"}
            if table.month_of
            else {BUCKET: "int"} if table.buckets else {}
        )
        return Table(
            table.name, {**table.columns, **self.undeclared(table), **partition_schema}
        ).schema

    def _note_undeclared(self, table: Table, columns: dict[str, str]) -> None:
        if columns != self.undeclared(table):
            log.info(
                "Undeclared columns of %s: %s", table.name, ", ".join(columns) or "none"
            )
            files.write_metadata_file(
                self.spark, self._columns_note(table), json.dumps(columns)
            )

    def _columns_note(self, table: Table) -> str:
        return f"{self.folder}/_undeclared/{table.name}.json"

    def _has_marker(self, table: Table, marker: str) -> bool:
        return files.exists(self.spark, f"{self.path(table)}/{marker}")

    @property
    def _merges(self) -> str:
        return f"{self.folder}/_merges"

    def _journal(self, table: Table) -> str:
        return f"{self._merges}/{table.name}.json"

    def _pending_merge(self, table: Table) -> dict | None:
        """Return the pending merge, or None if the journal is empty (merge done) or truncated (table unmodified)."""
        return _read_json(self.spark, self._journal(table))


def select_with_partition_column(
    table: Table, rows: DataFrame, undeclared: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns, those listed in `undeclared`, and the partition column if `table` has one."""
    return rows.select(
        *table.columns,
        *undeclared,
        *([_folder(table)] if _get_partition_column_name(table) else []),
    )


def configure_partitioning(spark: SparkSession, table: Table, writer: Writer) -> Writer:
    """Configure `writer` for partitioned output if `table` is partitioned.

    Enables concurrent file writers to avoid Spark's default per-task sort, unless the session already sets that config.
    """
    if not _get_partition_column_name(table):
        return writer
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _MOST_OPEN_FILES)
    return writer.partitionBy(_get_partition_column_name(table)).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the schema of `table`."""
    return spark.range(0).select(
        *(
            lit(None).cast(sql_type).alias(name)
            for name, sql_type in table.columns.items()
        )
    )


def _get_partition_column_name(table: Table) -> str | None:
    return MONTH if table.month_of else BUCKET if table.buckets else None


def _folder(table: Table) -> Column:
    if table.month_of:
        return trunc(expr(table.month_of), "month").alias(MONTH)
    return (
        pmod(F.hash(*table.key), table.buckets).alias(BUCKET)
        if table.buckets
        else lit(None)
    )


def _collect_partition_values(table: Table, rows: DataFrame) -> list[str]:
    partition_column = col(_get_partition_column_name(table))
    return [
        value
        for (value,) in rows.select(partition_column)
        .distinct()
        .select(partition_column.cast("string"))
        .collect()
    ]


def _build_overwrite_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    return configure_partitioning(rows.sparkSession, table, writer)


def _read_json(spark: SparkSession, path: str) -> dict | None:
    try:
        return json.loads(files.read_metadata_file(spark, path))
    except json.JSONDecodeError:
        return None
