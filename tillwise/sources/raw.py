"""Read raw inputs from a directory with one `<table>.parquet` or `<table>.csv` file or subdirectory per table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from tillwise.frames.concurrency import parallel_map
from tillwise.sources import csv_files, files
from tillwise.sources.tables import HH_DEMOGRAPHIC, PRODUCT, TRANSACTION_FILES, Table

log = logging.getLogger(__name__)

# Tables whose values may contain line breaks. Their CSV files cannot be split across tasks.
_FREE_TEXT_TABLES = (PRODUCT, HH_DEMOGRAPHIC, TRANSACTION_FILES)


class IncompleteDelivery(Exception):
    """Raised when a raw table or one of its declared columns is missing."""


@dataclass(frozen=True)
class RawTableReader:
    """Reads raw tables using their declared schemas."""

    spark: SparkSession
    folder: str
    _delivered: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, table: Table) -> str:
        """Return the path to `table`, preferring Parquet over CSV."""
        for extension in ("parquet", "csv"):
            path = f"{self.folder}/{table.name}.{extension}"
            if files.exists(self.spark, path):
                return path
        raise IncompleteDelivery(f"{self.folder} has no table {table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read `table` as a batch DataFrame."""
        return self._load(self.spark.read, table, self.path(table))

    def read_with_undeclared(
        self, table: Table, reserved: Collection[str] = ()
    ) -> DataFrame:
        """Read `table` and append undeclared columns under normalized names, skipping reserved or duplicate names."""
        source_df = self._inspect(table)
        extra_columns = {}
        for name, sql_type in source_df.dtypes:
            normalized_name = csv_files.normalize_column_name(name)
            if normalized_name not in {*table.columns, *reserved, *extra_columns}:
                extra_columns[normalized_name] = name.replace("`", "``"), sql_type
            elif name.lower() not in table.columns:
                log.warning(
                    "The undeclared column %s of %s is left out, as its name is taken",
                    name,
                    table.name,
                )
        if not extra_columns:
            return self.read(table)
        extended_table = Table(
            table.name, {**table.columns, **dict(extra_columns.values())}
        )
        return self._load(
            self.spark.read, table, self.path(table), wanted=extended_table
        ).toDF(*table.columns, *extra_columns)

    def read_stream(self, table: Table, **options: str | int) -> DataFrame:
        """Read `table` as a streaming DataFrame, passing `options` to Spark's file source."""
        path = self.path(table)
        # The file source requires a directory or glob, so express a single file as a glob pattern.
        parent, _, name = path.rpartition("/")
        source_path = (
            f"{parent}/{{{name}}}" if files.is_file(self.spark, path) else path
        )
        return self._load(self.spark.readStream.options(**options), table, source_path)

    def till_exports(self) -> DataFrame:
        """Return one row per point-of-sale CSV export in `transaction_files/`, or else read the table of that name."""
        exports_dir = f"{self.folder}/{TRANSACTION_FILES.name}"
        if not files.exists(self.spark, exports_dir):
            return self.read(TRANSACTION_FILES)
        # Spark returns URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        return (
            self.spark.read.text(exports_dir, wholetext=True)
            .select(file_name, "value")
            .toDF(*TRANSACTION_FILES.columns)
        )

    def as_delivered(self, *tables: Table) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name with all source columns, including undeclared ones."""
        return dict(
            zip(
                (table.name for table in tables),
                parallel_map(self.spark, self._inspect, tables),
            )
        )

    def require(self, *tables: Table) -> dict[str, DataFrame]:
        """Like `as_delivered`, but raise on missing declared columns, which Parquet would silently read as nulls."""
        source_dfs = self.as_delivered(*tables)
        for table in tables:
            source_columns = {name.lower() for name in source_dfs[table.name].columns}
            if missing := [
                name for name in table.columns if name not in source_columns
            ]:
                raise IncompleteDelivery(
                    f"{table.name} in {self.folder} lacks {', '.join(missing)}"
                )
            if undeclared := sorted(source_columns - table.columns.keys()):
                log.warning(
                    "%s has the undeclared columns %s",
                    table.name,
                    ", ".join(undeclared),
                )
        return source_dfs

    def _inspect(self, table: Table) -> DataFrame:
        if table not in self._delivered:
            path = self.path(table)
            if path.endswith(".csv"):
                self._delivered[table] = csv_files.read_csv(
                    self.spark, path, multiline=table in _FREE_TEXT_TABLES
                )
            else:
                self._delivered[table] = self.spark.read.parquet(path)
        return self._delivered[table]

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        table: Table,
        source_path: str,
        wanted: Table | None = None,
    ) -> DataFrame:
        path, wanted = self.path(table), wanted or table
        if path.endswith(".parquet"):
            return reader.schema(wanted.schema).parquet(source_path)
        header = csv_files.read_header(self.spark, path)
        reader = reader.options(
            **csv_files.READ_OPTIONS, multiLine=table in _FREE_TEXT_TABLES
        )
        df = reader.schema(
            csv_files.build_schema_from_header(header, table.columns)
        ).csv(source_path)
        return df.toDF(*map(csv_files.column_name, header)).select(
            *(f"`{name}`" for name in wanted.columns)
        )
