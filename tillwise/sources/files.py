"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file. The path must exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small metadata file, or an empty string if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small metadata file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a metadata hash that changes when a file at or under any of `paths` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory name under `parent`. The directory is deleted on success and kept on failure."""
    name = uuid.uuid4().hex
    yield name
    file_system, hadoop_path = _get_filesystem_and_path(spark, f"{parent}/{name}")
    file_system.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
