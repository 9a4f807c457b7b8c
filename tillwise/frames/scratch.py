"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a folder that goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs run without an output directory."""
    return f"{get_checkpoint_dir(spark)}/tillwise-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` so that downstream consumers don't recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_aggregates(frame: DataFrame, *aggregates: Column) -> tuple:
    """Materialize `frame` and return it, followed by the values of `aggregates` over all rows, in a single pass."""
    named_aggregates = {
        f"figure_{i}": aggregate for i, aggregate in enumerate(aggregates)
    }
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in named_aggregates.items()),
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in named_aggregates)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each action finishes, instead of waiting for garbage collection.

    When each step of a pipeline persists its result, shuffle disk usage is then bounded by the largest step.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
