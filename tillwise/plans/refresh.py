"""Restartable full refresh of the star schema."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import Rules
from tillwise.frames.concurrency import parallel_map
from tillwise.frames.small import union_by_name
from tillwise.plans.support import init_job, store, summarize_table
from tillwise.sources import files, tables
from tillwise.sources.tables import Table
from tillwise.star import StarSchema

log = logging.getLogger(__name__)


def refresh_star_schema(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Rebuild all nine model tables from raw data; return each stored table's row count, household count and sales.

    An interrupted run resumes where it left off, provided that the inputs and rules are unchanged.
    A table is complete only once its write has finished and the run has written its completion marker.
    """
    star = init_job(spark, folder, output, rules, reloads_sales=True, share_passes=True)
    star.raw.require(*tables.LOAD_INPUTS)
    state_dir = f"{star.warehouse.folder}/_refresh"
    run_id = _get_or_create_run_id(star, f"{state_dir}/open_run.json")

    def build_table(table: Table) -> None:
        marker_path = f"{state_dir}/{table.name}"
        if files.read_metadata_file(
            spark, marker_path
        ) == run_id and star.warehouse.is_finished(table):
            log.info("Keeping %s from the interrupted run", table.name)
            return
        store(star, table)
        files.write_metadata_file(spark, marker_path, run_id)

    for stage in (tables.BASE_TABLES, tables.CUSTOMER_TABLES):
        parallel_map(spark, build_table, stage)
    files.write_metadata_file(spark, f"{state_dir}/open_run.json", "")
    return union_by_name(
        [summarize_table(star, table) for table in tables.MODEL_TABLES]
    )


def _get_or_create_run_id(star: StarSchema, state_path: str) -> str:
    """Return the ID of the unfinished run if its inputs and rules match; otherwise record and return a new ID."""
    input_fingerprint = files.compute_fingerprint(
        star.spark, [star.raw.path(table) for table in tables.LOAD_INPUTS]
    )
    run_signature = f"{input_fingerprint} {star.rules.to_json()}"
    try:
        run_state = json.loads(files.read_metadata_file(star.spark, state_path))
    except json.JSONDecodeError:
        run_state = {}
    if run_state.get("inputs") == run_signature:
        return run_state["run"]
    run_id = uuid.uuid4().hex
    files.write_metadata_file(
        star.spark, state_path, json.dumps({"run": run_id, "inputs": run_signature})
    )
    return run_id
