"""Test that each query with a SQL definition matches it on typical, edge-case and empty datasets.

Also check that no physical plan contains a Cartesian product, nested loop join or row-at-a-time Python UDF.
"""

from concurrent.futures import Future
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_results_equal, run_sql_definition, get_physical_plan
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.side_by_side import run_cases_concurrently
from tillwise.commands import COMMANDS
from tillwise.plans import steps, tiles
from tillwise.sql_definitions import has_definition

SQL_DEFINED_COMMANDS = [name for name in COMMANDS if has_definition(name)]

# Steps and tiles reuse the other queries' operators, so the edge-case dataset is enough to cover them.
MAIN_COMMANDS = [
    name
    for name in SQL_DEFINED_COMMANDS
    if COMMANDS[name].__module__ not in (steps.__name__, tiles.__name__)
]

# Queries that return rows even when all input tables are empty, and jobs that must still write their output.
EMPTY_INPUT_COMMANDS = """
    at_risk_gross_sales build_dimensions churn_threshold_study cleaning_report conform_fact_transactions
    constraint_audit describe_metrics dim_calendar export_star_schema fact_csv_reload interval_histogram lifecycle_kpis
    orphan_check product_affinity raw_data_profile refresh_star_schema sales_kpi_cube stream_lapse_alerts table_census
    threshold_sensitivity upsert_fact_transactions
""".split()

# Commands that use a different execution strategy when no table is small enough to broadcast.
NO_BROADCAST_COMMANDS = """
    at_risk_drillthrough conform_fact_transactions coupon_purchase_match matched_control_lift product_affinity
    promotional_lift redeemer_sales_pre star_slice upsert_fact_transactions
""".split()

CASES = [
    *((name, "odd_folder", True) for name in SQL_DEFINED_COMMANDS),
    *((name, "odd_folder", False) for name in NO_BROADCAST_COMMANDS),
    *((name, "small_folder", True) for name in MAIN_COMMANDS),
    *((name, "empty_folder", True) for name in EMPTY_INPUT_COMMANDS),
]


def validate_result(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    ), plan
    return df


@pytest.fixture(scope="module")
def results(
    spark, request, odd_folder, small_folder, empty_folder
) -> dict[tuple, Future]:
    """Run the selected test cases concurrently and return a future for each."""
    dataset_dirs = {
        "odd_folder": odd_folder,
        "small_folder": small_folder,
        "empty_folder": empty_folder,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(key, value)

    def run_case(name: str, dataset: str, broadcast: bool) -> pa.Table:
        return validate_result(
            COMMANDS[name](
                spark if broadcast else cluster_like_session, dataset_dirs[dataset]
            )
        ).toArrow()

    original_checkpoint = DataFrame.checkpoint
    with patch.object(
        DataFrame, "checkpoint", lambda df: original_checkpoint(validate_result(df))
    ):
        return run_cases_concurrently(
            run_case,
            [
                (case["name"], case["delivery"], case["broadcast"])
                for case in selected_cases
            ],
        )


@pytest.mark.parametrize(("name", "delivery", "broadcast"), CASES)
def test_query_matches_sql_definition(results, request, name, delivery, broadcast):
    assert_results_equal(
        results[name, delivery, broadcast].result(),
        run_sql_definition(request.getfixturevalue(delivery), name),
    )
