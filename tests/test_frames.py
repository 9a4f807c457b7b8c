"""Test the generic DataFrame utilities against brute-force results on multi-partition input."""

from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparing import assert_results_equal, sorted_rows
from tests.deliveries import make_df
from tillwise.frames.changes import compare_versions
from tillwise.frames.joins import join_lookup
from tillwise.frames.ordering import describe, with_nearest_values, with_rank
from tillwise.frames.scratch import get_checkpoint_dir
from tillwise.sources.tables import TOTAL_TYPE, Table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

VALUES = Table("values", {"id": "bigint", "team": "int", "amount": TOTAL_TYPE})

# Cover tied amounts, amounts on either side of a range bucket boundary, and amounts many buckets apart.
cents = st.one_of(
    st.sampled_from([0, 0, 0, -1, 99_999, 100_000]), st.integers(-(10**7), 10**7)
)
team_rows_strategy = st.lists(
    st.tuples(st.integers(1, 2), cents.map(lambda value: Decimal(value) / 100)),
    min_size=1,
    max_size=60,
)
fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def values(spark, rows):
    return make_df(spark, VALUES, [(row_id, *row) for row_id, row in enumerate(rows)])


@fast_settings
@given(team_rows_strategy)
def test_ranks_match_local_sort(spark, rows):
    result = with_rank(values(spark, rows), ["amount", "id"], ["team"])
    ranked = sorted_rows(result, "team", "amount", "id", "rank", "group_size")
    for team in (1, 2):
        team_ranks = [row[3:] for row in ranked if row[0] == team]
        assert team_ranks == [
            (rank + 1, len(team_ranks))
            for rank in range(sum(row[0] == team for row in rows))
        ]


@fast_settings
@given(team_rows_strategy)
def test_summary_statistics_match_numpy(spark, rows):
    summary_rows = sorted_rows(
        describe(values(spark, [*rows, (1, None), (3, None)]), ["team"], "amount")
    )
    assert [team for team, *_ in summary_rows] == sorted({team for team, _ in rows})
    for team, *statistics in summary_rows:
        amounts = np.array(
            [float(amount) for row_team, amount in rows if row_team == team]
        )
        stddev = amounts.std(ddof=1) if len(amounts) > 1 else None
        expected = [
            len(amounts),
            amounts.mean(),
            stddev,
            *np.percentile(amounts, [0, 25, 50, 75, 100]),
        ]
        assert statistics == pytest.approx(expected, abs=1e-7)


@fast_settings
@given(team_rows_strategy)
def test_nearest_values_match_brute_force_search(spark, rows):
    rows = sorted(set(rows))
    points = values(spark, rows).withColumn(
        "offer", when(col("id") % 3 == 1, col("amount"))
    )
    for team, amount, below, above in sorted_rows(
        with_nearest_values(points, ["team"], "amount", "offer").drop("id", "offer")
    ):
        candidates = [
            candidate for row_team, candidate in rows[1::3] if row_team == team
        ]
        assert below == max(
            (candidate for candidate in candidates if candidate <= amount), default=None
        )
        assert above == min(
            (candidate for candidate in candidates if candidate >= amount), default=None
        )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id"))
    return spark.range(30_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_matches_standard_join(spark, skewed, how):
    lookup = (
        spark.range(0, 30_000, 2)
        .union(spark.range(1))
        .selectExpr("id AS key", "-id AS value")
    )
    assert_results_equal(
        join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    joined = join_lookup(skewed, spark.range(30_000).toDF("key"), ["key"])
    rows_per_partition = Counter(
        sorted_rows(joined.select(spark_partition_id()))
    ).values()
    assert max(rows_per_partition) < 0.25 * sum(rows_per_partition)


def test_version_comparison_is_null_safe(spark):
    old = make_df(spark, VALUES, [(1, None, None), (2, 1, None), (3, 1, 1)])
    new = make_df(spark, VALUES, [(1, None, None), (2, 1, 0), (4, None, None)])
    assert sorted_rows(compare_versions(old, new, ["id"], {"old_team": "team"})) == [
        (1, "same", None, None, None),
        (2, "update", 1, 0, 1),
        (3, "delete", None, None, 1),
        (4, "insert", None, None, None),
    ]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
