"""Tests for exact deduplication and the Bloom filters that avoid shuffling unique rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, explode, when

from tests.comparing import assert_results_equal, get_physical_plan, run_sql
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
)
from tillwise.llm import queries
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.exact_dedup import drop_exact_duplicates, find_duplicates


def test_query_matches_sql_without_python_udfs(spark, medium_folder):
    result = queries.exact_copies(spark, medium_folder)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )
    assert_results_equal(result, run_sql(medium_folder, queries.EXACT_DUPLICATES_SQL))


def test_normalization_only_collapses_whitespace(spark):
    texts = ["a b", "a \t\r\n b", "a\x0bb", " a b", "\n\na b", "A b", "a\u00a0b", "ab"]
    actual = to_multiset(
        find_duplicates(make_documents_df(spark, make_documents(texts))),
        "doc_id",
        "keep_id",
    )
    assert sorted(actual) == list(enumerate([0, 0, 0, 3, 3, 5, 6, 7]))


def test_edge_case_documents(spark):
    docs = make_documents_df(spark, make_edge_case_documents())
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 8, 8, None, -(2**62))
    ]
    blank_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    tied_rows = [(7, 7, 3, True), (7, 7, 3, False), (2**62, 7, 3, False)]
    expected = Counter(
        [*unique_rows, *blank_rows, *tied_rows, (5, 5, 2, True), (None, 5, 2, False)]
    )
    assert (
        to_multiset(find_duplicates(docs), "doc_id", "keep_id", "group_size", "kept")
        == expected
    )

    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected.elements() if row[-1]
    )


def test_skewed_duplicate_group(spark, as_on_a_cluster):
    docs = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 1, -1, id)) AS text"
    )
    duplicates_df = find_duplicates(docs).filter("group_size > 1")
    assert to_multiset(duplicates_df, "keep_id", "group_size", "kept") == {
        (1, 10_000, True): 1,
        (1, 10_000, False): 9_999,
    }


def test_empty_input(spark):
    assert (
        find_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )


@pytest.mark.parametrize(("most_words", "most_false_alarms"), [(2**22, 0.1), (4, 1.0)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, most_words, most_false_alarms
):
    repeat_count = when(col("id") < 600, 2 + col("id") % 4).otherwise(1).cast("int")
    keys_df = spark.range(20_000, numPartitions=4).select(
        explode(array_repeat("id", repeat_count)).alias("key")
    )
    candidates_df, unique_df = BloomFilter.of_repeats(
        keys_df, col("key"), most_words
    ).divide(keys_df, col("key"))
    assert unique_df.filter("key < 600").count() == 0
    assert candidates_df.count() + unique_df.count() == keys_df.count()
    assert candidates_df.filter("key >= 600").count() <= most_false_alarms * 19_400
