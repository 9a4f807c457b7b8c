"""Tests for line-level deduplication across documents."""

from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_results_equal, sorted_rows, run_sql
from tests.llm.corpora import (
    ascii_lower,
    to_multiset,
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
)
from tillwise.llm import queries
from tillwise.llm.line_dedup import drop_repeated_lines


def normalize_line(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def test_query_matches_sql(spark, medium_folder):
    result = queries.boilerplate_lines(spark, medium_folder).toArrow()
    assert sum(result["n_dropped"].to_pylist()) > 0
    assert_results_equal(result, run_sql(medium_folder, queries.BOILERPLATE_LINES_SQL))


def test_keeps_first_occurrence_by_default(spark):
    docs = make_documents_df(
        spark,
        make_documents(
            ["own\nMenu\nmenu\n", " MENU\r\n\nÉté", "été\nown again\nown again"]
        ),
    )
    assert sorted_rows(drop_repeated_lines(docs)) == [
        (0, "own\nMenu\n", 4, 1),
        (1, "\nÉté", 3, 1),
        (2, "été\nown again\nown again", 3, 0),
    ]


def test_thresholds_count_distinct_documents_and_code_points(spark, as_on_a_cluster):
    docs = make_documents_df(
        spark, make_documents(["éé\nabc\ntwo\ntwo", "éé\nabc\ntwo", "abc\néé"])
    )
    deduplicated_df = drop_repeated_lines(
        docs, min_documents=3, keep_first=False, min_length=3
    )
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, "éé\ntwo\ntwo"),
        (1, "éé\ntwo"),
        (2, "éé"),
    ]


def test_edge_case_documents(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        *make_edge_case_documents(),
        make_document(20, long_text),
        make_document(21, long_text + "\nend"),
    ]
    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            docs_by_line[normalize_line(line)].add((row["doc_id"], row["text"]))
    expected = Counter()
    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line) or len(docs_by_line[normalize_line(line)]) < 2
        ]
        expected[
            row["doc_id"],
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    assert (
        to_multiset(
            drop_repeated_lines(make_documents_df(spark, rows), keep_first=False), "*"
        )
        == expected
    )


def test_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="two documents"):
        drop_repeated_lines(make_documents_df(spark, []), min_documents=1)
