"""Tests for cross-document passage deduplication against a brute-force reference."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    to_multiset,
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tillwise.llm import queries
from tillwise.llm.previous_factors import longest_previous_factors
from tillwise.llm.suffix_dedup import remove_duplicate_passages


def brute_force(rows: list[dict], window: int = 50) -> Counter:
    texts = [
        (
            2**63 if row["doc_id"] is None else row["doc_id"],
            (row["text"] or "").encode(),
        )
        for row in rows
    ]
    first_seen = {}
    for position, data in sorted(texts):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], position)
    results = Counter()
    for row, (position, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen[data[start : start + window]] < position:
                duplicate_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results[
            row["doc_id"],
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


def run_suffix_dedup(spark, rows: list[dict], **options) -> Counter:
    result = remove_duplicate_passages(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )


def test_longest_previous_factors_for_single_string():
    word = b"abbaabbbaaabab"
    starts = np.arange(len(word))
    data = np.frombuffer(word + bytes(len(word)), np.uint8)
    factors = longest_previous_factors(
        data, starts, len(word) - starts, starts, least=1
    )
    assert factors.tolist() == [0, 0, 1, 1, 3, 2, 4, 3, 2, 3, 2, 2, 2, 1]


def test_repeated_passages_query_matches_brute_force(spark, small_folder):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_document_rows(small_folder)
        )
    )
    assert any(removed for _, _, removed, _, _ in expected)
    assert to_multiset(queries.repeated_passages(spark, small_folder), "*") == expected


def test_removes_only_passages_of_at_least_50_bytes(spark):
    passage = generate_text(1, 40)[:50]
    rows = make_documents(
        [
            passage[:30],
            passage[30:],
            f"({passage})",
            f"[{passage[:49]}]",
            f"<{passage}{passage}>",
        ]
    )
    assert {
        doc_id: spans for doc_id, _, spans, _ in run_suffix_dedup(spark, rows) if spans
    } == {4: ((1, 101),)}


@pytest.mark.parametrize(
    ("window", "frequent_anchor"), [(1, 5000), (9, 5000), (12, 2), (13, 30)]
)
def test_repetitive_texts_match_brute_force(spark, window, frequent_anchor):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\x00é", [6, 3, 1], k=rng.randrange(400)))
        for _ in range(120)
    ]
    rows = [make_document(rng.randrange(90), text) for text in texts]
    assert run_suffix_dedup(
        spark, rows, min_bytes=window, frequent_anchor=frequent_anchor
    ) == brute_force(rows, window)


def test_edge_case_documents(spark, as_on_a_cluster, small_batches):
    rows = [
        *make_edge_case_documents(),
        make_document(30, generate_text(4, 40_000)[999:]),
        make_document(31, "y" + "x" * 700),
    ]
    assert run_suffix_dedup(spark, rows) == brute_force(rows)


def test_reuses_text_shuffle_for_joined_input(spark):
    docs_df = make_documents_df(spark, make_documents([generate_text(1, 40)] * 3)).join(
        spark.range(2).toDF("doc_id"), "doc_id"
    )
    result_df = remove_duplicate_passages(docs_df)
    assert sorted((row.doc_id, len(row.spans)) for row in result_df.collect()) == [
        (0, 0),
        (1, 1),
    ]
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_empty_input(spark):
    assert not run_suffix_dedup(spark, [])
