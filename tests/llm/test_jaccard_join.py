"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    to_multiset,
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
    extract_words,
)
from tillwise.llm import jaccard_tiles, queries
from tillwise.llm.chosen_paths import PathSearch
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import drop_near_duplicates, similarity_classes


def get_shingles(text: str | None) -> set[tuple]:
    words = extract_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force(rows: list[dict], threshold: float = 0.8) -> Counter:
    shingle_sets = [get_shingles(row["text"]) for row in rows]
    adjacency = [
        {
            index
            for index, other in enumerate(shingle_sets)
            if jaccard(shingles, other) >= threshold
        }
        for shingles in shingle_sets
    ]
    results = Counter()
    for row, neighbors in zip(rows, adjacency):
        component = neighbors
        while (
            reachable := set().union(*(adjacency[index] for index in component))
        ) != component:
            component = reachable
        class_id = min(
            {rows[index]["doc_id"] for index in component} - {None}, default=None
        )
        results[row["doc_id"], class_id, len(neighbors) - 1, len(component)] += 1
    return results


def make_word_sequence(label: int, start: int, end: int) -> str:
    return " ".join(f"{label}.{index}" for index in range(start, end))


def test_query_matches_brute_force(spark, medium_folder):
    assert to_multiset(
        queries.near_copy_classes(spark, medium_folder), "*"
    ) == brute_force(read_document_rows(medium_folder))


def test_links_pairs_at_threshold_but_not_below(spark):
    at_threshold = [
        make_word_sequence(label, 0, end) for label in range(300) for end in (104, 84)
    ]
    below_threshold = [
        make_word_sequence(label, 0, end)
        for label in range(300, 400)
        for end in (104, 83)
    ]
    link_counts = dict(
        similarity_classes(
            make_documents_df(spark, make_documents(at_threshold + below_threshold))
        )
        .select("doc_id", "n_links")
        .collect()
    )
    assert link_counts == {
        doc_id: int(doc_id < len(at_threshold)) for doc_id in range(800)
    }


def test_large_clusters_chains_and_shared_passages(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(jaccard_tiles, "CELL_TEXTS", 20)
    rng = random.Random(0)
    original_words = generate_text(0, 90).split()
    edited_texts = [
        " ".join("changed" if rng.random() < 0.012 else word for word in original_words)
        for _ in range(120)
    ]
    chained_texts = [
        make_word_sequence(0, start, start + 100) for start in range(0, 200, 8)
    ]
    shared_passage_texts = [
        f"{generate_text(1, 60)} {generate_text(seed, 50)}" for seed in range(100, 220)
    ]
    rows = make_documents(edited_texts + chained_texts + shared_passage_texts)
    docs = make_documents_df(spark, rows)
    expected = brute_force(rows)
    assert (
        to_multiset(similarity_classes(docs, search=PathSearch(small_bucket=16)), "*")
        == expected
    )
    assert to_multiset(drop_near_duplicates(docs), "doc_id") == Counter(
        {(class_id,) for _, class_id, _, _ in expected}
    )


def test_dense_cluster_is_compared_only_with_its_center(spark, monkeypatch):
    captured_tiles = []
    original_tiles = jaccard_tiles._tiles
    monkeypatch.setattr(
        jaccard_tiles,
        "_tiles",
        lambda *dfs: captured_tiles.append(original_tiles(*dfs)) or captured_tiles[-1],
    )
    docs = make_documents_df(
        spark,
        make_documents(
            f"{generate_text(0, 100)} visitor {index}" for index in range(3000)
        ),
    )
    assert to_multiset(similarity_classes(docs), "class_id", "n_links") == {
        (0, 2999): 3000
    }
    assert captured_tiles[0].isEmpty()


def test_custom_threshold(spark):
    rows = make_documents(
        make_word_sequence(label, start, start + 60)
        for label in range(20)
        for start in (0, label, 2 * label)
    )
    assert to_multiset(
        similarity_classes(make_documents_df(spark, rows), search=PathSearch(0.5)), "*"
    ) == brute_force(rows, 0.5)


def test_edge_case_documents(spark, monkeypatch, small_batches):
    monkeypatch.setattr(jaccard_tiles, "CELL_SHINGLES", 10_000)
    rows = [
        *make_edge_case_documents(),
        make_document(30, generate_text(4, 40_000)[5000:]),
        make_document(31, "two words"),
        make_document(32, "two"),
    ]
    docs = make_documents_df(spark, rows)
    expected = brute_force(rows)
    assert to_multiset(similarity_classes(docs), "*") == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 5, 6, 7, 8, 8, None, -(2**62), 31, 32)
    )


def test_empty_input(spark):
    assert similarity_classes(make_documents_df(spark, [])).count() == 0


def test_recall_decreases_with_search_depth():
    search = PathSearch()
    assert search.recall_after([]) == 0
    assert search.recall_after([1]) == pytest.approx(1 - (1 - 0.8**3) ** 2, abs=0.01)
    assert (
        search.recall_after([4] * 9)
        < search.recall_after([2] * 9)
        < search.recall_after([2] * 12)
        < 1
    )


def test_connected_components_of_long_chains(spark):
    edges = (
        spark.range(400).filter("id != 150").selectExpr("id AS node", "id + 1 AS other")
    )
    component_sizes = to_multiset(
        connected_components(edges).selectExpr("node <= 150", "component"), "*"
    )
    assert sorted(component_sizes.values()) == [151, 250]
