"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    read_document_rows,
    extract_words,
)
from tillwise.llm import queries
from tillwise.llm.draws import Schedule, permute
from tillwise.llm.mixing import capped_shares, mix_sources


def make_traceable_documents(
    sizes_by_source: dict[str | None, list[int]],
) -> list[dict]:
    """Build documents in which each word encodes its document ID and position."""
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        make_document(
            doc_id,
            "\n".join(f"{doc_id}:{position}" for position in range(size)),
            source=source,
        )
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


def test_capped_shares_redistributes_excess():
    assert capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([10, 50, 99, 99])
    ).tolist() == [10, 50, 40, 0]
    assert capped_shares(100, np.array([1.0, 1]), np.array([0, 30])).tolist() == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first.tolist() != second.tolist()


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    schedule = Schedule(
        np.array([90_000, 4_000]),
        np.array([30_000, 10_000]),
        block_size=1,
        shard_blocks=200,
        seed=3,
    )
    counts = np.array(
        [
            np.bincount(schedule.slots(shard)["source_no"])
            for shard in range(schedule.shards)
        ]
    )
    assert counts.sum(axis=0).tolist() == [30_000, 10_000]
    assert set(counts.sum(axis=1)) == {200}
    assert 0.7 < counts[:, 1].var() / (200 * 0.25 * 0.75) < 1.4


def test_query_meets_source_targets(spark, medium_folder):
    sizes = {
        row["doc_id"]: len(extract_words(row["text"]))
        for row in read_document_rows(medium_folder)
    }
    usage = queries.source_mixture(spark, medium_folder).toPandas()
    assert dict(zip(usage["doc_id"], usage["size"])) == sizes
    assert (usage["taken"] <= 3 * usage["size"]).all()

    source_totals = usage.groupby(["source", "source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert (source_totals["size"] == source_totals["source_size"]).all()
    assert ((source_totals["taken"] - source_totals["target"]).abs() <= 0.5).all()
    assert source_totals["target"].sum() == pytest.approx(sum(sizes.values()))
    target_per_weight = (
        source_totals["target"] / np.resize([5, 2, 1], len(source_totals))
    )[source_totals["target"] < 3 * source_totals["size"]]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


def test_word_counts_match_across_blocks_documents_and_usage(spark):
    rows = make_traceable_documents(
        {"big": [37] * 30, "small": [5, 0, 26], None: [90, 3], "unwanted": [40]}
    )
    weights = {"big": 1, "small": 5, None: 0.2}
    mixture = mix_sources(
        make_documents_df(spark, rows),
        weights,
        share=0.6,
        block_size=16,
        shard_blocks=8,
    )
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)

    assert Counter(block.source for block in blocks for _ in block.tokens) == {
        "big": 560,
        "small": 93,
        None: 112,
    }
    assert max(word_counts.values()) == 3
    assert sum(len(block.tokens) != 16 for block in blocks) == 5
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(slot, 8) for slot in range(len(blocks))
    ]
    assert (
        Counter(
            word
            for row in mixture.documents().collect()
            for word in extract_words(row.text)
        )
        == word_counts
    )
    word_counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert (
        Counter({row.doc_id: row.taken for row in mixture.usage().collect()})
        == word_counts_by_doc
    )


def test_sampling_depends_on_seed_not_partitioning(spark, settings):
    rows = make_traceable_documents({"a": [20] * 40, "b": [9] * 10})

    def collect_usage(num_partitions: int, seed: int) -> Counter:
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return to_multiset(
            mix_sources(
                make_documents_df(spark, rows, num_partitions),
                (1, 1),
                block_size=8,
                seed=seed,
            ).usage(),
            "*",
        )

    assert (
        collect_usage(1, seed=0) == collect_usage(7, seed=0) != collect_usage(7, seed=1)
    )


def test_edge_case_documents(spark):
    rows = make_edge_case_documents()
    docs = make_documents_df(spark, rows)
    mixture = mix_sources(docs, (5, 2, 1))
    usage = mixture.usage().collect()
    mixed_df = mixture.documents()
    assert Counter((row.doc_id, row["size"]) for row in usage) == Counter(
        (row["doc_id"], len(extract_words(row["text"]))) for row in rows
    )
    assert all(row.taken == 3 * row["size"] for row in usage if row.source != "books")

    assert mixed_df.columns == docs.columns
    word_counts_by_source = defaultdict(int)
    for row in mixed_df.collect():
        word_counts_by_source[row.source] += len(extract_words(row.text))
    assert word_counts_by_source == {row.source: round(row.target) for row in usage}


@pytest.mark.parametrize("rows", [[], [make_document(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    mixture = mix_sources(make_documents_df(spark, rows), (5, 2, 1))
    assert [row.taken for row in mixture.usage().collect()] == [0] * len(rows)
    assert mixture.documents().count() == 0
