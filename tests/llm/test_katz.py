"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
    extract_words,
)
from tests.test_volumes import profile_action
from tillwise.llm import katz, packets, queries
from tillwise.llm.katz import (
    KatzModel,
    KatzSettings,
    good_turing_discounts,
    score_katz,
    train_and_score,
    train_katz,
)

START, END = ("start",), ("end",)


def tokenize(text: str | None) -> list:
    return [*extract_words(ascii_lower(text or "")), END]


def build_reference_scorer(texts: list[str | None], order: int, least_count: int):
    """Train a reference model on `texts` and return a function that computes a text's log10 probability."""
    counts_by_context = defaultdict(Counter)
    for tokens in ([START, *tokenize(text)] for text in texts):
        for position in range(1, len(tokens)):
            for start in range(max(position - order + 1, 0), position + 1):
                counts_by_context[tuple(tokens[start:position])][tokens[position]] += 1
    count_of_counts = Counter(
        (len(context), count)
        for context, counts in counts_by_context.items()
        for count in counts.values()
    )
    discounts = [
        good_turing_discounts([count_of_counts[length, count] for count in range(1, 7)])
        for length in range(order)
    ]

    @cache
    def get_probs_and_backoff(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        min_count = least_count if context else 1
        discount = discounts[len(context)]
        discounted_counts = {
            word: count * discount[min(count, 6)]
            for word, count in counts.items()
            if count >= min_count
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        lower_order_mass = (
            1 - sum(get_probability(word, context[1:]) for word in discounted_counts)
            if context
            else 1
        )
        return {word: count / total for word, count in discounted_counts.items()}, (
            1 - sum(discounted_counts.values()) / total
        ) / lower_order_mass

    def get_probability(word, context: tuple) -> float:
        probs, alpha = get_probs_and_backoff(context)
        return (
            probs[word]
            if word in probs
            else alpha * (get_probability(word, context[1:]) if context else 1)
        )

    def score(text: str | None) -> float:
        tokens = [START, *tokenize(text)]
        contexts = (
            tuple(tokens[max(position - order + 1, 0) : position])
            for position in range(1, len(tokens))
        )
        return sum(map(math.log10, map(get_probability, tokens[1:], contexts)))

    return score


def test_good_turing_discounts():
    assert good_turing_discounts([100, 30, 10]) == pytest.approx([1, 3 / 7, 2 / 7, 1])
    assert (
        good_turing_discounts([0, 0, 0])
        == good_turing_discounts([1, 5, 9])
        == [1, 1, 1, 1]
    )


@settings(deadline=None, derandomize=True)
@given(strategies.lists(strategies.integers(-(2**63), 2**63 - 1)))
def test_packets_round_trip_int64_values(values):
    numbers = np.array(values, np.int64)
    packed = packets.pack(np.arange(len(numbers)) // 3, 0, number=numbers)
    assert packets.unpack(packed, "number").tolist() == values
    assert packets.unpack(packed[1:], "number").tolist() == values[3:]


@pytest.mark.parametrize("records", [1, 1000, 2**14, 10**6])
@pytest.mark.parametrize("bits", [7, 8, 16, 32, 64])
def test_large_column_packets_unpack_independently(records, bits):
    rng = np.random.default_rng(bits)
    shifts = rng.integers(64 - bits, 64, 3 * 2**14, dtype=np.uint64)
    numbers = (rng.integers(2**64, size=len(shifts), dtype=np.uint64) >> shifts).view(
        np.int64
    )
    packed = packets.pack(np.arange(len(numbers)) // records, 0, number=numbers)
    assert np.array_equal(packets.unpack(packed, "number"), numbers)
    assert np.array_equal(
        packets.unpack(packed[1:2], "number"), numbers[records : 2 * records]
    )


def test_query_matches_reference_scorer(spark, small_folder):
    texts = {row["doc_id"]: row["text"] for row in read_document_rows(small_folder)}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    score = build_reference_scorer(list(train_texts.values()), order=3, least_count=1)
    total = counts.total()

    rows = queries.language_model_scores(spark, small_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        laplace_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(laplace_score, rel=1e-12)
        assert row.score == pytest.approx(score(texts[row.doc_id]), rel=1e-7)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    "chosen, least_count",
    [(KatzSettings(), 1), (KatzSettings(keep_singletons=False), 2)],
)
def test_singleton_ngrams_are_pruned_only_when_configured(
    spark, tmp_path, chosen, least_count
):
    texts = ["a b c", "a b d", "e f"]
    docs = make_documents_df(spark, make_documents(texts))
    model = train_katz(docs, str(tmp_path / "model"), chosen)
    assert model.entries == {1: [7, 9, 7], 2: [7, 2, 1]}[least_count]
    score = build_reference_scorer(texts, order=3, least_count=least_count)
    assert [
        row.score for row in sorted(score_katz(docs, model).collect())
    ] == pytest.approx(list(map(score, texts)))


def test_saved_probabilities_sum_to_one_for_every_context(spark, tmp_path):
    texts = [
        *(generate_text(seed, 30, vocabulary=150) for seed in range(20)),
        *["always the same"] * 9,
    ]
    train_katz(
        make_documents_df(spark, make_documents(texts)),
        str(tmp_path / "model"),
        KatzSettings(keep_singletons=True),
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))
    ngram_table = {
        row[:order]: row.asDict()
        for order in (1, 2, 3)
        for row in model.ngrams(spark, order).collect()
    }
    ngram_table[()] = {"count": model.tokens, "reserve": model.reserve}

    def get_probability(ngram: tuple) -> float:
        context = ngram_table.get(ngram[:-1], {"log_backoff": 0})
        if ngram in ngram_table:
            count = ngram_table[ngram]["count"]
            return (
                model.discounts[len(ngram) - 1][min(count, 6)]
                * count
                / (context["count"] + context["reserve"])
            )
        oov_probability = 1 - model.kept / (model.tokens + model.reserve)
        return (
            10 ** context["log_backoff"] * get_probability(ngram[1:])
            if ngram[:-1]
            else oov_probability
        )

    word_ids = [0, *(row.id for row in model.vocabulary(spark).collect())]
    assert (
        any(entry.get("reserve") for entry in ngram_table.values())
        and min(map(min, model.discounts)) < 0.5
    )
    for context in (ngram for ngram in ngram_table if len(ngram) < 3):
        assert sum(
            get_probability((*context, word_id)) for word_id in word_ids
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "chosen",
    [KatzSettings(), KatzSettings(order=1), KatzSettings(keep_singletons=False)],
)
def test_train_and_score_limits_shuffled_rows_and_matches_saved_model(
    spark, tmp_path, chosen
):
    num_docs, words_per_doc = 60, 1000
    docs = make_documents_df(
        spark,
        make_documents(
            [
                generate_text(seed, words_per_doc, vocabulary=3000)
                for seed in range(num_docs)
            ]
        ),
    )
    profile = profile_action(
        spark,
        lambda: train_and_score(
            docs, col("doc_id") % 4 > 0, str(tmp_path / "model"), chosen
        ),
    )
    model, scores = profile.result
    assert sorted(scores.collect()) == sorted(score_katz(docs, model).collect())
    assert [
        model.ngrams(spark, order + 1).count() for order in range(chosen.order)
    ] == model.entries
    assert profile.shuffled_rows < num_docs * words_per_doc / 10


def test_train_and_score_computes_backoff_weights_once_per_block(
    spark, tmp_path, monkeypatch
):
    init_calls = spark.sparkContext.accumulator(0)
    backoff_calls = spark.sparkContext.accumulator(0)

    class SpyBlock(katz._CountedBlock):
        def __init__(self, *args, **kwargs):
            init_calls.add(1)
            super().__init__(*args, **kwargs)

        def _backoff(self, order):
            backoff_calls.add(1)
            return super()._backoff(order)

    monkeypatch.setattr(katz, "_CountedBlock", SpyBlock)
    texts = [
        generate_text(seed, 20_000 if seed == 1 else 50, vocabulary=300)
        for seed in range(12)
    ]
    docs = make_documents_df(spark, make_documents(texts))
    model, scores = train_and_score(
        docs, col("doc_id") % 2 > 0, str(tmp_path / "model")
    )
    score = build_reference_scorer(texts[1::2], order=3, least_count=1)
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        list(map(score, texts)), rel=1e-7
    )
    num_blocks = packets.Blocks.of(docs).rows.select("to").distinct().count()
    assert (init_calls.value, backoff_calls.value) == (
        2 * num_blocks,
        (model.order - 1) * num_blocks,
    )


def test_edge_case_documents(spark, tmp_path, as_on_a_cluster, small_batches):
    rows = make_edge_case_documents()
    train_rows = [row for row in rows if row["doc_id"] != 8]
    model = train_katz(
        make_documents_df(spark, train_rows),
        str(tmp_path / "model"),
        KatzSettings(order=4, keep_singletons=True),
    )
    score = build_reference_scorer(
        [row["text"] for row in train_rows], order=4, least_count=1
    )
    expected = sorted(
        (str(row["doc_id"]), len(tokenize(row["text"])), score(row["text"]))
        for row in rows
    )
    scores = score_katz(make_documents_df(spark, rows), model).collect()
    actual = sorted((str(row.doc_id), row.n_tokens, row.score) for row in scores)
    assert actual == [(*row[:2], pytest.approx(row[2], rel=1e-6)) for row in expected]


def test_empty_input(spark, tmp_path):
    model = train_katz(
        make_documents_df(spark, []), str(tmp_path / "model"), KatzSettings(order=2)
    )
    assert score_katz(
        make_documents_df(spark, make_documents(["some words"])), model
    ).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert score_katz(make_documents_df(spark, []), model).count() == 0
