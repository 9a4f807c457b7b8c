"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import zlib
from collections import Counter
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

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
from tillwise.llm.levenshtein import LexiconTrie
from tillwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_char != right_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def score_texts(spark, model: ToxicityModel, *texts: str) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(
                make_documents_df(spark, make_documents(texts)), model
            ).collect()
        )
    ]


@pytest.fixture(scope="module")
def untrained(spark) -> ToxicityModel:
    return fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))


@settings(deadline=None, derandomize=True)
@given(
    strategies.dictionaries(
        strategies.text("abé", min_size=1, max_size=7), strategies.integers(0, 2)
    ),
    strategies.lists(strategies.text("abé字", max_size=8)),
)
def test_trie_search_matches_reference_edit_distance(max_edits, words):
    matches = LexiconTrie(list(max_edits), list(max_edits.values())).search(
        pa.array(words, pa.string())
    )
    assert sorted(matches.T.tolist()) == [
        [word_index, term_index, edit_distance(word, term)]
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(max_edits)
        if edit_distance(word, term) <= max_edits[term]
    ]


@pytest.mark.parametrize("term", ["a", "abcd", "abcdef", "abcdefgh", "abcdefghijk"])
@pytest.mark.parametrize("edits", [0, 1, 2])
def test_trie_search_allows_edits_at_any_position(term, edits):
    words = {term}
    for _ in range(edits):
        splits = [
            (word[:pos], word[pos + gap :])
            for word in words
            for pos in range(len(word) + 1)
            for gap in (0, 1)
        ]
        words = {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ("", "a", "字")
        }
    matched_indices, _, _ = LexiconTrie([term], [edits]).search(pa.array(sorted(words)))
    assert sorted(matched_indices) == list(range(len(words)))


def test_held_out_accuracy(spark, large_folder):
    rows = queries.toxicity_scores(spark, large_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predicted = {row.doc_id: row.predicted for row in rows if row.held_out}
    labels = [
        row
        for row in read_document_rows(large_folder, "labels")
        if row["doc_id"] in predicted
    ]

    confusion = Counter((row["toxic"], predicted[row["doc_id"]]) for row in labels)
    assert confusion[1, 1] >= max(100, 9 * confusion[1, 0], 50 * confusion[0, 1])
    # Some low-quality texts are labelled toxic but no longer contain an insult, so readable texts get a stricter threshold.
    readable_confusion = Counter(
        (row["toxic"], predicted[row["doc_id"]]) for row in labels if row["quality"]
    )
    assert readable_confusion[1, 1] >= 50 * (
        readable_confusion[1, 0] + readable_confusion[0, 1]
    )


def test_detects_misspelled_and_obfuscated_terms(spark, untrained):
    toxic_texts = (
        "You idiot!",
        "you idiiot",
        "You 1D10T.",
        "you m*ron",
        "such an imbesil, you",
    )
    assert min(score_texts(spark, untrained, *toxic_texts)) >= 0.7
    assert (
        max(
            score_texts(
                spark, untrained, "Boron is an element, you know.", "You are kind."
            )
        )
        < 0.1
    )


def test_first_letter_edit_matches_with_lower_score(spark, untrained):
    docs_df = make_documents_df(
        spark, make_documents(["ztupid", "tupid", "astupid", "ldiot", "*diot"])
    )
    assert [row.n_matches for row in score_toxicity(docs_df, untrained).collect()] == [
        1
    ] * 5
    inner_edit, first_letter_edit, short_term_edit, clean = score_texts(
        spark, untrained, "you stupyd", "you ztupid", "you ldiot", "you there"
    )
    assert inner_edit > first_letter_edit >= 0.7 > short_term_edit > clean


def test_training_distinguishes_lookalikes_from_misspellings(spark):
    endings = ["idiot"] * 15 + ["ldiot"] + ["dastard"] * 60
    docs_df = make_documents_df(
        spark,
        make_documents(
            f"{generate_text(seed, 60)} {ending}" for seed, ending in enumerate(endings)
        ),
    )
    model = fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id < 16)) for doc_id in range(len(endings))]
        ),
    )
    misspelled, lookalike, clean = score_texts(
        spark, model, "you ldiot", "you dastard", "you there"
    )
    assert misspelled >= 0.7 and lookalike == clean


def test_quoted_insults_score_lower_than_direct_insults(spark, untrained):
    filler = generate_text(0, 30)
    targeted, plain, reported, quoted, between_quotes = score_texts(
        spark,
        untrained,
        f"{filler} you are a stupid idiot",
        f"{filler} he is a stupid idiot",
        f"{filler} called him a stupid idiot",
        f"{filler} “a stupid idiot”",
        f'{filler} "so" stupid idiot "there"',
    )
    assert targeted > plain >= 0.7 > reported > quoted
    assert between_quotes >= 0.7


def test_learns_toxic_terms_and_benign_lookalikes(spark):
    toxic = [
        f"{generate_text(seed, 60)} grobnik {generate_text(seed + 500, 9)} grobnik"
        for seed in range(15)
    ]
    near_duplicates = [
        f"{generate_text(900, 200)} zebra grobnik {seed}" for seed in range(20)
    ]
    clean = [f"{generate_text(seed, 60)} idiom" for seed in range(100, 200)]
    rows = make_documents(toxic + near_duplicates + clean)
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(doc_id, int(doc_id < 35)) for doc_id in range(135)]),
    )
    misspelled, lookalike, cooccurring = score_texts(
        spark, model, "a grobnick", "an idiom", "a zebra"
    )
    assert misspelled >= 0.7 and max(lookalike, cooccurring) < 0.1


def test_lexicon_contains_all_terms_and_lookalikes(spark):
    rng = random.Random(0)
    terms = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(5100)]
    lookalikes = [f"{term}s" for term in terms]
    # Each spelling variant is too rare to be learned on its own.
    variants = ["grobnik", "grobnic", "grobnyk", "krobnik", "grobnick", "grobnok"]
    toxic = [
        " ".join([*rng.sample(terms, len(terms)), variant]) for variant in variants
    ]
    clean = [
        " ".join(rng.sample(lookalikes, len(terms))),
        *(generate_text(seed, 20) for seed in range(60)),
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))],
    )
    lexicon = fit_toxicity(
        make_documents_df(spark, make_documents(toxic + clean)), labels_df, seeds=()
    ).lexicon
    assert {term.word for term in lexicon if term.weight} == {*terms, *variants}
    assert {term.word for term in lexicon if not term.weight} == {*lookalikes}


def test_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(
            30, generate_text(4, 40_000) + " you stupid idiot, you moron" * 3
        ),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(
        spark,
        [
            (None, 1),
            (1, 0),
            (4, 0),
            (5, None),
            (30, 0),
            (30, 1),
            (99, 1),
            (7, 0),
            (7, 0),
        ],
    )
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df))
    predictions_df = scored_df.selectExpr(
        "doc_id", "score >= 0.7 AS toxic", "score BETWEEN 0 AND 1 AS in_range"
    )
    assert to_multiset(predictions_df, "*") == Counter(
        (row["doc_id"], row["doc_id"] == 30, True) for row in rows
    )


def test_empty_input(spark, untrained):
    assert score_toxicity(make_documents_df(spark, []), untrained).count() == 0
