"""Learn a lexicon of abusive terms, in any language, from labelled texts.

Each word is modelled as either an abusive term, which occurs almost only in toxic texts, or as independent of the
label. The labelled texts containing it give the log odds between the two hypotheses. Log odds are summed across
spelling variants, so that rare variants are detected as a group.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tillwise.frames.scratch import materialize_with_aggregates
from tillwise.llm.abuse_evidence import Term, tokenize_normalized, trie_of
from tillwise.llm.arrays import group_hashes, sequence_indices, mix_hash64
from tillwise.llm.documents import map_batches, text_slices
from tillwise.llm.levenshtein import MAX_TERM_LENGTH, MAX_EDITS

# Common English insults, treated as terms unless the labelled data contradicts it.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)

_TOXIC_SHARE_OF_A_TERM = 0.97
_EXPECTED_TERMS = 20
_SEED_ODDS = 4.0

# Minimum term lengths for one and two edits: the defaults, and the lower limits used when the labels support them.
_USUAL_LENGTHS, _LEAST_LENGTHS = (5, 8), (4, 6)

# Words are aggregated in bands of decreasing log odds. After the first band a posterior can only decrease, so
# rejected candidates can be pruned before they are compared with the many rare words in the later bands.
_ODDS_BANDS = (math.inf, 0, -300, -30, -math.inf)


def learn_lexicon(
    examples: DataFrame, toxic_rate: float, seeds: Sequence[str]
) -> tuple[Term, ...]:
    """Return likely terms among `seeds` and words associated with toxic texts, plus their harmless fuzzy matches."""
    words, vocab_size = materialize_with_aggregates(
        _word_odds(examples, toxic_rate), count("*")
    )
    candidates = words.filter(
        (col("odds") > 0) & length("word").between(2, MAX_TERM_LENGTH)
    )
    odds_by_term = {
        term: np.zeros(MAX_EDITS + 1)
        for term in sorted({*seeds, *_collect_distinct_words(candidates)})
    }

    def posterior_log_odds(term: str) -> float:
        prior = (
            _SEED_ODDS
            if term in seeds
            else -math.log(max(vocab_size / _EXPECTED_TERMS, 1))
        )
        return odds_by_term[term].cumsum().max() + prior

    for upper, lower in pairwise(_ODDS_BANDS):
        active_terms = list(odds_by_term)
        band = words.filter((col("odds") > lower) & (col("odds") <= upper))
        band_totals = (
            _match_spelling_variants(band, active_terms)
            .groupBy("term", "distance")
            .agg(F.round(F.sum("odds"), 6))
        )
        for term_idx, distance, odds in band_totals.collect():
            odds_by_term[active_terms[term_idx]][distance] += odds
        odds_by_term = {
            term: odds
            for term, odds in odds_by_term.items()
            if posterior_log_odds(term) > 0
        }

    terms = [
        Term(
            term,
            max(int(odds.cumsum().argmax()), _edits(term, _USUAL_LENGTHS)),
            1 / (1 + math.exp(-posterior_log_odds(term))),
        )
        for term, odds in odds_by_term.items()
    ]
    harmless = _collect_distinct_words(
        _match_spelling_variants(words.filter(col("odds") < 0), list(odds_by_term))
    ) - {*seeds}
    return *terms, *(
        Term(word, 0, 0.0) for word in sorted(harmless) if len(word) <= MAX_TERM_LENGTH
    )


def _collect_distinct_words(words: DataFrame) -> set[str]:
    return set(words.select("word").distinct().toArrow()["word"].to_pylist())


def _edits(term: str, min_lengths: tuple[int, int]) -> int:
    return sum(len(term) >= min_length for min_length in min_lengths)


def _word_odds(examples: DataFrame, toxic_rate: float) -> DataFrame:
    toxic_log_ratio = math.log(_TOXIC_SHARE_OF_A_TERM / toxic_rate)
    clean_log_ratio = math.log((1 - _TOXIC_SHARE_OF_A_TERM) / (1 - toxic_rate))

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens = tokenize_normalized(batch["text"])
            text_idx = sequence_indices(tokens.lengths)
            unique_idx = group_hashes(mix_hash64(text_idx << 32 | tokens.index)).example
            is_toxic = batch["toxic"].to_numpy(False)[text_idx[unique_idx]]
            counts = (
                np.bincount(
                    tokens.index[unique_idx[mask]], minlength=len(tokens.distinct)
                )
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [tokens.distinct, *counts], names=["word", "toxic", "clean"]
            )

    partial_counts = map_batches(
        examples, count_doc_frequencies, "word string, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        (F.sum("toxic") * toxic_log_ratio + F.sum("clean") * clean_log_ratio).alias(
            "odds"
        )
    )


def _match_spelling_variants(words: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the rows of `words` that fuzzy-match one of `terms`, with its index (`term`) and the edit `distance`."""
    candidates = tuple(Term(term, _edits(term, _LEAST_LENGTHS), 1) for term in terms)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, term_idx, distance = trie_of(candidates).search(batch["word"])
            yield batch.take(word_idx).append_column(
                "term", pa.array(term_idx)
            ).append_column("distance", pa.array(distance))

    # Repartition explicitly: the data is small but CPU-intensive to match, so Spark would use too few tasks.
    repartitioned = words.repartition(
        words.sparkSession.sparkContext.defaultParallelism, "word"
    )
    return map_batches(
        repartitioned, search, "word string, odds double, term long, distance long"
    )
