"""Score a batch of texts for abusive language using context-weighted lexicon matches."""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillwise.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    run_bounds,
)
from tillwise.llm.levenshtein import LexiconTrie
from tillwise.llm.words import Words

EVIDENCE_SCHEMA = "n_tokens long, n_matches long, n_quoted long, evidence double"

# Maximum distance in tokens from a match to a context cue, and to each enclosing quotation mark.
CUE_WINDOW, QUOTE_WINDOW = 4, 40

# Match weight multipliers: per edit, inside a quotation, after a reporting word, and when targeted at someone.
EDIT_FACTOR = 0.7
QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.3
AIMED_FACTOR = 1.5

# Additional multipliers when the first letter differs. Short terms rhyme with many ordinary words, long ones with few.
FIRST_LETTER_FACTOR = 0.7
RHYME_FACTOR = 0.05
LONGEST_RHYME = 5

# Quotation marks, reported-speech cues and second-person pronouns in English, German, French and Spanish.
QUOTE_MARKS = '"“”„«»'
REPORTING_WORDS = """
    said says called calling wrote quoted word term insult slur
    sagte nannte schrieb wort dit traité écrit mot dijo llamó escribió palabra
""".split()
ADDRESSING_WORDS = "you your yourself dich dir dein toi vous tú usted eres".split()

# Byte translation table from leetspeak digits and symbols to letters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)

_TOKEN = regex.compile(
    rf"[@$]?[\p{{L}}\p{{M}}\p{{N}}]+(?:[@$!*]+[\p{{L}}\p{{M}}\p{{N}}]+)*|[{QUOTE_MARKS}]"
)


class Term(NamedTuple):
    """A lexicon entry. A weight of 0 allowlists a harmless word so that it is not fuzzy-matched to similar terms."""

    word: str
    edits: int
    weight: float


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize `texts` into words and quotation marks, lowercasing them and normalizing leetspeak."""
    tokens = Words.of(texts).split(_TOKEN)
    data, offsets = flatten_bytes(pc.utf8_lower(tokens.distinct))
    normalized = (
        unflatten_bytes(_LEETSPEAK_TABLE[data], offsets)
        .cast(pa.string())
        .dictionary_encode()
    )
    return Words(
        normalized.dictionary,
        normalized.indices.to_numpy()[tokens.index],
        tokens.lengths,
    )


def weigh_evidence(texts: pa.Array, lexicon: tuple[Term, ...]) -> dict:
    """Compute the `EVIDENCE_SCHEMA` columns, where `evidence` is the sum of the context-adjusted match weights."""
    tokens = tokenize_normalized(texts)
    weights = _weights(tokens.distinct, lexicon)
    matches = np.flatnonzero((weights > 0)[tokens.index])
    offsets = lengths_to_offsets(tokens.lengths)
    text_idx = np.searchsorted(offsets, matches, side="right") - 1
    starts = offsets[text_idx]
    ends = offsets[text_idx + 1]

    def find_positions(words: Sequence[str]) -> np.ndarray:
        return np.flatnonzero(
            pc.is_in(tokens.distinct, pa.array(list(words))).to_numpy(False)[
                tokens.index
            ]
        )

    def count_in_window(
        positions: np.ndarray, before: np.ndarray | int, after: int
    ) -> np.ndarray:
        window_start = np.maximum(matches - before, starts)
        window_end = np.minimum(matches + after + 1, ends)
        return np.searchsorted(positions, window_end) - np.searchsorted(
            positions, window_start
        )

    quotes = find_positions(QUOTE_MARKS)
    in_quote = count_in_window(quotes, matches, 0) % 2 == 1
    quoted = (
        in_quote
        & (count_in_window(quotes, QUOTE_WINDOW, 0) > 0)
        & (count_in_window(quotes, 0, QUOTE_WINDOW) > 0)
    )
    reported = count_in_window(find_positions(REPORTING_WORDS), CUE_WINDOW, 0) > 0
    targeted = (
        count_in_window(find_positions(ADDRESSING_WORDS), CUE_WINDOW, CUE_WINDOW) > 0
    ) & ~quoted
    multipliers = (
        QUOTED_FACTOR**quoted * REPORTED_FACTOR**reported * AIMED_FACTOR**targeted
    )
    return {
        "n_tokens": tokens.lengths,
        "n_matches": np.bincount(text_idx, minlength=len(texts)),
        "n_quoted": np.bincount(text_idx[quoted], minlength=len(texts)),
        "evidence": np.bincount(
            text_idx, weights[tokens.index[matches]] * multipliers, len(texts)
        ).astype(np.float64),
    }


@lru_cache(maxsize=2)
def trie_of(lexicon: tuple[Term, ...]) -> LexiconTrie:
    """Build the trie for `lexicon`, cached per worker."""
    return LexiconTrie(
        [term.word for term in lexicon], [term.edits for term in lexicon]
    )


def _weights(words: pa.Array, lexicon: tuple[Term, ...]) -> np.ndarray:
    """Weight each word by its best match, preferring the same first letter, then fewest edits, then highest weight."""
    word_idx, term_idx, distance = trie_of(lexicon).search(words)
    scores = (
        np.array([entry.weight for entry in lexicon])[term_idx] * EDIT_FACTOR**distance
    )
    terms = pa.array([entry.word for entry in lexicon], pa.string()).take(term_idx)
    mismatch = pc.not_equal(
        *(pc.utf8_slice_codeunits(x, 0, 1) for x in (words.take(word_idx), terms))
    ).to_numpy(False)
    scores *= (
        np.where(
            pc.utf8_length(terms).to_numpy() <= LONGEST_RHYME,
            RHYME_FACTOR,
            FIRST_LETTER_FACTOR,
        )
        ** mismatch
    )
    order = np.lexsort([-scores, distance, mismatch, word_idx])
    best_matches = order[run_bounds(word_idx[order])[:-1]]
    weights = np.zeros(len(words))
    weights[word_idx[best_matches]] = scores[best_matches]
    return weights
