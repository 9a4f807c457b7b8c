"""Vocabulary-independent statistics for a batch of texts: symbol counts, repetition and dominant script."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillwise.llm.arrays import (
    code_points,
    group_hashes,
    sequence_indices,
    concat_ranges,
    mix_hash64,
    segment_sums,
    window_hashes,
)
from tillwise.llm.documents import WORD
from tillwise.llm.words import Words

TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Unicode scripts supported by script detection.
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Han Hiragana Katakana Hangul".split()
OTHER_SCRIPT = "Other"


def compute_text_stats(texts: pa.Array, words: Words) -> dict:
    """Compute the `TEXT_STATS_SCHEMA` columns from `texts` and their tokenized `words`."""
    chars, word_lengths = code_points(words.distinct)
    return {
        "n_words": words.lengths,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            segment_sums(np.isin(chars, list(map(ord, SYMBOLS))), word_lengths)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_scripts(words, chars, word_lengths),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines that contain a word and duplicate an earlier line of the same text."""
    parts = pc.split_pattern(texts, "\n")
    lines = Words.listed(parts.flatten(), parts.value_lengths().to_numpy())
    is_duplicate = pc.match_substring_regex(lines.distinct, WORD[:-1]).to_numpy(
        zero_copy_only=False
    )[lines.index]
    is_duplicate[
        group_hashes(
            mix_hash64(sequence_indices(lines.lengths) << 32 | lines.index)
        ).example
    ] = False
    return segment_sums(is_duplicate, lines.lengths)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in the same text."""
    starts = concat_ranges(
        np.cumsum(words.lengths) - words.lengths,
        np.maximum(words.lengths - REPEAT_WINDOW + 1, 0),
    )
    ngrams = group_hashes(
        window_hashes(
            mix_hash64(sequence_indices(words.lengths) << 32 | words.index),
            REPEAT_WINDOW,
        )[starts]
    )
    repeat_starts = starts[ngrams.spread(ngrams.sizes > 1)]
    is_covered = np.zeros(len(words.index), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return segment_sums(is_covered, words.lengths)


def _detect_dominant_scripts(
    words: Words, chars: np.ndarray, word_lengths: np.ndarray
) -> pa.Array:
    """Return the most frequent Unicode script among the letters of each text."""
    script_ids = _build_script_lookup()[chars]
    dominant_ids = np.zeros(len(words.lengths), np.int64)
    max_counts = np.zeros(len(words.lengths), np.int64)
    for script_id in np.flatnonzero(np.bincount(script_ids[script_ids >= 0])):
        counts = words.total(segment_sums(script_ids == script_id, word_lengths))
        dominant_ids = np.where(counts > max_counts, script_id, dominant_ids)
        max_counts = np.maximum(counts, max_counts)
    return pa.array([OTHER_SCRIPT, *SCRIPTS]).take(dominant_ids)


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each code point to its 1-based index in `SCRIPTS`, 0 for other letters, or -1 for anything else."""
    lookup = np.full(0x110000, -1, np.int8)
    all_chars = (
        np.arange(len(lookup), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="surrogatepass")
    )
    for script_id, pattern in enumerate(
        [r"\p{L}", *(rf"\p{{Script={script}}}" for script in SCRIPTS)]
    ):
        for match in regex.finditer(f"{pattern}+", all_chars):
            lookup[match.start() : match.end()] = script_id
    return lookup
