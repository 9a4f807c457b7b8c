"""Tokenizer fertility metrics, which measure how well public vocabularies fit a batch of texts.

Each distinct word is tokenized once, as if preceded by a space, so layout and line breaks do not affect the metrics.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillwise.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from tillwise.llm.bpe import byte_pair_code
from tillwise.llm.words import Words

FERTILITY_SCHEMA = "n_tokens double, fallback_share double, token_entropy double"

# Entropy is computed over windows of this many tokens so that it does not grow with text length.
ENTROPY_WINDOW = 128


class _RankVocabulary:
    """A byte-level BPE vocabulary. Tokens that are not valid UTF-8 on their own count as byte fallback."""

    def __init__(self, content: bytes):
        self._code = byte_pair_code(content)
        tokens = self._code.tokens.to_pylist()
        self.is_fallback = np.array(
            [token.decode(errors="ignore").encode() != token for token in tokens]
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._code.encode(pc.binary_replace_slice(words, 0, 0, " "))


class _PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        ids = list(range(len(self._model)))
        self.is_fallback = np.logical_or(
            self._model.is_byte(ids), self._model.is_unknown(ids)
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._model.encode(
            words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
            map(len, id_lists), np.int64
        )


def measure_fertility(words: Words, vocabularies: Sequence[tuple[str, bytes]]) -> dict:
    """Compute the `FERTILITY_SCHEMA` columns, averaged over `vocabularies`, given as (file name, content) pairs."""
    metrics = []
    for name, content in vocabularies:
        vocabulary = _load(name, content)
        ids, lengths = words.expand(*vocabulary.encode(words.distinct))
        fallback_share = segment_sums(
            vocabulary.is_fallback[ids], lengths
        ) / np.maximum(lengths, 1)
        metrics.append((lengths, fallback_share, token_entropy(ids, lengths)))
    return dict(
        zip(("n_tokens", "fallback_share", "token_entropy"), np.mean(metrics, axis=0))
    )


def token_entropy(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's normalized entropy: 0 for a single repeated token, 1 if no token repeats within a window."""
    windows = -(-lengths // ENTROPY_WINDOW)
    sizes = np.minimum(
        lengths[sequence_indices(windows)] - concat_ranges(0, windows) * ENTROPY_WINDOW,
        ENTROPY_WINDOW,
    )
    token_mask = np.arange(ENTROPY_WINDOW) < sizes[:, None]
    padded_ids = np.full(token_mask.shape, np.iinfo(np.int32).max, np.int32)
    padded_ids[token_mask] = ids
    padded_ids.sort(axis=1)
    # Invert the bits of every other row so that runs of equal tokens cannot cross window boundaries.
    padded_ids[::2] = ~padded_ids[::2]
    runs = run_bounds(padded_ids[token_mask])

    counts = np.arange(ENTROPY_WINDOW + 1)
    n_log_n = counts * np.log2(np.maximum(counts, 1))
    redundant_bits = segment_sums(
        n_log_n[np.diff(runs)],
        np.diff(np.searchsorted(runs, lengths_to_offsets(lengths))),
    )
    return 1 - redundant_bits / np.maximum(segment_sums(n_log_n[sizes], windows), 1)


@lru_cache(maxsize=4)
def _load(name: str, content: bytes) -> _RankVocabulary | _PieceVocabulary:
    return (
        _RankVocabulary(content)
        if name.endswith(".tiktoken")
        else _PieceVocabulary(content)
    )
