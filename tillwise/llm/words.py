"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillwise.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_hashes,
    window_hashes,
)


class Words(NamedTuple):
    """Tokenized texts: the `distinct` words, each token's `index` into them, and the texts' `lengths` in words."""

    distinct: pa.Array
    index: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts` on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        words = cls.listed(parts.flatten(), parts.value_lengths().to_numpy())
        is_nonempty = words.index != pc.index(words.distinct, "").as_py()
        return cls(
            words.distinct,
            words.index[is_nonempty],
            segment_sums(is_nonempty, words.lengths),
        )

    @classmethod
    def listed(cls, words: pa.Array, lengths: np.ndarray) -> "Words":
        """Dictionary-encode texts that are already tokenized."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, given per distinct word, over the tokens of each text."""
        return segment_sums(word_values[self.index], self.lengths)

    def expand(
        self, values: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each distinct word with its sequence of `values`; return the flattened values and per-text lengths."""
        token_lengths = lengths[self.index]
        return values[
            concat_ranges(lengths_to_offsets(lengths)[self.index], token_lengths)
        ], segment_sums(token_lengths, self.lengths)

    def split(self, pattern: regex.Pattern) -> "Words":
        """Replace each word with its matches of `pattern`. Invalid UTF-8 bytes are decoded as U+FFFD."""
        matches = [
            pattern.findall(word.decode(errors="replace"))
            for word in as_bytes(self.distinct)
        ]
        counts = np.fromiter(map(len, matches), np.int64, len(matches))
        parts = Words.listed(
            pa.array(list(chain.from_iterable(matches)), pa.string()), counts
        )
        return Words(parts.distinct, *self.expand(parts.index, counts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and the count per text. A shorter text yields one shingle."""
        padded_lengths = np.maximum(self.lengths, width)
        offsets = lengths_to_offsets(padded_lengths)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.lengths)] = text_hashes(
            self.distinct
        )[self.index]
        counts = padded_lengths - width + 1
        return (
            window_hashes(padded_hashes, width)[concat_ranges(offsets[:-1], counts)],
            counts,
        )
