"""Byte-level BPE encoding and decoding using a public rank file. Token ids match the tiktoken library.

Rows are processed independently, without a shuffle, so duplicate rows and null ids are preserved.
Null or empty text produces no tokens. Special-token strings are encoded as ordinary text. New Unicode characters that
only one of `regex` and tiktoken classifies as letters may be split differently, but still decode losslessly.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tillwise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
)
from tillwise.llm.documents import doc_id, map_batches, map_texts, text
from tillwise.llm.merges import PairTable, merge_pieces
from tillwise.llm.vocabulary_files import broadcast_vocabulary
from tillwise.llm.words import Words

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used to train the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(docs: DataFrame, vocabulary: str = MULTILINGUAL_VOCABULARY) -> DataFrame:
    """Tokenize `docs`, returning one row per document with `doc_id` and `token_ids`."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        return {
            "token_ids": to_list_array(
                *byte_pair_code(vocab_broadcast.value).encode(texts)
            )
        }

    return map_texts(
        docs.select(doc_id(), text()), encode_batch, "token_ids array<int>"
    )


def decode(
    encoded_df: DataFrame, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Return `doc_id` and `decoded` bytes per row. Null `token_ids` give empty bytes; unknown ids raise an error."""
    vocab_broadcast = broadcast_vocabulary(encoded_df.sparkSession, vocabulary)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            data = byte_pair_code(vocab_broadcast.value).decode(
                ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": data})

    token_ids = coalesce("token_ids", array()).alias("token_ids")
    return map_batches(
        encoded_df.select(doc_id(), token_ids),
        decode_batches,
        "doc_id long, decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: str = MULTILINGUAL_VOCABULARY) -> DataFrame:
    """Encode and decode in a single pass, returning `doc_id`, `token_ids` and the `decoded` bytes."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def round_trip_batch(texts: pa.Array) -> dict:
        tokenizer = byte_pair_code(vocab_broadcast.value)
        ids, lengths = tokenizer.encode(texts)
        return {
            "token_ids": to_list_array(ids, lengths),
            "decoded": tokenizer.decode(ids, lengths),
        }

    return map_texts(
        docs.select(doc_id(), text()),
        round_trip_batch,
        "token_ids array<int>, decoded binary",
    )


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks of a vocabulary must count up from 0")
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._pairs = PairTable(ranks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the token count per text."""
        pieces = split_pieces(texts)
        return pieces.expand(*self.merge(pieces.distinct))

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to pre-tokenized `pieces`, returning flattened token ids and the token count per piece."""
        data, offsets = flatten_bytes(pieces)
        # A piece already in the vocabulary maps directly to its token, even if merging would not produce it.
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        lengths = np.where(vocab_ids < 0, np.diff(offsets), 1)
        ids = self._pairs.of_byte[data[concat_ranges(offsets[:-1], lengths)]]
        ids[lengths_to_offsets(lengths)[:-1][vocab_ids >= 0]] = vocab_ids[
            vocab_ids >= 0
        ]
        return merge_pieces(self._pairs, ids, lengths)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each sequence of token `ids` to bytes."""
        data, offsets = flatten_bytes(self.tokens.take(ids))
        return unflatten_bytes(data, offsets[lengths_to_offsets(lengths)])


@lru_cache(maxsize=4)
def byte_pair_code(rank_file: bytes) -> BytePairTokenizer:
    """Build the tokenizer for `rank_file`, cached per worker."""
    return BytePairTokenizer(rank_file)


def split_pieces(texts: pa.Array) -> Words:
    """Pre-tokenize `texts` with `SPLIT_PATTERN`.

    No match spans a visible ASCII character followed by a space, so the texts are split at those boundaries first
    and the regex runs only on the distinct segments.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return Words.listed(
        unflatten_bytes(data, splits), np.diff(np.searchsorted(splits, offsets))
    ).split(SPLIT_PATTERN)
