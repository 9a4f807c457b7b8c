"""Vectorised byte-pair encoding (BPE) merges over a batch of pieces.

Pieces of similar length are bucketed into a padded matrix of token ids. Each iteration merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column, and removes the rows with nothing left to merge.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np

from tillwise.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, concat_ranges

# Sentinel used both as the rank of an unmergeable pair and as the padding id.
NO_TOKEN = np.iinfo(np.int32).max

# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based algorithm.
MAX_MATRIX_WIDTH = 1024

_EMPTY_SLOT = -1


class PairTable:
    """An open-addressing hash table mapping two adjacent tokens to their merged token, whose id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.of_byte = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = len(self.pairs).bit_length() + 2
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, NO_TOKEN, np.int32)
        keys = np.fromiter(self.pairs, np.int64)
        merged_ids = np.fromiter(self.pairs.values(), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_TOKEN` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        collisions = self._taken_by_others(slots, keys)
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            collisions = collisions[
                self._taken_by_others(slots[collisions], keys[collisions])
            ]
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _taken_by_others(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))


def merge_pieces(
    table: PairTable, ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible merges to each piece, a sequence of token `ids`, and return the new ids and lengths."""
    ids = ids.copy()
    starts = lengths_to_offsets(lengths)[:-1]
    merged_lengths = lengths.copy()
    buckets = np.ceil(2 * np.log2(np.maximum(lengths, 1))) * (
        lengths <= MAX_MATRIX_WIDTH
    )
    for bucket in np.unique(buckets[buckets > 0]):
        pieces = np.flatnonzero(buckets == bucket)
        token_mask = np.arange(lengths[pieces].max() + 1) < lengths[pieces, None]
        matrix = np.full(token_mask.shape, NO_TOKEN, np.int32)
        matrix[token_mask] = ids[concat_ranges(starts[pieces], lengths[pieces])]
        for rows, merged in _merge_rows(table, matrix):
            finished_pieces = pieces[rows]
            is_token = merged != NO_TOKEN
            merged_lengths[finished_pieces] = is_token.sum(axis=1)
            ids[
                concat_ranges(starts[finished_pieces], merged_lengths[finished_pieces])
            ] = merged[is_token]
    for piece in np.flatnonzero(lengths > MAX_MATRIX_WIDTH):
        piece_view = ids[starts[piece] : starts[piece] + lengths[piece]]
        merged = _merge_long(table, piece_view.tolist())
        piece_view[: len(merged)], merged_lengths[piece] = merged, len(merged)
    return ids[concat_ranges(starts, merged_lengths)], merged_lengths


def _merge_rows(
    table: PairTable, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and token ids of rows as they finish merging. Every row must end in padding."""
    rows = np.arange(len(matrix))
    ranks = table.rank(matrix, np.roll(matrix, -1, axis=1))
    while len(rows):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), pos]
        active = merged != NO_TOKEN
        if not active.all():
            yield rows[~active], matrix[~active]
            rows = rows[active]
            matrix = matrix[active]
            ranks = ranks[active]
            pos = pos[active]
            merged = merged[active]
        prefix_mask = np.arange(matrix.shape[1] - 1) <= pos[:, None]
        matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
        ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
        row_indices = np.arange(len(rows))
        matrix[row_indices, pos] = merged
        ranks[row_indices, pos - 1] = table.rank(matrix[row_indices, pos - 1], merged)
        ranks[row_indices, pos] = table.rank(merged, matrix[row_indices, pos + 1])


def _merge_long(table: PairTable, piece: list[int]) -> list[int]:
    ids = [NO_TOKEN, *piece, NO_TOKEN]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids) - 1))

    def rank_at(pos: int) -> int:
        return table.pairs.get(ids[pos] << 32 | ids[next_pos[pos]], NO_TOKEN)

    heap = sorted(rank_at(pos) << 32 | pos for pos in range(len(ids) - 1))
    while heap[0] >> 32 != NO_TOKEN:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if rank == rank_at(pos):
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, rank_at(changed_pos) << 32 | changed_pos)
    return [token for token in ids if token != NO_TOKEN]
