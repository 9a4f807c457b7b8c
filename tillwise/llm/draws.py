"""Assign source blocks to the slots of a data mixture. Each shard is sampled independently and deterministically."""

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import sequence_indices, concat_ranges, mix_hash64

_FEISTEL_ROUNDS = 6
_DRAW_BATCHES = 32


class Schedule(NamedTuple):
    """A sampling schedule: the token count and token quota of each source, and the output block and shard sizes."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_size: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        """The number of shards; all but the last are full."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and number of tokens to take for each slot of `shard`.

        Each epoch reads the full blocks in its own random order, followed by the trailing partial block. The last
        block sampled from a source is truncated to meet its quota.
        """
        offsets, counts = self._source_counts(shard)
        source = sequence_indices(counts)
        size = self.sizes[source]
        quota = self.quotas[source]
        epoch, position = np.divmod(concat_ranges(offsets, counts), self._blocks(size))
        block = position.copy()
        is_full = position < size // self.block_size
        keys = mix_hash64(
            mix_hash64(mix_hash64(source) + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute(
            position[is_full], size[is_full] // self.block_size, keys[is_full]
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                len(source)
            ),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "wanted": np.minimum(
                self.block_size, quota - epoch * size - position * self.block_size
            ),
        }

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Count each source's slots before and within `shard` by bisecting the shard range with multinomial draws."""
        start, end, counts = 0, self.shards, self.draws
        offsets = np.zeros_like(counts)
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _multinomial(rng, (mid - start) * self.shard_blocks, counts)
            if shard < mid:
                end, counts = mid, left_counts
            else:
                start = mid
                counts = counts - left_counts
                offsets = offsets + left_counts
        return offsets, counts

    def _blocks(self, token_counts: np.ndarray) -> np.ndarray:
        return -(-token_counts // self.block_size)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)` without materializing the permutation.

    Uses a Feistel network over the next even power of two, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix_hash64(right ^ mix_hash64(keys[pending] + np.uint64(round_idx)))
                & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _multinomial(
    rng: np.random.Generator, num_draws: int, capacities: np.ndarray
) -> np.ndarray:
    """Allocate `num_draws` random draws to sources in proportion to remaining capacity, resampling any overflow.

    Small batches keep repeated bisection from accumulating more variance than a single multinomial draw per shard.
    """
    counts = np.zeros_like(capacities)
    while pending_draws := num_draws - counts.sum():
        remaining = capacities - counts
        batch_size = min(pending_draws, remaining.sum() // _DRAW_BATCHES + 1)
        counts += np.minimum(
            rng.multinomial(batch_size, remaining / remaining.sum()), remaining
        )
    return counts
