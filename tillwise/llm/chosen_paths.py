"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is represented by a MinHash sketch, and the fraction of matching tokens estimates Jaccard similarity. A run
starts with all sets in one bucket and splits it recursively: each bucket samples its own sketch positions, and sets
that match at those positions go to the same child bucket. Small buckets are compared by brute force, as are large
buckets of mostly similar sets, since no split would shrink them. Runs repeat until the target recall is reached.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.frames.small import union_by_name
from tillwise.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    chunk_slices,
    run_bounds,
    mix_hash64,
)
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.components import local_connected_components
from tillwise.llm.documents import map_batches
from tillwise.llm.workspace import workspace

SKETCH_SIZE = 128

# Stop splitting a large bucket once its mean similarity reaches this fraction of the threshold.
_DENSE_SHARE = 0.75
_DENSITY_POSITIONS = 32

# Depth assumed when estimating the initial number of runs. More runs are added if the actual depth is greater.
_USUAL_DEPTH = 3

_CACHED_SHINGLES = 2**15


@dataclass(frozen=True)
class PathSearch:
    """Search parameters. A pair at `threshold` is found with probability `recall`, more similar pairs more often."""

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 250

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")

    @property
    def tokens_per_split(self) -> int:
        """Tokens sampled per split (at least 1), chosen so a pair at the threshold matches with probability >= 0.5."""
        return max(1, math.floor(math.log(0.5, self.threshold)))

    @property
    def branches(self) -> int:
        """Branching factor needed for a pair at the threshold to share one child bucket on average."""
        return math.ceil(self.threshold**-self.tokens_per_split)

    @property
    def least_shared(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. This cutoff uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._chance_of_sharing()), (1 - self.recall) / 10
            )
        )

    def recall_after(self, depths: list[int]) -> float:
        """Return a lower bound on the probability that runs of the given `depths` find a pair at the threshold."""
        collision_prob = (
            np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        ) ** self.tokens_per_split
        survival_probs = [np.ones(SKETCH_SIZE + 1)]
        while len(survival_probs) <= max(depths, default=0):
            survival_probs.append(
                1 - (1 - collision_prob * survival_probs[-1]) ** self.branches
            )
        detection_prob = 1 - np.prod(
            [1 - survival_probs[depth] for depth in depths], axis=0
        )
        return float(
            (self._chance_of_sharing() * detection_prob)[self.least_shared :].sum()
        )

    def _chance_of_sharing(self) -> np.ndarray:
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, k)) for k in match_counts]
        )
        return (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )


def compute_minhash_sketches(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute one row of 16-bit MinHash tokens for each non-empty set of `shingles`."""
    multipliers = mix_hash64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    offsets = lengths_to_offsets(lengths)
    min_hashes = np.empty((SKETCH_SIZE, len(lengths)), np.uint32)
    for chunk in chunk_slices(lengths, _CACHED_SHINGLES):
        keys = odd_hashes[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[chunk] - offsets[chunk.start]
        for position, multiplier in enumerate(multipliers):
            min_hashes[position, chunk] = np.minimum.reduceat(keys * multiplier, starts)
    return (min_hashes.T >> 1).astype(np.int16)


def candidate_clusters(sketches: DataFrame, search: PathSearch) -> DataFrame:
    """Find candidate clusters for exact comparison, as rows of `cluster`, `head` (its smallest node) and `node`."""
    leaves, depths, depth = [], [], _USUAL_DEPTH
    while search.recall_after(depths) < search.recall:
        num_runs = 1
        while search.recall_after(depths + [depth] * num_runs) < search.recall:
            num_runs += 1
        buckets, depth = _build_leaf_buckets(
            sketches, range(len(depths), len(depths) + num_runs), search
        )
        leaves.append(buckets)
        depths += [depth] * num_runs

    buckets = union_by_name(leaves)
    small_buckets = buckets.filter("dense IS NULL").select("bucket", "node", "sketch")
    matches = map_batches(
        small_buckets.repartition("bucket").sortWithinPartitions("bucket", "node"),
        partial(_compare_sketches, least_shared=search.least_shared),
        "bucket long, head long, node long",
    )
    members = matches.union(buckets.filter("dense").select(*matches.columns)).hint(
        "rebalance", "node"
    )
    return materialize(
        members.select(xxhash64("bucket", "head").alias("cluster"), "head", "node")
    )


def _build_leaf_buckets(
    sketches: DataFrame, run_ids: range, search: PathSearch
) -> tuple[DataFrame, int]:
    """Split the buckets of all runs together, level by level, and return the leaf buckets and the maximum depth."""
    bucket = col("bucket")
    paths = _split_buckets(
        sketches.select("node", "sketch", explode(lit(list(run_ids))).alias("bucket")),
        search,
    )
    # Most sets land in singleton buckets after the first split. Drop them to avoid shuffling their sketches.
    paths, _ = BloomFilter.of_repeats(paths, bucket).divide(paths, bucket)

    levels = []
    with workspace(sketches.sparkSession) as store:
        while True:
            flagged_df = join_lookup(
                paths, _find_large_buckets(paths, search), ["bucket"], "left"
            )
            level_df, num_pending = materialize_with_aggregates(
                flagged_df, count_if(~col("dense"))
            )
            levels.append(level_df.filter("dense IS NOT FALSE"))
            if not num_pending:
                return union_by_name(levels), len(levels)
            paths = _split_buckets(store(level_df.filter("NOT dense")), search)


def _find_large_buckets(paths: DataFrame, search: PathSearch) -> DataFrame:
    """Return the buckets larger than `search.small_bucket`, with their smallest node (`head`) and a `dense` flag."""
    # Equal tokens have the same parity and others agree at random, so squared mean parities estimate the similarity.
    parities = (
        f"pow(sum((sketch[{position}] & 1) * 2 - 1), 2)"
        for position in range(_DENSITY_POSITIONS)
    )
    similarity = expr(" + ".join(parities)) / count("*") ** 2 / _DENSITY_POSITIONS
    is_dense = (similarity >= _DENSE_SHARE * search.threshold).alias("dense")
    bucket_stats = paths.groupBy("bucket").agg(
        count("*").alias("sets"), F.min("node").alias("head"), is_dense
    )
    return bucket_stats.filter(col("sets") > search.small_bucket).drop("sets")


def _split_buckets(paths: DataFrame, search: PathSearch) -> DataFrame:
    position_hashes = (
        F.hash("bucket", "branch", lit(i)) for i in range(search.tokens_per_split)
    )
    child_bucket = xxhash64(
        "bucket",
        "branch",
        *(get("sketch", pmod(h, SKETCH_SIZE)) for h in position_hashes),
    )
    branched_df = paths.withColumn("branch", explode(lit(list(range(search.branches)))))
    return branched_df.select(child_bucket.alias("bucket"), "node", "sketch")


def _compare_sketches(
    batches: Iterable[pa.RecordBatch], least_shared: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each bucket and yield connected components rather than the matching pairs."""
    for batch in _rebatch_by_bucket(batches):
        buckets = batch["bucket"].to_numpy()
        nodes = batch["node"].to_numpy()
        sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), SKETCH_SIZE)
        offsets = run_bounds(buckets)
        bucket_ends = offsets[1:][sequence_indices(np.diff(offsets))]
        rows = np.arange(len(batch))
        pairs = []
        for gap in range(1, np.diff(offsets).max() + 1):
            rows = rows[rows + gap < bucket_ends[rows]]
            matches = rows[
                np.count_nonzero(sketches[rows] == sketches[rows + gap], axis=1)
                >= least_shared
            ]
            pairs.append([matches, matches + gap])
        labels = local_connected_components(len(batch), *np.hstack(pairs))
        members = pa.record_batch(
            {"bucket": buckets, "head": nodes[labels], "node": nodes}
        )
        yield members.filter(np.bincount(labels)[labels] > 1)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = run_bounds(combined["bucket"].to_numpy())[-2]
        if last_bucket_start:
            yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending
