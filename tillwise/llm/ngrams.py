"""Count and look up n-grams in blocks of word ids.

Each block sends each distinct n-gram once, to a shard determined by its hash. This limits skew: a frequent word or
phrase adds at most one record per block to a shard. Within a task, n-grams are identified by that 64-bit hash.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwise.frames.small import union_by_name
from tillwise.llm import packets
from tillwise.llm.arrays import (
    GOLDEN_RATIO,
    Groups,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    group_hashes,
    concat_ranges,
    segment_sums,
)
from tillwise.llm.documents import map_batches
from tillwise.llm.packets import packet_schema, unpack

# A block's role for an n-gram: the only block containing it, the first of several, or a later one.
ONLY, FIRST, LATER = range(3)

_NO_NGRAM = 0
_ROWS_PER_BATCH = 2**16

# Hash n-grams in chunks small enough for the temporary arrays to stay in the CPU cache.
_HASHES_PER_CHUNK = 2**14


class BlockNgrams:
    """The distinct n-grams of one order in a block, sorted by ascending hash.

    `ends` maps each n-gram to the last token of one of its occurrences. `places` maps each token to the index of the
    n-gram ending there, or -1 if there is none.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, order: int):
        groups, first_valid = _token_groups(ids, lengths, order)
        ngram_indices = np.arange(
            -first_valid, len(groups.sizes) - first_valid, dtype=np.int32
        )
        self.ends = groups.example[first_valid:]
        self.places = groups.spread(ngram_indices)
        self._ids, self._order = ids, order

    def send(
        self, sender: int, num_shards: int, selection: np.ndarray, **stats: np.ndarray
    ) -> pa.Table:
        """Pack the n-grams in `selection` and their `stats` into packets addressed to their shards."""
        words = get_ngram_word_ids(self._ids, self.ends[selection], self._order)
        return _pack_for_shards(
            words,
            sender,
            num_shards,
            **{name: values[selection] for name, values in stats.items()},
        )

    def at(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the value of the n-gram ending at each token position, or zero if none ends there."""
        return np.append(values, values.dtype.type(0)).take(self.places[positions])


def get_ngram_word_ids(
    ids: np.ndarray, ends: np.ndarray, order: int
) -> dict[str, np.ndarray]:
    """Return the word ids of the n-grams whose last tokens are at `ends`."""
    return {
        name: ids[ends - offset]
        for offset, name in zip(reversed(range(order)), word_columns(order))
    }


def word_columns(order: int) -> list[str]:
    """Return the names of the columns that hold an n-gram's word ids."""
    return [f"w{pos}" for pos in range(1, order + 1)]


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block without a shuffle."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            yield from func(block).to_batches(_ROWS_PER_BATCH)

    return map_batches(blocks, process_batches, schema)


def count_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return response packets with each n-gram's training `count<order>` and the block's `role<order>` for it."""

    def build_requests(block: pa.RecordBatch) -> pa.Table:
        ids = unpack(block, "ids")
        lengths = unpack(block, "lengths")
        groups, first_valid = _token_groups(ids, lengths, order)
        counts = _sum_group_counts(
            np.repeat(unpack(block, "trains", np.bool_), lengths), groups
        )[first_valid:]
        return _pack_for_shards(
            get_ngram_word_ids(ids, groups.example[first_valid:], order),
            packets.get_destination(block),
            num_shards,
            count=counts,
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        requests, groups = _group_shard_ngrams(requests, order)
        counts = groups.spread(_sum_group_counts(unpack(requests, "count"), groups))
        roles = np.full(len(counts), LATER, np.uint8)
        roles[groups.example] = np.where(groups.sizes > 1, FIRST, ONLY)
        return packets.pack_responses(
            requests, **{f"count{order}": counts, f"role{order}": roles}
        )

    requests_df = map_blocks(
        blocks.drop("doc_ids"),
        build_requests,
        packet_schema(*word_columns(order), "count"),
    )
    return requests_df.groupBy("to").applyInArrow(
        build_responses, packet_schema(f"count{order}", f"role{order}")
    )


def sum_partials(
    partials: DataFrame, orders: Sequence[int], value_columns: Sequence[str]
) -> DataFrame:
    """Sum the blocks' float64 `partials` per n-gram and return the totals in response packets, as `<name><order>`.

    Each input packet specifies its `order`, and its response is null for the other `orders`.
    Totals are returned only for records flagged as `wanted`, and `wanted<order>` echoes that mask.
    """
    output_columns = [
        f"{name}{order}" for order in orders for name in ("wanted", *value_columns)
    ]

    def build_responses(requests: pa.Table) -> pa.Table:
        order = requests["order"][0].as_py()
        requests, groups = _group_shard_ngrams(requests, order)
        is_requested = unpack(requests, "wanted", np.bool_)
        requested_indices = np.flatnonzero(is_requested)
        group_ids = groups.spread(np.arange(len(groups.sizes)))
        requested_groups = group_ids[requested_indices]
        bounds = np.searchsorted(
            requested_indices, lengths_to_offsets(requests["records"].to_numpy())
        )

        responses = packets.pack_responses(requests, **{f"wanted{order}": is_requested})
        for name in value_columns:
            totals = np.bincount(group_ids, unpack(requests, name, np.float64))[
                requested_groups
            ]
            cells = unflatten_bytes(totals.view(np.uint8), bounds * totals.itemsize)
            responses = responses.append_column(f"{name}{order}", cells)
        null_columns = dict.fromkeys(
            output_columns, pa.nulls(len(responses), pa.binary())
        )
        return pa.table(
            null_columns | dict(zip(responses.column_names, responses.columns))
        )

    return partials.groupBy("to", "order").applyInArrow(
        build_responses, packet_schema(*output_columns)
    )


def map_with_responses(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    func: Callable,
    schema: str,
    where: Column | str = "true",
) -> DataFrame:
    """Cogroup each block with its `responses` and apply `func` in the same task.

    The block gains one cell per response column, with the values in request order.
    `where` is a predicate on `to` that selects the blocks to process.
    """
    blocks = blocks.filter(where)
    if not responses:
        return map_blocks(blocks, func, schema)
    responses_df = union_by_name(responses).filter(where).drop("records")
    response_columns = responses_df.drop("to", "sender").columns

    def attach_responses(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by("sender")
        for name in response_columns:
            data, _ = flatten_bytes(block_responses[name].drop_null())
            block = block.append_column(
                name, unflatten_bytes(data, np.array([0, len(data)]))
            )
        return block

    cogrouped = blocks.groupBy("to").cogroup(responses_df.groupBy("to"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(attach_responses(block, block_responses)),
        schema,
    )


def look_up_ngrams(
    blocks: DataFrame,
    table: DataFrame,
    order: int,
    num_shards: int,
    dtypes: Mapping[str, type],
) -> DataFrame:
    """Return response packets with the `dtypes` columns of `table` for each block's distinct n-grams, 0 if missing."""
    key_columns = word_columns(order)

    def build_requests(block: pa.RecordBatch) -> pa.Table:
        ids = unpack(block, "ids")
        groups, first_valid = _token_groups(ids, unpack(block, "lengths"), order)
        return _pack_for_shards(
            get_ngram_word_ids(ids, groups.example[first_valid:], order),
            packets.get_destination(block),
            num_shards,
        )

    def pack_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy().astype(dtypes.get(name, np.int64))
                for name in batch.column_names
            }
            shard = packets.assign_shards(
                _hash_word_ids([columns[name] for name in key_columns]), num_shards
            )
            by_shard = np.argsort(shard)
            entries = packets.pack(
                shard[by_shard],
                0,
                **{name: values[by_shard] for name, values in columns.items()},
            )
            yield from entries.to_batches()

    def build_responses(requests: pa.Table, entries: pa.Table) -> pa.Table:
        request_hashes, entry_hashes = (
            _hash_word_ids([unpack(rows, name) for name in key_columns])
            for rows in (requests, entries)
        )
        by_hash = group_hashes(entry_hashes).order
        indices = np.append(by_hash, len(entry_hashes))[
            np.searchsorted(entry_hashes[by_hash], request_hashes)
        ]
        indices[np.append(entry_hashes, np.uint64(0))[indices] != request_hashes] = len(
            entry_hashes
        )
        results = {
            name: np.append(unpack(entries, name, dtype), dtype(0))[indices]
            for name, dtype in dtypes.items()
        }
        return packets.pack_responses(requests, **results)

    entries_df = map_batches(
        table.select(*key_columns, *dtypes),
        pack_entries,
        packet_schema(*key_columns, *dtypes),
    )
    requests_df = map_blocks(
        blocks.drop("doc_ids"), build_requests, packet_schema(*key_columns)
    )
    return (
        requests_df.groupBy("to")
        .cogroup(entries_df.groupBy("to"))
        .applyInArrow(build_responses, packet_schema(*dtypes))
    )


@cache
def _freeze_imports() -> None:
    """Exclude loaded libraries from the full garbage collection that a reused worker runs after every task."""
    gc.freeze()


def _pack_for_shards(
    words: Mapping[str, np.ndarray], sender: int, num_shards: int, **stats: np.ndarray
) -> pa.Table:
    """Pack n-grams into packets addressed to their shards. The n-grams must be sorted by ascending hash."""
    return packets.pack(
        packets.assign_shards(_hash_word_ids(list(words.values())), num_shards),
        sender,
        **words,
        **stats,
    )


def _token_groups(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[Groups, int]:
    """Group a block's tokens by the n-gram ending at each; also return the index of the first group with an n-gram."""
    hashes = _ngram_hashes(ids, lengths, order)
    groups = group_hashes(hashes)
    return groups, int(hashes[groups.example[0]] == _NO_NGRAM)


def _sum_group_counts(counts: np.ndarray, groups: Groups) -> np.ndarray:
    """Sum `counts` per group. Most groups have one member, so a single prefix sum is faster than per-group sums."""
    return np.diff(
        lengths_to_offsets(counts[groups.order])[lengths_to_offsets(groups.sizes)]
    )


def _group_shard_ngrams(requests: pa.Table, order: int) -> tuple[pa.Table, Groups]:
    """Sort a shard's packets by sender, so arrival order cannot affect results, and group their records by n-gram."""
    requests = requests.sort_by("sender")
    return requests, group_hashes(
        _hash_word_ids([unpack(requests, name) for name in word_columns(order)])
    )


def _ngram_hashes(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token.

    An n-gram extends back at most to the previous text's end token. The first text uses the block's last token.
    """
    padded = np.concatenate([np.repeat(ids[-1:], order - 1), ids])
    hashes = _hash_word_ids(
        [padded[offset : offset + len(ids)] for offset in range(order)]
    )
    hashes[
        concat_ranges(
            lengths_to_offsets(lengths)[:-1], lengths.clip(0, max(order - 2, 0))
        )
    ] = _NO_NGRAM
    return hashes


def _hash_word_ids(words: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(words[0]), np.uint64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        chunk = hashes[start : start + _HASHES_PER_CHUNK]
        for ids in words:
            chunk ^= chunk >> np.uint64(32)
            chunk += ids[start : start + _HASHES_PER_CHUNK].view(np.uint64)
            chunk *= GOLDEN_RATIO
    return hashes
