"""Shuffle small records in batches when there are too many for a Spark row each, such as one per corpus token.

A task packs all its records for a destination into one row, a packet, with a binary cell per column. Spark shuffles
the packets, and the receiving group decodes each column into one array. Responses are returned in request order, so
they need no join key. In the worst case a packet holds one record and costs about as much as an ordinary row.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillwise.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    run_bounds,
)
from tillwise.llm.documents import doc_id, doc_key, add_package_to_worker_path, text

BLOCK_BYTES = 8 * 2**20

# Process varints in chunks small enough for the temporary arrays to stay in the CPU cache and avoid page faults.
_VARINTS_PER_CHUNK = 2**14

# Varints are processed one four-byte word at a time: the payload bits per word, and the continuation bit mask.
_WORD_BITS, _MORE = 28, np.uint32(0x80808080)


class Blocks(NamedTuple):
    """Documents hash-partitioned into `count` blocks, identified by `to`, so recomputing a block is deterministic."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, *extra_columns: Column) -> "Blocks":
        """Partition `docs` into blocks of about `BLOCK_BYTES` of text, at least one per core, with `extra_columns`."""
        add_package_to_worker_path(docs.sparkSession)
        total_bytes = docs.agg(F.sum(octet_length(text()))).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64(doc_key()), lit(num_blocks)).alias("to")
        return cls(
            docs.select(block_id, doc_id(), text(), *extra_columns).repartition("to"),
            num_blocks,
        )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents by id and text, so the result is independent of arrival order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def get_destination(rows: pa.Table) -> int:
    """Return the id of the block or shard that received these rows."""
    return rows["to"][0].as_py()


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id, preserving hash order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def packet_schema(*columns: str) -> str:
    """Return the Spark schema for packets with the given payload columns."""
    return ", ".join(
        ["to long, sender long, records long", *(f"{name} binary" for name in columns)]
    )


def pack(to: np.ndarray, sender: int, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Encode records into packets. The records must already be grouped by their destination `to`.

    int64 columns are varint-encoded, and other NumPy arrays keep their fixed width. Arrow string columns store
    only their compressed bytes, so the string lengths must be sent in a separate column.
    """
    bounds = run_bounds(to)
    header = {
        "to": to[bounds[:-1]],
        "sender": np.full(len(bounds) - 1, sender),
        "records": np.diff(bounds),
    }
    return pa.table(
        header
        | {name: _encode_cells(values, bounds) for name, values in columns.items()}
    )


def unpack(
    packets: pa.Table | pa.RecordBatch, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Decode a numeric column for all records in `packets`."""
    data, _ = flatten_bytes(packets[column])
    return _from_varints(data) if dtype is np.int64 else data.view(dtype)


def unpack_text(packets: pa.Table, column: str) -> np.ndarray:
    """Decompress a text column into a single byte array."""
    cells = as_bytes(packets[column].combine_chunks())
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, cells)), np.uint8
    )


def get_senders(packets: pa.Table) -> np.ndarray:
    """Return the sender of each record."""
    return np.repeat(packets["sender"].to_numpy(), packets["records"].to_numpy())


def pack_responses(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Pack one response per request record. Sorting the received packets by `sender` restores request order."""
    return pack(
        get_senders(requests),
        get_destination(requests) if len(requests) else 0,
        **columns,
    )


def as_cell(values: np.ndarray) -> pa.Array:
    """Encode all `values` as a single binary cell that `unpack` can read."""
    return _encode_cells(values, np.array([0, len(values)]))


def _encode_cells(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    if isinstance(values, pa.Array):
        data, offsets = flatten_bytes(values)
        cells = as_bytes(unflatten_bytes(data, offsets[bounds]))
        return pa.array(
            list(map(zstandard.ZstdCompressor().compress, cells)), pa.binary()
        )
    if values.dtype != np.int64:
        return unflatten_bytes(
            np.ascontiguousarray(values).view(np.uint8), bounds * values.itemsize
        )
    return unflatten_bytes(*_to_varints(values, bounds))


def _to_varints(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as varints, returning the bytes and the byte offset of each value boundary in `bounds`.

    Each byte holds seven payload bits, least significant group first; the eighth is the continuation bit.
    """
    encoded_chunks = [np.zeros(0, np.uint8)]
    offsets = np.zeros(len(bounds), np.int64)
    bytes_written = 0
    for start in range(0, len(values), _VARINTS_PER_CHUNK):
        chunk = values[start : start + _VARINTS_PER_CHUNK]
        bounds_slice = slice(
            *np.searchsorted(bounds, [start, start + len(chunk)], side="right")
        )
        data, chunk_offsets = _encode_varint_chunk(
            chunk.view(np.uint64), bounds[bounds_slice] - start
        )
        offsets[bounds_slice] = bytes_written + chunk_offsets
        encoded_chunks.append(data)
        bytes_written += len(data)
    return np.concatenate(encoded_chunks), offsets


def _encode_varint_chunk(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words_per_value = math.ceil(int(values.max()).bit_length() / _WORD_BITS) or 1
    words = np.empty((len(values), words_per_value), "<u4")
    for word_index in range(words_per_value):
        bits = values.astype(np.uint32)
        bits = bits & 0x3FFF | bits << 2 & 0x3FFF0000
        bits += bits & 0x3F803F80
        higher_bits = bits >> 8 | bits >> 16 | bits >> 24
        if word_index + 1 < words_per_value:
            values = values >> _WORD_BITS
            higher_bits[values > 0] = ~_MORE
        # Adding 127 carries into the continuation bit of each byte that has higher-order bits set after it.
        words[:, word_index] = bits | (higher_bits + ~_MORE) & _MORE
    data = words.view(np.uint8).ravel()
    is_used = data != 0
    is_used[:: 4 * words_per_value] = True
    used_indices = np.flatnonzero(is_used)
    return data.take(used_indices), np.searchsorted(
        used_indices, bounds * 4 * words_per_value
    )


def _from_varints(data: np.ndarray) -> np.ndarray:
    words = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(3, np.uint8)]), strides=(1,)
    )
    # `values` starts as the offset of each varint's last byte and is overwritten in place with the decoded values.
    values, bytes_read = np.flatnonzero(data < 128), 0
    for start in range(0, len(values), _VARINTS_PER_CHUNK):
        ends = values[start : start + _VARINTS_PER_CHUNK]
        chunk = words[bytes_read : ends[-1] + 1].copy()
        ends[:] = _decode_varint_chunk(
            chunk, np.append(0, ends[:-1] + (1 - bytes_read))
        )
        bytes_read += len(chunk)
    return values


def _decode_varint_chunk(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints beginning at `starts`, given the four-byte word at every byte offset."""
    bits = words.take(starts)
    stop_bits = ~bits & _MORE
    bits &= stop_bits ^ (stop_bits - 1)
    bits = bits & 0x007F007F | bits >> 1 & 0x3F803F80
    values = bits & 0x3FFF | bits >> 2 & 0x0FFFC000
    if not stop_bits.all():
        values = values.astype(np.int64)
        incomplete = np.flatnonzero(stop_bits == 0)
        values[incomplete] |= (
            _decode_varint_chunk(words, starts[incomplete] + 4).astype(np.int64)
            << _WORD_BITS
        )
    return values
