"""Exact substring deduplication across documents, using suffix arrays and longest previous factors (LPF).

A suffix array of the whole corpus would be many times its size, so it is built in independent partitions. A window is
a substring of the minimum match length, and its anchor (minimizer) is the smallest hash of its half-length substrings.
Equal windows have equal anchors, and about a dozen adjacent windows share one, so they can be shuffled together as one
short piece of text.

1. Each block of documents requests the corpus-wide frequency of its anchors.
2. Pieces whose anchor occurs more than once are sent to that anchor's shard. Windows with a very frequent anchor are
   partitioned by content hash instead, to avoid skew from a very common passage.
3. Each shard sorts the suffixes of its pieces and returns the spans whose LPF reaches the minimum length.
4. Each block removes those spans. Hashes are only used for partitioning; all matches are found by comparing bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm import packets
from tillwise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    group_hashes,
    sequence_indices,
    concat_ranges,
    mix_hash64,
    segment_sums,
    text_hashes,
    window_hashes,
)
from tillwise.llm.documents import MAX_DOC_ID, cogroup
from tillwise.llm.packets import Blocks, packet_schema, unpack
from tillwise.llm.previous_factors import longest_previous_factors, padded_rows

_ALONE, _SHARED, _FREQUENT = range(3)

_CACHED_BYTES = 2**15

# Each shard builds many small suffix arrays, one at a time. An out-of-range index marks a piece that needs none.
_ARRAYS_PER_SHARD = 128
_NO_ARRAY = _ARRAYS_PER_SHARD


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = 50, frequent_anchor: int = 5000
) -> DataFrame:
    """Remove passages that occur in an earlier document.

    Returns one row per document: `doc_id`, `n_bytes`, the removed `spans` with `start` and `end`, and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in a document with a smaller id.
    This may split a UTF-8 character. `frequent_anchor` only affects partitioning, not the result.

    Null text is treated as empty. Duplicates within a document are kept, as are those between rows with the same id,
    since neither is earlier. Null ids sort last.
    """
    blocks = Blocks.of(docs)
    finder = _DuplicateSpanFinder(min_bytes, frequent_anchor, blocks.count)
    anchors_df = blocks.rows.groupBy("to").applyInArrow(
        lambda block: finder.ask(block), packet_schema("anchor", "count")
    )
    kinds_df = anchors_df.groupBy("to").applyInArrow(
        lambda requests: finder.classify(requests), packet_schema("kind")
    )
    pieces_df = cogroup(blocks.rows, kinds_df, "to").applyInArrow(
        lambda block, responses: finder.send_pieces(block, responses),
        packet_schema("start", "length", "behind", "position", "array", "piece"),
    )
    spans_df = pieces_df.groupBy("to").applyInArrow(
        lambda candidates: finder.match(candidates),
        packet_schema("start", "length", "behind"),
    )
    return cogroup(blocks.rows, spans_df, "to").applyInArrow(
        lambda block, matches: finder.cut(block, matches),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


class _Pieces(NamedTuple):
    """Byte ranges within a block, each with a partitioning hash (`route`).

    A nonzero `behind` is the distance in bytes back to an identical piece of the same document, whose match result
    is reused.
    """

    start: np.ndarray
    length: np.ndarray
    route: np.ndarray
    behind: np.ndarray

    def pick(self, selector: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[selector] for column in self))

    @staticmethod
    def joined(*parts: "_Pieces") -> "_Pieces":
        return _Pieces(*map(np.concatenate, zip(*parts)))


class _DuplicateSpanFinder(NamedTuple):
    window: int
    frequent_anchor: int
    shards: int

    def ask(self, block: pa.Table) -> pa.Table:
        hashes = self._pieces(*self._bytes(packets.sort_block(block))).route
        anchors = group_hashes(hashes)
        distinct = hashes[anchors.example]
        shard_ids = packets.assign_shards(distinct, self.shards)
        return packets.pack(
            shard_ids,
            packets.get_destination(block),
            anchor=distinct.astype(np.uint32),
            count=anchors.sizes,
        )

    def classify(self, requests: pa.Table) -> pa.Table:
        anchors = group_hashes(
            unpack(requests, "anchor", np.uint32).astype(np.uint64) << np.uint64(32)
        )
        totals = segment_sums(unpack(requests, "count")[anchors.order], anchors.sizes)
        kinds = np.select(
            [totals == 1, totals < self.frequent_anchor], [_ALONE, _SHARED], _FREQUENT
        )
        return packets.pack_responses(
            requests, kind=anchors.spread(kinds.astype(np.uint8))
        )

    def send_pieces(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Pack candidate pieces for their shards. Duplicates within the block carry no text and are echoed back."""
        block = packets.sort_block(block)
        data, bounds = self._bytes(block)
        doc_ids = block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        pieces = self._pieces(data, bounds)
        kinds = group_hashes(pieces.route).spread(
            unpack(responses.sort_by("sender"), "kind", np.uint8)
        )

        shared, shared_dups = _split_first_and_duplicate_spans(
            pieces.pick(kinds == _SHARED), data, bounds, doc_ids
        )
        frequent, frequent_dups = _split_first_and_duplicate_spans(
            pieces.pick(kinds == _FREQUENT), data, bounds, doc_ids
        )
        windows, window_dups = _split_first_and_duplicate_spans(
            self._single_windows(frequent, data), data, bounds, doc_ids
        )
        candidates = _Pieces.joined(
            shared, windows, shared_dups, frequent_dups, window_dups
        )
        order = np.argsort(candidates.route)
        candidates = candidates.pick(order)
        is_first = order < len(shared.start) + len(windows.start)
        array_ids = packets.assign_shards(
            candidates.route << np.uint64(32), _ARRAYS_PER_SHARD
        )
        return packets.pack(
            packets.assign_shards(candidates.route, self.shards),
            packets.get_destination(block),
            start=candidates.start,
            length=candidates.length,
            behind=candidates.behind,
            position=doc_ids[_text_index_at(candidates.start, bounds)],
            array=np.where(is_first, array_ids, _NO_ARRAY).astype(np.uint8),
            piece=_extract_byte_slices(
                data, candidates.start, candidates.length * is_first
            ),
        )

    def match(self, candidates: pa.Table) -> pa.Table:
        """Find the span of each piece that occurs in earlier documents. Its windows overlap, so there is at most one."""
        doc_ids = unpack(candidates, "position")
        lengths = unpack(candidates, "length")
        array_ids = unpack(candidates, "array", np.uint8)
        data = np.pad(packets.unpack_text(candidates, "piece"), (0, 2 * self.window))
        has_text = array_ids != _NO_ARRAY
        piece_offsets = lengths_to_offsets(lengths * has_text)
        starts = lengths * has_text
        ends = lengths * ~has_text
        for array_id in np.unique(array_ids[has_text]):
            members = np.flatnonzero(array_ids == array_id)
            window_counts = lengths[members] - self.window + 1
            piece_idx = members[sequence_indices(window_counts)]
            offset = concat_ranges(0, window_counts)
            factors = longest_previous_factors(
                data,
                piece_offsets[piece_idx] + offset,
                lengths[piece_idx] - offset,
                doc_ids[piece_idx],
                self.window,
            )
            matched = np.flatnonzero(factors)
            np.minimum.at(starts, piece_idx[matched], offset[matched])
            np.maximum.at(ends, piece_idx[matched], offset[matched] + factors[matched])
        has_match = ends > starts
        return packets.pack(
            packets.get_senders(candidates)[has_match],
            packets.get_destination(candidates),
            start=(unpack(candidates, "start") + starts)[has_match],
            length=(ends - starts)[has_match],
            behind=unpack(candidates, "behind")[has_match],
        )

    def cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        block = packets.sort_block(block)
        data, bounds = flatten_bytes(block["text"])
        starts, ends = self._covered(self._matched_windows(matches, len(data)), bounds)
        doc_idx = _text_index_at(starts, bounds)
        span_counts = np.bincount(doc_idx, minlength=len(block))
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        spans = pa.StructArray.from_arrays(
            [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
        )
        kept_bytes = unflatten_bytes(
            data[keep_mask],
            bounds - lengths_to_offsets(segment_sums(ends - starts, span_counts)),
        )
        columns = [
            block["doc_id"],
            np.diff(bounds),
            to_list_array(spans, span_counts),
            kept_bytes,
        ]
        return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    def _matched_windows(self, matches: pa.Table, num_bytes: int) -> np.ndarray:
        counts = unpack(matches, "length") - self.window + 1
        windows = concat_ranges(unpack(matches, "start"), counts)
        back_offsets = np.repeat(unpack(matches, "behind"), counts)
        is_matched = np.zeros(num_bytes, bool)
        is_matched[windows[back_offsets == 0]] = True
        # Two passes: a duplicate piece may refer back to a piece whose own windows are back-references.
        for _ in range(2):
            is_matched[windows] = is_matched[windows - back_offsets]
        return np.flatnonzero(is_matched)

    def _covered(
        self, windows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows within each text and return the start and end offsets."""
        is_gap = np.ones(len(windows) + 1, bool)
        is_gap[1:-1] = (np.diff(windows) > self.window) | (
            np.diff(_text_index_at(windows, bounds)) > 0
        )
        return windows[is_gap[:-1]], windows[is_gap[1:]] + self.window

    def _bytes(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(block["text"])
        return np.pad(data, (0, 2 * self.window)), bounds

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> _Pieces:
        """Group the windows within each text into consecutive runs that share an anchor."""
        gram_size = (self.window + 1) // 2
        grams_per_window = self.window - gram_size + 1
        start_limits = np.maximum(bounds[1:] - self.window + 1, bounds[:-1])
        is_edge = np.zeros(bounds[-1] + 1, bool)
        is_edge[bounds] = is_edge[start_limits] = is_edge[::_CACHED_BYTES] = True
        anchors = []
        for offset in range(0, len(is_edge), _CACHED_BYTES):
            edges = is_edge[offset : offset + _CACHED_BYTES]
            min_hashes = _sliding_window_min(
                window_hashes(
                    data[offset : offset + len(edges) + self.window - 1], gram_size
                ),
                grams_per_window,
            )
            edges[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[edges])
        edges = np.flatnonzero(is_edge)
        valid_runs = np.flatnonzero(
            edges[:-1] < start_limits[_text_index_at(edges[:-1], bounds)]
        )

        # Split runs longer than `grams_per_window` windows, which only occur in periodic text.
        pieces_per_run = -(-np.diff(edges)[valid_runs] // grams_per_window)
        run_idx = valid_runs[sequence_indices(pieces_per_run)]
        starts = edges[run_idx] + grams_per_window * concat_ranges(0, pieces_per_run)
        window_counts = np.minimum(edges[run_idx + 1] - starts, grams_per_window)
        return _Pieces(
            starts,
            window_counts + self.window - 1,
            mix_hash64(np.concatenate(anchors)[run_idx]),
            np.zeros_like(starts),
        )

    def _single_windows(self, pieces: _Pieces, data: np.ndarray) -> _Pieces:
        starts = concat_ranges(pieces.start, pieces.length - self.window + 1)
        lengths = np.full(len(starts), self.window)
        return _Pieces(
            starts,
            lengths,
            text_hashes(_extract_byte_slices(data, starts, lengths)),
            np.zeros_like(starts),
        )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_mins = _sliding_window_min(values, (width + 1) // 2)
    step = width // 2
    return np.minimum(half_mins[:-step], half_mins[step:])


def _text_index_at(offsets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, offsets, side="right") - 1


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    rows, valid_mask = padded_rows(data, starts, lengths)
    return unflatten_bytes(rows[valid_mask], lengths_to_offsets(lengths))


def _split_first_and_duplicate_spans(
    pieces: _Pieces, data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray
) -> list[_Pieces]:
    """Split a block's sorted pieces into first occurrences and duplicates. A duplicate in a later document is a match."""
    content_ids = (
        _extract_byte_slices(data, pieces.start, pieces.length)
        .dictionary_encode()
        .indices.to_numpy()
    )
    min_starts = np.full(len(content_ids), len(data))
    np.minimum.at(min_starts, content_ids, pieces.start)
    first_start = min_starts[content_ids]
    same_id = (
        doc_ids[_text_index_at(pieces.start, bounds)]
        == doc_ids[_text_index_at(first_start, bounds)]
    )
    duplicates = pieces._replace(
        route=mix_hash64(pieces.start), behind=(pieces.start - first_start) * same_id
    )
    return [
        pieces.pick(pieces.start == first_start),
        duplicates.pick(pieces.start > first_start),
    ]
