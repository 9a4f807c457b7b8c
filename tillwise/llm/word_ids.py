"""Build a sharded vocabulary of any size and encode blocks of documents as word ids.

Tokens are ASCII-lowercased words followed by one end-of-text token. That token is the empty string, which never occurs
as a word; as a context it marks the start of a text. Frequent words get small ids, which pack into fewer bytes.
Blocks here have a `trains` column that flags whether a document is in the training set.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tillwise.llm import packets
from tillwise.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    group_hashes,
    text_hashes,
)
from tillwise.llm.documents import map_batches
from tillwise.llm.packets import Blocks, packet_schema, unpack
from tillwise.llm.words import Words

UNKNOWN = 0

_BLOCK_FIELDS = "doc_ids array<long>, trains binary, lengths binary, ids binary"


def split_blocks(blocks: Blocks, num_shards: int) -> DataFrame:
    """Tokenize the texts in a single pass. The result has two kinds of rows, so it must be materialized before use.

    Packet rows hold each block's distinct words and their training counts, sharded by word hash. One additional row
    holds the block itself, with each token encoded as a local index into those words instead of a global id.
    """

    def split_block(block: pa.Table) -> pa.Table:
        tokens = _tokenize_block(block)
        is_train = block["trains"].to_numpy()
        block_id = packets.get_destination(block)
        counts = np.bincount(
            tokens.index[np.repeat(is_train, tokens.lengths)],
            minlength=len(tokens.distinct),
        )
        word_packets, order = _pack_words(
            tokens.distinct, num_shards, block_id, count=counts
        )
        local_ids = np.empty_like(order)
        local_ids[order] = np.arange(len(order))
        cells = map(
            packets.as_cell, (is_train, tokens.lengths, local_ids[tokens.index])
        )
        doc_ids = pa.ListArray.from_arrays(
            [0, len(block)], block["doc_id"].combine_chunks()
        )
        block_row = pa.table(
            [[block_id], doc_ids, *cells],
            names=["to", "doc_ids", "trains", "lengths", "ids"],
        )
        return pa.concat_tables([word_packets, block_row], promote_options="default")

    return blocks.rows.groupBy("to").applyInArrow(
        split_block, f"{packet_schema('length', 'word', 'count')}, {_BLOCK_FIELDS}"
    )


def count_words(tokenized_df: DataFrame, num_shards: int) -> DataFrame:
    """Build the vocabulary: each training `word` as bytes, its `count` and a positive `id`.

    Ranking words within each shard and interleaving the shards approximates frequency order without a global sort.
    """

    def build_shard_vocabulary(shard: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            {"word": _unpack_words(shard), "count": unpack(shard, "count")}
        )
        counts = partial_counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = counts.rename_columns({"count_sum": "count"}).filter(
            pc.greater(counts["count_sum"], 0)
        )
        ranked = counts.sort_by([("count", "descending"), ("word", "ascending")])
        return ranked.append_column(
            "id",
            pa.array(
                np.arange(len(ranked)) * num_shards + packets.get_destination(shard) + 1
            ),
        )

    return _group_words_by_shard(tokenized_df).applyInArrow(
        build_shard_vocabulary, "word binary, count long, id long"
    )


def encode_blocks(
    tokenized_df: DataFrame, vocabulary_df: DataFrame, num_shards: int
) -> DataFrame:
    """Encode tokens as vocabulary ids: one row per block `to`, with `doc_ids` and packed `trains`, `lengths` and `ids`."""

    def pack_vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack_words(
                batch["word"], num_shards, 0, id=batch["id"].to_numpy()
            )[0].to_batches()

    entries = map_batches(
        vocabulary_df.select("word", "id"),
        pack_vocabulary,
        packet_schema("length", "word", "id"),
    )
    answers = (
        _group_words_by_shard(tokenized_df)
        .cogroup(entries.groupBy("to"))
        .applyInArrow(_lookup_word_ids, packet_schema("id"))
    )
    blocks = (
        tokenized_df.filter("word IS NULL")
        .select("to", "doc_ids", "trains", "lengths", "ids")
        .groupBy("to")
    )
    return blocks.cogroup(answers.groupBy("to")).applyInArrow(
        _remap_to_global_ids, f"to long, {_BLOCK_FIELDS}"
    )


def _group_words_by_shard(tokenized_df: DataFrame) -> GroupedData:
    return (
        tokenized_df.filter("word IS NOT NULL")
        .select("to", "sender", "records", "length", "word", "count")
        .groupBy("to")
    )


def _tokenize_block(block: pa.Table) -> Words:
    words = Words.of(pc.ascii_lower(block["text"].combine_chunks()))
    distinct = words.distinct
    eos_idx = pc.index(words.distinct, "").as_py()
    if eos_idx < 0:
        distinct, eos_idx = pa.concat_arrays([distinct, pa.array([""])]), len(distinct)
    return Words(
        distinct.cast(pa.binary()),
        np.insert(words.index, np.cumsum(words.lengths), eos_idx),
        words.lengths + 1,
    )


def _pack_words(
    words: pa.Array, num_shards: int, sender: int, **columns: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Shard words by hash and return the packets and the order in which the words were packed."""
    hashes = text_hashes(words)
    order = group_hashes(hashes).order
    columns = {
        "length": pc.binary_length(words).to_numpy().astype(np.int64),
        "word": words,
        **columns,
    }
    sorted_columns = {name: values.take(order) for name, values in columns.items()}
    return (
        packets.pack(
            packets.assign_shards(hashes[order], num_shards), sender, **sorted_columns
        ),
        order,
    )


def _unpack_words(word_packets: pa.Table) -> pa.Array:
    return unflatten_bytes(
        packets.unpack_text(word_packets, "word"),
        lengths_to_offsets(unpack(word_packets, "length")),
    )


def _lookup_word_ids(questions: pa.Table, entries: pa.Table) -> pa.Table:
    indices = (
        pc.index_in(_unpack_words(questions), _unpack_words(entries))
        .fill_null(-1)
        .to_numpy()
    )
    return packets.pack_responses(
        questions, id=np.append(unpack(entries, "id"), UNKNOWN)[indices]
    )


def _remap_to_global_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    global_ids = unpack(answers.sort_by("sender"), "id")[unpack(block, "ids")]
    return block.drop_columns("ids").append_column("ids", packets.as_cell(global_ids))
