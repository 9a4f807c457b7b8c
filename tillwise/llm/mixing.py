"""Mix sources to target weights by sampling fixed-length blocks. Each word counts as one token.

Each source's documents are concatenated in random order and split into fixed-length blocks. Every output shard
samples multinomial source counts, maps its slots to blocks through a pseudorandom permutation per source and epoch,
and is joined to those blocks by index. Document text is not shuffled until it is requested.

Null is treated as a separate source. Every row counts as a document, including duplicates; documents without words
are never sampled. The result depends only on the rows and the seed.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.frames.scratch import materialize
from tillwise.llm.documents import WORD, doc_id, doc_key, map_batches, text, row_struct
from tillwise.llm.draws import Schedule

# One row per source is collected and broadcast, so a table with more sources than this is rejected.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"


class Mixture(NamedTuple):
    """A sampling plan for a mixture of sources.

    `packed` holds each document's `start` offset within its source. `pieces` has one row per document span in a
    `slot` of a `shard`, with its zero-based `first_word` and its number of `words`.
    """

    docs: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, source-level `source_size` and `target`, `taken` and `source`."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("words").alias("taken")
        )
        return self.packed.join(sampled_counts, join_keys, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per training block: `shard`, `slot`, `source`, `doc_ids` and `tokens`."""
        words = self._with_rows().select(
            "source", "doc_key", "pieces", _extract_matches(WORD).alias("all_words")
        )
        pieces_with_tokens = transform(
            "pieces",
            lambda piece: piece.withField(
                "tokens", F.slice("all_words", piece.first_word + 1, piece.words)
            ),
        )
        sorted_pieces = array_sort(collect_list(struct("start", "doc_id", "tokens")))
        return (
            words.select("source", inline(pieces_with_tokens))
            .groupBy("shard", "slot", "source")
            .agg(
                sorted_pieces["doc_id"].alias("doc_ids"),
                flatten(sorted_pieces["tokens"]).alias("tokens"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per document and epoch in which it is sampled.

        A fully sampled document is unchanged. Otherwise `text` holds each sampled word and its trailing whitespace.
        """
        doc_epochs = self._with_rows().withColumn(
            "turn", explode(array_distinct("pieces.turn"))
        )
        pieces = F.filter("pieces", lambda piece: piece.turn == col("turn"))
        is_complete = aggregate(
            pieces, lit(0), lambda total, piece: total + piece.words
        ) == col("size")

        def concat_sampled_words(words: Column) -> Column:
            spans = transform(
                pieces, lambda piece: F.slice(words, piece.first_word + 1, piece.words)
            )
            return array_join(flatten(spans), "")

        # Wrap the words in an array so the regex is evaluated once per row rather than once per piece.
        excerpt = transform(
            array(_extract_matches(_WORD_AND_SPACE)), concat_sampled_words
        )[0]
        row = col("row").withField(
            "text", when(is_complete, col("row.text")).otherwise(excerpt)
        )
        return doc_epochs.select(row.alias("row")).select("row.*")

    def _with_rows(self) -> DataFrame:
        keys = [col("doc_key"), struct("source").alias("origin")]
        occurrence_key = struct("start", "epoch").alias("turn")
        pieces = collect_list(
            struct(
                "first_word",
                "words",
                occurrence_key,
                "start",
                "doc_id",
                "shard",
                "slot",
            )
        )
        doc_pieces = self.pieces.groupBy(*keys).agg(
            F.max("size").alias("size"), sort_array(pieces).alias("pieces")
        )
        rows = self.docs.select(row_struct(), doc_key(), _source()).select("row", *keys)
        unique_docs = rows.dropDuplicates(["doc_key", "origin"])
        return unique_docs.join(doc_pieces, ["doc_key", "origin"]).withColumn(
            "source", col("origin.source")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `share` times the word count of `docs`, with each source's target rounded to whole words.

    `weights` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the sources
    in code point order, null last. No word is sampled more than `max_epochs` times; any shortfall in a source is
    redistributed among the others.
    """
    word_count = regexp_count(text(), lit(WORD)).cast("long")
    doc_sizes = materialize(
        docs.select(doc_id(), doc_key(), _source(), word_count.alias("size"))
    )
    names, sizes = _source_sizes(doc_sizes)
    source_weights = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = capped_shares(
        share * sizes.sum(),
        np.fromiter(source_weights, float, len(names)),
        max_epochs * sizes,
    )
    sources = pa.table(
        [pa.array(names, pa.string()), np.arange(len(names)), sizes, targets],
        names=["name", "source_no", "source_size", "target"],
    )
    source_lookup = broadcast(docs.sparkSession.createDataFrame(sources))
    packed = materialize(
        _with_start_offsets(
            doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
                "name"
            ),
            seed,
        )
    )
    schedule = Schedule(
        sizes, np.rint(targets).astype(np.int64), block_size, shard_blocks, seed
    )
    return Mixture(docs, packed, _fill_slots(packed, schedule))


def capped_shares(total: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any amount that exceeds a cap."""
    if (weights < 0).any():
        raise ValueError("A weight cannot be negative")
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], uncapped[exceeds_cap] = caps[exceeds_cap], False
    return shares


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("row.text", lit(pattern), 0)


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    totals = materialize(doc_sizes.groupBy("source").agg(F.sum("size")))
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; put them into groups to weigh them"
        )
    sizes = dict(totals.collect())
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, np.array([sizes[name] for name in names], np.int64)


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's `start` offset: a prefix sum in hash order, computed within and then across hash buckets."""
    bucket_bits = (
        int(
            doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 3
    )
    rows = doc_sizes.withColumn("luck", xxhash64(lit(seed), "doc_key"))
    rows = rows.withColumn("band", shiftright("luck", 64 - bucket_bits))

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    bucket_keys = ["source_no", "band"]
    bucket_offsets = (
        rows.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            sum_preceding(Window.partitionBy("source_no").orderBy("band")).alias(
                "band_start"
            ),
        )
    )
    start = col("band_start") + sum_preceding(
        Window.partitionBy(*bucket_keys).orderBy("luck", "doc_key")
    )
    return rows.join(bucket_offsets, bucket_keys).select(
        *doc_sizes.columns, start.alias("start")
    )


def _fill_slots(packed: DataFrame, schedule: Schedule) -> DataFrame:
    def sample_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(schedule.slots(shard))
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    shards = packed.sparkSession.range(schedule.shards)
    slots = map_batches(
        shards,
        sample_slots,
        "shard long, slot long, source_no long, epoch long, block long, wanted long",
    )
    block_ids = expr(
        f"sequence(start div {schedule.block_size}, (start + size - 1) div {schedule.block_size})"
    )
    blocks = packed.filter("size > 0").withColumn("block", explode(block_ids))

    start = col("start")
    block_start = col("block") * schedule.block_size
    span_start = greatest(start, block_start)
    span_end = least(start + col("size"), block_start + col("wanted"))
    return (
        slots.join(blocks, ["source_no", "block"])
        .withColumns(
            {
                "first_word": (span_start - start).cast("int"),
                "words": (span_end - span_start).cast("int"),
            }
        )
        .filter("words > 0")
        .drop("wanted", "source_size", "target")
    )
