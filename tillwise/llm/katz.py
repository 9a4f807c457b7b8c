"""Distributed training and scoring of a Katz backoff language model (Katz, 1987).

    P(w | h) = d(c(hw)) * c(hw) / c(h)     if the n-gram hw is stored
             = alpha(h) * P(w | h')        otherwise, where h' is h without its first word

`d` is the Good-Turing discount, and `alpha(h)` normalizes the probabilities given `h` to sum to exactly 1. The mass
discounted from the unigrams goes to a single unknown word. A context with no leftover mass gets a pseudocount of one
in `reserve`, so no text has zero probability.

A null or empty text consists only of its end token. Duplicate rows are each counted and get the same score. A model
trained on empty input contains only the unknown word and scores every text as 0.

Within a text, an n-gram is adjacent to its context and to the lower-order n-gram it backs off to. Training therefore
sends the counts back to the text blocks and aggregates the backoff weights from there, avoiding joins between orders.
Each block computes its weights once, and that single pass produces both the model rows and the block's scores.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tillwise.frames.scratch import materialize, short_lived_shuffles
from tillwise.frames.small import union_by_name
from tillwise.llm.arrays import to_list_array, segment_sums
from tillwise.llm.ngrams import (
    LATER,
    ONLY,
    BlockNgrams,
    sum_partials,
    count_ngrams,
    look_up_ngrams,
    map_with_responses,
    map_blocks,
    word_columns,
    get_ngram_word_ids,
)
from tillwise.llm.packets import Blocks, get_destination, as_cell, packet_schema, unpack
from tillwise.llm.word_ids import UNKNOWN, count_words, encode_blocks, split_blocks
from tillwise.llm.workspace import stored, workspace
from tillwise.sources import files

_ENTRIES_PER_SHARD = 1_000_000

# Blocks are joined to their masses in this many waves, so a shuffled copy of all blocks is never on disk at once.
_NUM_WAVES = 3

# Summed discounted counts of a context's continuations: given the full context, and given it without its first word.
_MASS_COLUMNS = ("kept", "kept_below")

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_COUNT_OF_COUNTS_SCHEMA = "order long, times long, seen long, tokens long"

# Storage types of the per-n-gram statistics.
_STORAGE_DTYPES = {"count": np.int64, "reserve": np.int32, "log_backoff": np.float64}
_SQL_TYPES = {np.int64: "long", np.int32: "int", np.float64: "double"}

# Parquet v2 bit-packs ids and counts, which leaves far less data to compress.
_MODEL_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.size.statistics.enabled": False,
}

# Maps (order, statistic name, token positions in a block) to that statistic for the n-grams ending at those positions.
_StatLookup = Callable[[int, str, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a model stored in `folder` as a `vocabulary` table and an `ngrams` table partitioned by order.

    `discounts[n - 1][c]` is the discount factor for an n-gram with count `c`; the last entry applies to all higher
    counts. Unigram probabilities have the denominator `tokens + reserve`, and their discounted counts sum to `kept`.
    """

    folder: str
    tokens: int
    reserve: int
    kept: float
    entries: list[int]
    discounts: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a trained model from `folder`."""
        return cls(
            **json.loads(files.read_metadata_file(spark, f"{folder}/model.json"))
            | {"folder": folder}
        )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.entries)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read the vocabulary table: each `word` with its `count` and `id`."""
        return spark.read.parquet(f"{self.folder}/vocabulary")

    def ngrams(self, spark: SparkSession, order: int) -> DataFrame:
        """Read the n-grams of one order: word ids and `count`, plus `reserve` and log10(alpha) for contexts."""
        return spark.read.parquet(f"{self.folder}/ngrams/order={order}").filter(
            col("w1") != UNKNOWN
        )


class KatzSettings(NamedTuple):
    """Training settings: the maximum order, the count above which no discount applies, and singleton pruning.

    If `keep_singletons` is false, n-grams of two or more words that occur once are pruned and their mass goes to the
    backoff. Most n-grams are singletons, so a pruned model is far smaller, but it predicts much worse.
    """

    order: int = 3
    reliable_above: int = 5
    keep_singletons: bool = True


def train_katz(
    docs: DataFrame, folder: str, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Count all n-grams of `docs` and write the model to the new `folder`."""
    with short_lived_shuffles(docs.sparkSession), workspace(docs.sparkSession) as store:
        return _train(
            Blocks.of(docs, lit(True).alias("trains")),
            folder,
            settings,
            store,
            scoring=False,
        )[0]


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of its text.

    `score` comes from the model. `base_score` is a unigram baseline with add-one smoothing.
    """
    spark = docs.sparkSession
    blocks = Blocks.of(docs, lit(False).alias("trains"))
    num_shards = max(blocks.count, math.ceil(max(model.entries) / _ENTRIES_PER_SHARD))
    with short_lived_shuffles(spark), workspace(spark) as store:
        with workspace(spark) as store_temp:
            tokenized = store_temp(split_blocks(blocks, num_shards))
            encoded = store(
                encode_blocks(tokenized, model.vocabulary(spark), num_shards)
            )
        return _score(encoded, model, num_shards, store)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    folder: str,
    settings: KatzSettings = KatzSettings(),
) -> tuple[KatzModel, DataFrame]:
    """Train on the documents matching `train_filter` and score all documents, without reading the model back."""
    blocks = Blocks.of(docs, train_filter.eqNullSafe(True).alias("trains"))
    with short_lived_shuffles(docs.sparkSession), workspace(docs.sparkSession) as store:
        model, weighted_blocks = _train(blocks, folder, settings, store, scoring=True)
        return model, materialize(weighted_blocks.select(inline("scores")))


def good_turing_discounts(seen: list[int]) -> list[float]:
    """Compute Katz discounts for counts 0 to k + 1 from `seen`, the count-of-counts for 1 to k + 1.

    A count is left undiscounted if the data is too sparse or irregular to give a discount between 0 and 1.
    """
    cutoff_ratio = len(seen) * seen[-1] / seen[0] if seen[0] else 1
    discounts = [1.0] * (len(seen) + 1)
    for count in range(1, len(seen)):
        if seen[count - 1] and cutoff_ratio < 1:
            discount = (
                (count + 1) * seen[count] / (count * seen[count - 1]) - cutoff_ratio
            ) / (1 - cutoff_ratio)
            discounts[count] = discount if 0 < discount <= 1 else 1.0
    return discounts


class _CountedBlock:
    """A block with the training counts of its n-grams. Each n-gram is owned by the first block that contains it.

    `weighed` also requires the cross-block totals of the partial masses emitted by `shares`.
    """

    def __init__(
        self, block: pa.Table | pa.RecordBatch, model: KatzModel, settings: KatzSettings
    ):
        self._block = block
        self._model = model
        self._settings = settings
        self._ids = unpack(block, "ids")
        self._lengths = unpack(block, "lengths")
        self._counted: dict[int, tuple[BlockNgrams, np.ndarray]] = {}
        self._linked: dict[int, np.ndarray] = {}
        self._weighed: dict[int, dict[str, np.ndarray]] = {}

    def shares(self, num_shards: int) -> pa.Table:
        """Build packets of this block's partial masses for contexts shared with other blocks, highest order first."""
        packets = [
            self._shares(order, num_shards)
            for order in range(self._model.order - 1, 0, -1)
        ]
        return pa.concat_tables(packets, promote_options="default")

    def weighed(self, scoring: bool) -> pa.Table:
        """Return one row with the token `ids`, each order's `_entry_columns` and, if `scoring`, the document `scores`.

        `owned<order>` is a bitmap over tokens that marks the last token of one occurrence of each owned n-gram.
        The n-gram statistics are stored in the order of the set bits.
        """
        columns = {"ids": self._block["ids"]}
        for order in range(1, self._model.order + 1):
            ngrams = self._ngrams(order)[0]
            is_end = np.zeros(len(self._ids), np.bool_)
            is_end[ngrams.ends[self._owned(order)]] = True
            owned = ngrams.places[np.flatnonzero(is_end)]
            columns[f"owned{order}"] = as_cell(np.packbits(is_end))
            columns |= {
                f"{name}{order}": as_cell(values.take(owned))
                for name, values in self._weights(order).items()
            }
        if scoring:
            columns["scores"] = _to_struct_list(
                _score_tokens(self._model, self._block, self._ids, self._figure_at)
            )
        return pa.table(columns)

    def _shares(self, order: int, num_shards: int) -> pa.Table:
        contexts = self._ngrams(order)[0]
        is_shared = self._is_shared(order)
        payload = {"wanted": self._wanted(order), **self._masses(order, is_shared)}
        packets = contexts.send(
            get_destination(self._block),
            num_shards,
            np.flatnonzero(is_shared),
            **payload,
        )
        return packets.append_column("order", pa.array(np.full(len(packets), order)))

    def _figure_at(self, order: int, name: str, tokens: np.ndarray) -> np.ndarray:
        dtype = _stat_dtypes(self._model, order)[name]
        return self._ngrams(order)[0].at(
            tokens, self._weights(order)[name].astype(dtype, copy=False)
        )

    def _ngrams(self, order: int) -> tuple[BlockNgrams, np.ndarray]:
        """Return the n-grams of one order and their counts, with 0 for n-grams the model does not store."""
        if order not in self._counted:
            counts = unpack(self._block, f"count{order}")
            if order > 1 and not self._settings.keep_singletons:
                counts[counts == 1] = 0
            self._counted[order] = BlockNgrams(self._ids, self._lengths, order), counts
        return self._counted[order]

    def _owned(self, order: int) -> np.ndarray:
        return np.flatnonzero(
            (self._ngrams(order)[1] > 0)
            & (unpack(self._block, f"role{order}", np.uint8) != LATER)
        )

    def _is_shared(self, order: int) -> np.ndarray:
        return (self._ngrams(order)[1] > 0) & (
            unpack(self._block, f"role{order}", np.uint8) != ONLY
        )

    def _contexts(self, order: int) -> np.ndarray:
        """Map each n-gram of order `order + 1` to the index of its context among the n-grams of `order`."""
        if order not in self._linked:
            self._linked[order] = self._ngrams(order)[0].places.take(
                self._ngrams(order + 1)[0].ends - 1
            )
        return self._linked[order]

    def _wanted(self, order: int) -> np.ndarray:
        """Return a mask of the contexts whose total masses this block needs for storage, backoff or the reserve.

        A context with a discounted continuation has no reserve, regardless of its continuations in other blocks.
        """
        counts = self._ngrams(order)[1]
        continuation_counts = self._ngrams(order + 1)[1]
        context_idx = self._contexts(order)
        is_needed = np.ones(len(counts), np.bool_)
        is_needed[
            context_idx.compress(
                np.less(self._model.discounts[order], 1).take(
                    continuation_counts, mode="clip"
                )
            )
        ] = False
        is_needed[context_idx[continuation_counts == 0]] = is_needed[
            self._owned(order)
        ] = True
        return is_needed

    def _masses(self, order: int, is_selected: np.ndarray) -> dict[str, np.ndarray]:
        """Sum the masses of the continuations this block owns for each selected context. Other contexts get 0."""
        (contexts, counts), (continuations, continuation_counts) = self._ngrams(
            order
        ), self._ngrams(order + 1)
        owned = self._owned(order + 1)
        owned = owned.compress(is_selected.take(self._contexts(order)[owned]))
        context_idx = self._contexts(order)[owned]
        suffix_idx = contexts.places.take(continuations.ends[owned])

        def sum_discounted(ngram_order: int, ngram_counts: np.ndarray) -> np.ndarray:
            discounted = ngram_counts * np.take(
                self._model.discounts[ngram_order - 1], ngram_counts, mode="clip"
            )
            return np.bincount(context_idx, discounted, len(counts)).astype(
                np.float64, copy=False
            )

        return {
            "kept": sum_discounted(order + 1, continuation_counts[owned]),
            "kept_below": sum_discounted(order, counts.take(suffix_idx)),
        }

    def _weights(self, order: int) -> dict[str, np.ndarray]:
        """Return each n-gram's `count` and, below the highest order, its `reserve` and `log_backoff` as a context."""
        if order not in self._weighed:
            backoff = self._backoff(order) if order < self._model.order else {}
            self._weighed[order] = {"count": self._ngrams(order)[1], **backoff}
        return self._weighed[order]

    def _backoff(self, order: int) -> dict[str, np.ndarray]:
        (contexts, counts), is_shared = self._ngrams(order), self._is_shared(order)
        masses = self._masses(order, ~is_shared)
        requested = np.flatnonzero(is_shared).compress(
            unpack(self._block, f"wanted{order}", np.bool_)
        )
        for name, values in masses.items():
            values[requested] = unpack(self._block, f"{name}{order}", np.float64)
        nonzero_idx = np.flatnonzero(masses["kept"] > 0)
        mass, lower_order_mass = (masses[name][nonzero_idx] for name in _MASS_COLUMNS)
        if order == 1:
            lower_order_total = self._model.tokens + self._model.reserve
        else:
            lower_order_stats = self._weights(order - 1)
            suffix_idx = self._ngrams(order - 1)[0].places[contexts.ends[nonzero_idx]]
            lower_order_total = (
                lower_order_stats["count"] + lower_order_stats["reserve"]
            )[suffix_idx]

        reserve = np.zeros(len(counts), np.int32)
        log_backoff = np.zeros(len(counts))
        reserve[nonzero_idx] = mass == counts[nonzero_idx]
        log_backoff[nonzero_idx] = np.log10(
            (1 - mass / (counts + reserve)[nonzero_idx])
            / (1 - lower_order_mass / lower_order_total)
        )
        return {"reserve": reserve, "log_backoff": log_backoff}


def _train(
    blocks: Blocks, folder: str, settings: KatzSettings, store: Callable, scoring: bool
) -> tuple[KatzModel, DataFrame]:
    """Train and write the model. Return it with the weighted blocks, which include document `scores` if `scoring`."""
    spark = blocks.rows.sparkSession
    num_shards = blocks.count
    orders = range(1, settings.order + 1)
    with workspace(spark) as store_temp:
        counted_blocks = _count_blocks(blocks, folder, settings, store_temp)
        model = _fit_discounts(counted_blocks, folder, settings)
        load_block = partial(_CountedBlock, model=model, settings=settings)
        masses = (
            [
                store_temp(
                    _aggregate_masses(
                        counted_blocks, load_block, orders[:-1], num_shards
                    )
                )
            ]
            if model.order > 1
            else []
        )
        fields = [
            "ids binary",
            *(
                f"{name} binary"
                for order in orders
                for name in _entry_columns(model, order)
            ),
        ]
        fields += [f"scores array<struct<{_SCORE_SCHEMA}>>"] if scoring else []

        def compute_weights(wave: int) -> DataFrame:
            wave_blocks = counted_blocks.filter(col("wave") == wave).drop(
                "wave", "tallies"
            )
            schema = ", ".join(fields)
            return map_with_responses(
                wave_blocks,
                masses,
                lambda block: load_block(block).weighed(scoring),
                schema,
                _wave() == wave,
            )

        weighted_blocks = union_by_name(
            [store(compute_weights(wave)) for wave in range(_NUM_WAVES)]
        )
    for order in orders:
        stored(
            _entries(weighted_blocks, model, order),
            f"{folder}/ngrams/order={order}",
            options=_MODEL_WRITE_OPTIONS,
        )
    files.write_metadata_file(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model, weighted_blocks


def _count_blocks(
    blocks: Blocks, folder: str, settings: KatzSettings, store: Callable
) -> DataFrame:
    """Write the vocabulary and return the id-encoded blocks with n-gram counts and count-of-counts (`tallies`)."""
    spark = blocks.rows.sparkSession
    num_shards = blocks.count
    orders = range(1, settings.order + 1)
    with workspace(spark) as store_for_counting:
        with workspace(spark) as store_temp:
            tokenized = store_temp(split_blocks(blocks, num_shards))
            vocabulary = stored(
                count_words(tokenized, num_shards), f"{folder}/vocabulary"
            )
            encoded = store_for_counting(
                encode_blocks(tokenized, vocabulary, num_shards)
            )
        counts = [
            store_for_counting(count_ngrams(encoded, order, num_shards))
            for order in orders
        ]
        fields = (
            f"{name}{order} binary" for order in orders for name in ("count", "role")
        )
        schema = ", ".join(
            [
                encoded.schema.toDDL(),
                *fields,
                f"tallies array<struct<{_COUNT_OF_COUNTS_SCHEMA}>>",
            ]
        )
        counted_blocks = map_with_responses(
            encoded, counts, partial(_with_count_of_counts, settings=settings), schema
        )
        return store(counted_blocks.withColumn("wave", _wave()), by="wave")


def _wave() -> Column:
    return col("to") % _NUM_WAVES


def _with_count_of_counts(block: pa.Table, settings: KatzSettings) -> pa.Table:
    """Append a histogram of owned n-grams: distinct n-grams (`seen`) and occurrences (`tokens`) per count (`times`)."""
    num_bins = settings.reliable_above + 3

    def build_histogram(order: int) -> pa.Table:
        counts = unpack(block, f"count{order}").compress(
            unpack(block, f"role{order}", np.uint8) != LATER
        )
        bins = counts.clip(max=num_bins - 1)
        count_of_counts, token_counts = (
            np.bincount(bins, weights, num_bins).astype(np.int64)
            for weights in (None, counts)
        )
        return pa.table(
            {
                "order": np.full(num_bins, order),
                "times": np.arange(num_bins),
                "seen": count_of_counts,
                "tokens": token_counts,
            }
        )

    return block.append_column(
        "tallies",
        _to_struct_list(
            pa.concat_tables(map(build_histogram, range(1, settings.order + 1)))
        ),
    )


def _to_struct_list(rows: pa.Table) -> pa.Array:
    """Pack `rows` into a single array of structs, which Spark can `inline` without reading the rest of the block."""
    return to_list_array(rows.to_struct_array().combine_chunks(), np.array([len(rows)]))


def _aggregate_masses(
    counted_blocks: DataFrame, load_block: Callable, orders: range, num_shards: int
) -> DataFrame:
    schema = (
        packet_schema(*word_columns(max(orders)), "wanted", *_MASS_COLUMNS)
        + ", order long"
    )
    return sum_partials(
        map_blocks(
            counted_blocks, lambda block: load_block(block).shares(num_shards), schema
        ),
        orders,
        _MASS_COLUMNS,
    )


def _entry_columns(model: KatzModel, order: int) -> list[str]:
    return [f"{name}{order}" for name in ("owned", *_stat_dtypes(model, order))]


def _entries(weighted_blocks: DataFrame, model: KatzModel, order: int) -> DataFrame:
    """Build the model rows for the n-grams each block owns, sorted by first word for better compression."""
    dtypes = {name: _STORAGE_DTYPES[name] for name in _stat_dtypes(model, order)}

    def unpack_entries(block: pa.RecordBatch) -> pa.Table:
        is_end = np.unpackbits(unpack(block, f"owned{order}", np.uint8)).view(np.bool_)
        word_ids = get_ngram_word_ids(
            unpack(block, "ids"), np.flatnonzero(is_end), order
        )
        stats = {
            name: unpack(block, f"{name}{order}", dtype)
            for name, dtype in dtypes.items()
        }
        sort_idx = np.argsort(word_ids["w1"])
        return pa.table(
            {name: values[sort_idx] for name, values in (word_ids | stats).items()}
        )

    columns = dict.fromkeys(word_columns(order), np.int64) | dtypes
    schema = ", ".join(f"{name} {_SQL_TYPES[dtype]}" for name, dtype in columns.items())
    return map_blocks(
        weighted_blocks.select("ids", *_entry_columns(model, order)),
        unpack_entries,
        schema,
    )


def _score(
    encoded: DataFrame, model: KatzModel, num_shards: int, store: Callable
) -> DataFrame:
    responses = []
    for order in range(model.order, 0, -1):
        stats = look_up_ngrams(
            encoded,
            model.ngrams(encoded.sparkSession, order),
            order,
            num_shards,
            _stat_dtypes(model, order),
        )
        responses.append(store(stats).withColumn("order", lit(order)))
    cogrouped = encoded.groupBy("to").cogroup(union_by_name(responses).groupBy("to"))
    return materialize(
        cogrouped.applyInArrow(
            lambda block, stats: _score_block(model, block, stats), _SCORE_SCHEMA
        )
    )


def _stat_dtypes(model: KatzModel, order: int) -> dict[str, type]:
    """Return the dtypes of the statistics sent to blocks. Backoff weights are stored as doubles but sent as floats."""
    return {"count": np.int64} | (
        {"reserve": np.uint8, "log_backoff": np.float32} if order < model.order else {}
    )


def _fit_discounts(
    counted_blocks: DataFrame, folder: str, settings: KatzSettings
) -> KatzModel:
    histograms = counted_blocks.select(inline("tallies"))
    count_of_counts, token_counts = np.zeros(
        (2, settings.order, settings.reliable_above + 3), np.int64
    )
    for order, count, *sums in (
        histograms.filter("times > 0")
        .groupBy("order", "times")
        .sum("seen", "tokens")
        .collect()
    ):
        count_of_counts[order - 1, count], token_counts[order - 1, count] = sums
    discounts = [
        good_turing_discounts(histogram[1:-1]) for histogram in count_of_counts.tolist()
    ]
    entries = count_of_counts.sum(axis=1)
    if not settings.keep_singletons:
        entries[1:] -= count_of_counts[1:, 1]
    total = int(token_counts[0].sum())
    discounted_total = float(token_counts[0] @ [*discounts[0], 1.0])
    return KatzModel(
        folder,
        total,
        int(discounted_total == total),
        discounted_total,
        entries.tolist(),
        discounts,
    )


def _score_block(model: KatzModel, block: pa.Table, responses: pa.Table) -> pa.Table:
    ids = unpack(block, "ids")
    lengths = unpack(block, "lengths")

    @cache
    def load_stats(order: int) -> tuple[BlockNgrams, dict[str, np.ndarray]]:
        order_responses = responses.filter(
            responses["order"].to_numpy() == order
        ).sort_by("sender")
        stats = {
            name: unpack(order_responses, name, dtype)
            for name, dtype in _stat_dtypes(model, order).items()
        }
        return BlockNgrams(ids, lengths, order), stats

    def get_stat(order: int, name: str, tokens: np.ndarray) -> np.ndarray:
        ngrams, stats = load_stats(order)
        return ngrams.at(tokens, stats[name])

    return _score_tokens(model, block, ids, get_stat)


def _score_tokens(
    model: KatzModel,
    block: pa.Table | pa.RecordBatch,
    ids: np.ndarray,
    get_stat: _StatLookup,
) -> pa.Table:
    """Score a block's documents from the statistics of the n-grams ending at each token."""
    lengths = unpack(block, "lengths")
    tokens = np.arange(len(ids))
    base_scores = np.log10(
        (get_stat(1, "count", tokens) + 1) / (model.tokens + model.entries[0] + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": segment_sums(ids != UNKNOWN, lengths),
            "base_score": segment_sums(base_scores, lengths),
            "score": segment_sums(
                _predict(model, get_stat, model.order, tokens), lengths
            ),
        }
    )


def _predict(
    model: KatzModel, get_stat: _StatLookup, order: int, tokens: np.ndarray
) -> np.ndarray:
    """Return each token's log10 probability given up to `order - 1` preceding tokens. Only unseen n-grams back off."""
    counts = get_stat(order, "count", tokens)
    scores = np.empty(len(tokens))
    is_seen = counts > 0
    if order == 1:
        total = model.tokens + model.reserve
        scores[~is_seen] = math.log10(1 - model.kept / total)
    else:
        lower_order, unseen = order - 1, tokens[~is_seen]
        scores[~is_seen] = _predict(model, get_stat, lower_order, unseen) + get_stat(
            lower_order, "log_backoff", unseen - 1
        )
        contexts = tokens[is_seen] - 1
        total = get_stat(lower_order, "count", contexts) + get_stat(
            lower_order, "reserve", contexts
        )
    counts = counts[is_seen]
    scores[is_seen] = np.log10(
        np.take(model.discounts[order - 1], counts, mode="clip") * counts / total
    )
    return scores
