"""Document quality filtering based on tokeniser fertility.

Prose in a given language tokenises consistently, while tables, markup, encoded data and broken encodings produce
unusually short, long, fragmentary or repetitive tokens. Each document is therefore tokenised with public vocabularies
and rejected if a metric falls outside the accepted band for its language. If the language is null or rare within
its script, the script's band is used instead. Bands are computed from all documents that pass the base rules.

A null or blank text has no words and fails the base rules. Duplicate rows are all counted and get the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    greatest,
    grouping,
    lit,
    make_valid_utf8,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize
from tillwise.llm.bpe import MULTILINGUAL_VOCABULARY
from tillwise.llm.documents import doc_id, doc_key, join_annotations, map_texts, text
from tillwise.llm.fertility import FERTILITY_SCHEMA, measure_fertility
from tillwise.llm.text_shape import TEXT_STATS_SCHEMA, compute_text_stats
from tillwise.llm.vocabulary_files import broadcast_vocabulary
from tillwise.llm.words import Words

# The standard deviation of a normal distribution with an interquartile range (IQR) of 1.
_IQR_TO_STDDEV = 0.7413


@dataclass(frozen=True)
class OutlierBand:
    """An outlier rule for `measure`: which sides of the median to check, and a deviation that is always tolerated."""

    measure: str
    least_width: float
    below: bool = True
    above: bool = True


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and outlier bands.

    A band extends `deviations` robust standard deviations from the median. It widens for texts shorter than
    `steady_tokens`, whose metrics are noisier. A language needs `min_documents` in a script to get its own bands.
    """

    vocabularies: Sequence[str] = ("piece_bpe_32k.model", MULTILINGUAL_VOCABULARY)
    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Sequence[OutlierBand] = (
        OutlierBand("chars_per_token", least_width=0.5),
        OutlierBand("fallback_share", least_width=0.1, below=False),
        OutlierBand("token_entropy", least_width=0.05, above=False),
    )
    deviations: float = 5.0
    steady_tokens: int = 256
    min_documents: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document: `doc_id`, its metrics, `base_failed`, `kept` and the bands it falls `outside`."""
    return _apply_quality_rules(docs, rules).drop("doc_key")


def filter_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass the quality rules, unchanged."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select("doc_key", "kept")
        .distinct()
    )
    annotated_docs, unaffected_docs = join_annotations(docs, rejected)
    return unaffected_docs.select("row.*").union(
        annotated_docs.filter("kept IS NULL").select("row.*")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(_compute_metrics(docs, rules))
    rows = _with_quartiles(metrics, rules)
    violations = array_compact(
        array(
            *(when(_is_outside_band(band, rules), band.measure) for band in rules.bands)
        )
    )
    return rows.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & (size(violations) == 0)).alias("kept"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
        array_join(violations, ",").alias("outside"),
        "doc_key",
    )


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    vocabulary_broadcasts = {
        name: broadcast_vocabulary(docs.sparkSession, name)
        for name in rules.vocabularies
    }

    def compute_batch_metrics(texts: pa.Array) -> dict:
        words = Words.of(texts)
        vocabularies = [
            (name, broadcast.value) for name, broadcast in vocabulary_broadcasts.items()
        ]
        return compute_text_stats(texts, words) | measure_fertility(words, vocabularies)

    rows = docs.select(
        doc_id(),
        doc_key(),
        col("lang").cast("string"),
        make_valid_utf8(text()).alias("text"),
    )
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    return map_texts(
        rows, compute_batch_metrics, f"{TEXT_STATS_SCHEMA}, {FERTILITY_SCHEMA}"
    ).withColumns(
        {
            "chars_per_token": col("word_chars") / greatest("n_tokens", lit(1)),
            "base_failed": (word_count < rules.min_words)
            | (100 * repeat_count > rules.max_repeat_percent * word_count),
        }
    )


def _with_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the `quartiles` of each metric for the document's language, falling back to those for its script."""
    # Rounding leaves a few thousand distinct values, so the exact quartiles come from small, mergeable histograms.
    quartiles = [
        percentile(F.round(band.measure, 3), [0.25, 0.5, 0.75]).alias(band.measure)
        for band in rules.bands
    ]
    group_stats = materialize(
        metrics.filter("NOT base_failed")
        .groupingSets([["script"], ["script", "lang"]], "script", "lang")
        .agg(
            struct(*quartiles).alias("quartiles"),
            count("*").alias("documents"),
            grouping("lang").alias("all"),
        )
    )
    script_stats = group_stats.filter("all = 1").select(
        "script", col("quartiles").alias("of_script")
    )
    language_stats = group_stats.filter(
        (col("all") == 0) & (col("documents") >= rules.min_documents)
    )
    rows = join_lookup(
        metrics,
        language_stats.select("script", "lang", "quartiles"),
        ["script", "lang"],
        "left",
    )
    return join_lookup(rows, script_stats, ["script"], "left").withColumn(
        "quartiles", coalesce("quartiles", "of_script")
    )


def _is_outside_band(band: OutlierBand, rules: QualityRules) -> Column:
    q1, median, q3 = (col("quartiles")[band.measure][i] for i in range(3))
    tolerance = greatest(
        rules.deviations * _IQR_TO_STDDEV * (q3 - q1), lit(band.least_width)
    )
    tolerance *= sqrt(
        greatest(try_divide(lit(rules.steady_tokens), "n_tokens"), lit(1))
    )
    deviation = col(band.measure) - median
    return (lit(band.below) & (deviation < -tolerance)) | (
        lit(band.above) & (deviation > tolerance)
    )
