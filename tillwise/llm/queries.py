"""Queries that run each operator on a directory's full `documents` table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, octet_length, sha2, size

from tillwise.frames.scratch import new_scratch_path
from tillwise.llm import bpe
from tillwise.llm.documents import read_table
from tillwise.llm.exact_dedup import find_duplicates
from tillwise.llm.jaccard_join import similarity_classes
from tillwise.llm.katz import train_and_score
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.mixing import mix_sources
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.suffix_dedup import remove_duplicate_passages
from tillwise.llm.toxicity import fit_toxicity, score_toxicity

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

TOXICITY_THRESHOLD = 0.7

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

BOILERPLATE_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def fertility_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the fertility bands."""
    return evaluate_quality(read_table(spark, folder))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return similarity_classes(read_table(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return bpe.round_trip(read_table(spark, folder)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return line counts and a digest of each remaining text."""
    cleaned_df = drop_repeated_lines(
        read_table(spark, folder), min_documents=10, keep_first=False
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_duplicates(read_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model (trained on 6 of 7 folds) and a unigram baseline."""
    held_out = _in_fold(2, of=7)
    model, scores_df = train_and_score(
        read_table(spark, folder), ~held_out, new_scratch_path(spark)
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, folder)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_matches", "n_quoted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document; return counts and a digest per document."""
    return remove_duplicate_passages(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mixture the size of the corpus."""
    return mix_sources(read_table(spark, folder), SOURCE_WEIGHTS).usage()


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
