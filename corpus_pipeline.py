"""Convert raw documents to training tokens: filter, remove exact and near duplicates, mix sources and tokenise.

Each stage reads the full output of the previous stage. All but the last return the columns of `documents`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tillwise.frames.scratch import new_scratch_path
from tillwise.llm import bpe
from tillwise.llm.documents import read_table
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.mixing import mix_sources
from tillwise.llm.quality import filter_low_quality_documents
from tillwise.llm.queries import SOURCE_WEIGHTS
from tillwise.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or tokenise atypically for their language."""
    return filter_low_quality_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the first document."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document may appear up to three times, or only in part."""
    return (
        mix_sources(docs, SOURCE_WEIGHTS)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def tokenising(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token IDs and the SHA-256 digest of the decoded bytes."""
    return bpe.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("tokenising", tokenising),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet to the new directory `output_dir`.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(build_session(), options.folder, options.output)
