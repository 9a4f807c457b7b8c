"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a Bloom filter of repeated digests. The second shuffles only the candidate duplicates and
compares them by SHA-256; all other rows are known to be unique and skip the shuffle.

Texts are duplicates if they are identical after collapsing each run of whitespace to a single space. Null and empty
texts are equal. Each duplicate group keeps the row with the smallest `doc_id`, with nulls sorted last. If several
rows tie, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
)

from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.documents import doc_id, doc_key, text, row_struct

# Matches any run of whitespace except a single space, which is already normalized.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's id), `group_size`, `kept` and `text_sha256` for each document."""
    digest = col("text_sha256")
    hashed_df = materialize(
        docs.select(doc_id(), _digest(), monotonically_increasing_id().alias("serial"))
    )
    candidates, unique_df = BloomFilter.of_repeats(hashed_df, digest).divide(
        hashed_df, digest
    )

    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "serial")
    groups = candidates.groupBy(digest).agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    joined_df = join_lookup(
        candidates, groups.filter("group_size > 1"), ["text_sha256"], "left"
    )
    canonical_key = coalesce("first", sort_key)
    return joined_df.unionByName(unique_df, allowMissingColumns=True).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key["serial"] == col("serial")).alias("kept"),
        digest,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, leaving retained rows unchanged. Duplicates are combined map-side before the shuffle."""
    digest = col("text_sha256")
    hashed_df = docs.select(row_struct(), doc_key(), _digest())
    candidates, unique_df = BloomFilter.of_repeats(hashed_df, digest).divide(
        hashed_df, digest
    )
    deduplicated_df = candidates.groupBy(digest).agg(
        min_by("row", "doc_key").alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _digest() -> Column:
    return sha2(regexp_replace(text(), _UNEVEN_SPACE, " "), 256).alias("text_sha256")
