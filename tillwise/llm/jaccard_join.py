"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

Texts with identical words are deduplicated before the search. `chosen_paths` generates candidates and `jaccard_tiles`
verifies them against their full shingle sets, so there are no false positives. Two documents are linked if they meet
the similarity threshold, and a similarity class is a connected component of linked documents.

A text shorter than the shingle size forms a single shingle, so it only matches texts with the same words. All null
and blank texts form one class. Duplicate rows are treated as exact duplicates of each other.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
)

from tillwise.frames.scratch import materialize
from tillwise.llm.arrays import to_list_array
from tillwise.llm.chosen_paths import (
    SKETCH_SIZE,
    PathSearch,
    candidate_clusters,
    compute_minhash_sketches,
)
from tillwise.llm.components import connected_components
from tillwise.llm.documents import (
    MAX_DOC_ID,
    doc_id,
    doc_key,
    join_annotations,
    map_texts,
    text,
)
from tillwise.llm.jaccard_tiles import verify_clusters
from tillwise.llm.words import Words


def similarity_classes(
    docs: DataFrame, shingle_size: int = 5, search: PathSearch = PathSearch()
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `n_links` and `class_size`.

    `class_id` is the smallest id in the class, or null if all its ids are null. `n_links` is the number of other
    documents that meet the similarity threshold, including exact duplicates.
    """
    class_id = nullif(col("first.id"), lit(MAX_DOC_ID)).alias("class_id")
    return _assign_classes(docs, shingle_size, search, count_links=True).select(
        "doc_id", class_id, "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, search: PathSearch = PathSearch()
) -> DataFrame:
    """Deduplicate `docs`, keeping the unmodified row with the smallest id in each similarity class."""
    is_canonical = (col("doc_key") == col("first")).alias("stays")
    duplicates = _assign_classes(docs, shingle_size, search, count_links=False).filter(
        "class_size > 1"
    )
    joined, passthrough = join_annotations(
        docs, duplicates.select("doc_key", is_canonical).distinct()
    )
    deduplicated = joined.filter("stays IS NOT FALSE").dropDuplicates(["doc_key"])
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _assign_classes(
    docs: DataFrame, shingle_size: int, search: PathSearch, count_links: bool
) -> DataFrame:
    signatures = materialize(_signatures(docs, shingle_size))
    shingle_sets = materialize(
        signatures.groupBy("digest", "shingles", "sketch")
        .agg(F.min("doc_key").alias("doc_key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    verified = verify_clusters(
        docs,
        shingle_sets,
        candidate_clusters(shingle_sets, search),
        shingle_size,
        search.threshold,
        count_links,
    )
    components = connected_components(
        verified.filter("node != other").select("node", "other")
    )
    links = (
        verified.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )

    duplicates = (
        shingle_sets.join(links, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .select(
            "digest",
            "doc_key",
            "copies",
            "n_links",
            coalesce("component", "node").alias("component"),
        )
    )
    duplicates = materialize(duplicates)
    classes = duplicates.groupBy("component").agg(
        F.min("doc_key").alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = duplicates.join(classes, "component").select(
        "digest", "first", "n_links", "class_size"
    )
    return (
        signatures.select("doc_id", "doc_key", "digest")
        .join(assignments, "digest", "left")
        .withColumn("first", coalesce("first", "doc_key"))
        .fillna({"n_links": 0, "class_size": 1})
    )


def _signatures(docs: DataFrame, shingle_size: int) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> dict:
        shingles, lengths = Words.of(texts).shingles(shingle_size)
        return {
            "digest": [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(shingles, np.cumsum(lengths)[:-1])
            ],
            "shingles": lengths,
            "sketch": to_list_array(
                compute_minhash_sketches(shingles, lengths).ravel(),
                np.full(len(texts), SKETCH_SIZE),
            ),
        }

    keyed_texts = docs.select(doc_id(), doc_key(), text())
    return map_texts(
        keyed_texts,
        compute_signatures,
        "digest binary, shingles long, sketch array<short>",
    )
