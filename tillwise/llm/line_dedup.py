"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

The first pass builds Bloom filters of the line hashes seen once and seen twice. The second pass shuffles only the
lines matching the second filter, as SHA-256 digests, to get exact document counts and find the first occurrence.
Documents are shuffled only if they have a line to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.documents import WHITE_SPACE, doc_id, doc_key, join_annotations, text


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per document: `doc_id`, the deduplicated `text`, the original `n_lines` and `n_dropped`.

    A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. A line is dropped
    if its key has at least `min_length` code points and occurs in at least `min_documents` documents. With
    `keep_first`, the first occurrence in the document with the smallest id is retained.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document and get the
    same result. When different texts share an id, a hash of the text breaks the tie.
    """
    if min_documents < 2:
        raise ValueError("A repeated line needs at least two documents")
    candidates = materialize(_find_candidate_lines(docs, min_length))
    line_stats = candidates.groupBy("digest").agg(
        count("*").alias("documents"), F.min("doc_key").alias("first")
    )
    duplicates = join_lookup(
        candidates, line_stats.filter(col("documents") >= min_documents), ["digest"]
    )

    retains_first = lit(keep_first) & (col("doc_key") == col("first"))
    drop_positions = when(
        retains_first, array_remove("places", array_min("places"))
    ).otherwise(col("places"))
    drops_by_doc = duplicates.groupBy("doc_key").agg(
        flatten(collect_list(drop_positions)).alias("lost")
    )
    annotated_docs, unaffected_docs = join_annotations(
        docs.select(doc_id(), text()), drops_by_doc
    )
    return _remove_dropped_lines(
        annotated_docs.unionByName(unaffected_docs, allowMissingColumns=True)
    )


def _find_candidate_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the key's `digest` and line positions (`places`) for each document and candidate duplicate key."""
    lines = (
        docs.select(doc_key(), text())
        .select("doc_key", posexplode(split("text", "\n")).alias("place", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length(substring("line", 1, min_length)) >= min_length)
    )
    # Lowercasing all letters is much faster than translating A-Z, and keeps equal keys equal.
    bloom_key = lower("line")
    candidates, _ = BloomFilter.of_repeats(lines, bloom_key).divide(lines, bloom_key)
    digest = unhex(sha2(translate("line", ascii_uppercase, ascii_lowercase), 256))
    return candidates.groupBy("doc_key", digest.alias("digest")).agg(
        collect_set("place").alias("places")
    )


def _remove_dropped_lines(annotated_docs: DataFrame) -> DataFrame:
    lines = annotated_docs.select(
        "row.doc_id",
        split("row.text", "\n").alias("lines"),
        coalesce("lost", array()).alias("lost"),
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "lost")
    return lines.select(
        "doc_id",
        array_join(
            transform(retained_positions, lambda pos: get("lines", pos)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("lost").cast("long").alias("n_dropped"),
    )
