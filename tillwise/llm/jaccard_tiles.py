"""Exact Jaccard similarity within candidate clusters, without materializing a row per pair.

Candidates are partitioned into cells of bounded size, together with their likely neighbours. A tile is a pair of
cells that share a cluster. Each pair of texts is therefore compared in at most one tile, however many clusters contain
it, and a very large cluster is split into many tiles. A tile returns only each text's link count and one edge that
preserves its connectivity.

A family of near-duplicates too large for one cell is first compared with its most central text. Texts close enough to
that centre form the core and need no pairwise comparison, so a dense family has linear rather than quadratic cost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwise.frames.joins import Lookup, join_lookup
from tillwise.frames.scratch import materialize
from tillwise.llm.arrays import group_hashes, sequence_indices
from tillwise.llm.components import local_connected_components
from tillwise.llm.documents import cogroup, doc_id, join_annotations, text
from tillwise.llm.words import Words

CELL_TEXTS = 250
CELL_SHINGLES = 400_000

_COLUMNS_PER_CHUNK = 4096


def verify_clusters(
    docs: DataFrame,
    shingle_sets: DataFrame,
    members: DataFrame,
    shingle_size: int,
    threshold: float,
    count_links: bool,
) -> DataFrame:
    """Verify candidates and return rows of a `node`, a partial count of its `links` and a connected `other` node.

    Jaccard distance is a metric, so all texts within half the maximum distance of a centre are linked to each other.
    If `count_links` is false, the core only needs to be connected, so the full distance is used.
    """
    texts = materialize(_candidate_texts(docs, shingle_sets, members))
    large_families = Lookup.of(_find_large_families(texts))
    if large_families.size_in_bytes:
        core_nodes = _find_core_nodes(
            join_lookup(texts, large_families, ["family"]),
            shingle_size,
            (1 + threshold) / 2 if count_links else threshold,
        )
        regrouped = join_lookup(texts, core_nodes, ["node"], "left").withColumn(
            "family", xxhash64("family", "centre")
        )
        texts = materialize(
            join_lookup(
                regrouped, _find_large_families(regrouped), ["family"], "left"
            ).fillna({"parts": 1})
        )
    else:
        texts = texts.withColumns(
            {"centre": lit(None).cast("long"), "parts": lit(1).cast("long")}
        )

    links = (
        _tiles(texts, members)
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, shingle_size, threshold),
            "node long, links long, other long",
        )
    )
    core = texts.dropna(subset="centre").select("node", "centre", "copies")
    core_totals = core.groupBy("centre").agg(
        F.sum("copies").alias("documents"), F.min("node").alias("other")
    )
    return materialize(
        links.union(
            core.join(core_totals, "centre").selectExpr(
                "node", "documents - copies", "other"
            )
        )
    )


def _candidate_texts(
    docs: DataFrame, shingle_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Join each candidate to its text and assign its `family`, the smallest node across its clusters."""
    candidates = members.groupBy("node").agg(
        F.min("head").alias("family"), count("*").alias("clusters")
    )
    annotations = candidates.join(
        shingle_sets.select("node", "doc_key", "copies", "shingles"), "node"
    )
    joined, _ = join_annotations(docs.select(doc_id(), text()), annotations)
    matched = joined.dropna(subset="node").dropDuplicates(["doc_key"])
    return matched.select(
        "node", "family", "clusters", "copies", "shingles", "row.text"
    )


def _find_large_families(texts: DataFrame) -> DataFrame:
    """Return the families that need more than one cell, with the number of cells in `parts`."""
    cost = greatest("shingles", lit(CELL_SHINGLES // CELL_TEXTS))
    return (
        texts.groupBy("family")
        .agg(ceil(F.sum(cost) / CELL_SHINGLES).alias("parts"))
        .filter("parts > 1")
    )


def _node_partition() -> Column:
    return pmod(xxhash64("node"), "parts").alias("part")


def _explode_partitions(parts: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(parts) - 1))


def _find_core_nodes(
    texts: DataFrame, shingle_size: int, min_similarity: float
) -> DataFrame:
    """Return the nodes with at least `min_similarity` to their family's `centre`.

    The centre is the text with the most exact duplicates, with ties broken by the number of clusters.
    """

    def filter_near_centre(partition: pa.Table, centre: pa.Table) -> pa.Table:
        core = partition.filter(
            _jaccard_matrix(
                pa.concat_tables([centre, partition])["text"], shingle_size
            )[0, 1:]
            >= min_similarity
        )
        return pa.table(
            {"node": core["node"], "centre": pa.repeat(centre["node"][0], len(core))}
        )

    centre_expr = max_by(
        struct("node", "text"), struct("copies", "clusters", "node")
    ).alias("central")
    centres = (
        texts.groupBy("family", "parts")
        .agg(centre_expr)
        .withColumn("part", _explode_partitions("parts"))
    )
    partitioned = texts.select("family", _node_partition(), "node", "text")
    cogrouped = cogroup(
        partitioned, centres.select("family", "part", "central.*"), "family", "part"
    )
    return cogrouped.applyInArrow(filter_near_centre, "node long, centre long")


def _tiles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each text once per `partner` cell that its own `cell` must be compared with."""
    cluster_families = materialize(
        members.join(texts, "node")
        .select("cluster", "family", "parts", "centre")
        .distinct()
    )
    family_pairs = (
        cluster_families.join(
            cluster_families.selectExpr(
                "cluster", "family AS other", "parts AS other_parts"
            ),
            "cluster",
        )
        .filter("family != other OR centre IS NULL")
        .select("family", "parts", "other", "other_parts")
        .distinct()
        .select(
            "family", "other", "other_parts", _explode_partitions("parts").alias("part")
        )
    )
    cell = xxhash64("family", "part").alias("cell")
    partner = xxhash64("other", "other_part").alias("partner")
    return (
        texts.select("node", "copies", "text", "family", _node_partition())
        .join(family_pairs, ["family", "part"])
        .withColumn("other_part", _explode_partitions("other_parts"))
        .select("node", "copies", "text", cell, partner)
        .withColumns(
            {"low": least("cell", "partner"), "high": greatest("cell", "partner")}
        )
    )


def _verify_tile(tile: pa.Table, shingle_size: int, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, cells, partners, copies = (
        tile[name].to_numpy() for name in ("node", "cell", "partner", "copies")
    )
    adjacency = (_jaccard_matrix(tile["text"], shingle_size) >= threshold) & (
        partners[:, None] == cells
    )
    np.fill_diagonal(adjacency, False)
    roots = nodes[
        local_connected_components(len(nodes), *np.nonzero(np.triu(adjacency)))
    ]
    return pa.table(
        {"node": nodes, "links": adjacency @ copies, "other": roots}
    ).filter(adjacency.any(axis=1))


def _jaccard_matrix(texts: pa.ChunkedArray, shingle_size: int) -> np.ndarray:
    intersections = _intersection_sizes(
        *Words.of(texts.combine_chunks()).shingles(shingle_size)
    )
    sizes = intersections.diagonal()
    return intersections / (sizes[:, None] + sizes - intersections)


def _intersection_sizes(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, as the incidence matrix times its transpose."""
    groups = group_hashes(shingles)
    text_idx = sequence_indices(lengths)[groups.order]
    is_repeated = np.repeat(groups.sizes > 1, groups.sizes)
    intersections = np.diag(
        np.bincount(text_idx[~is_repeated], minlength=len(lengths))
    ).astype(np.float64)
    text_idx = text_idx[is_repeated]
    column_idx = sequence_indices(groups.sizes[groups.sizes > 1])
    for start in range(0, np.count_nonzero(groups.sizes > 1), _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(column_idx, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros(
            (len(lengths), column_idx[chunk][-1] - start + 1), np.float32
        )
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
