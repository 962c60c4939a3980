"""Exact Jaccard verification of LSH forest candidates, without materializing a row per pair.

Candidates are grouped into neighbourhoods, which are split into blocks of bounded size. Two blocks that may contain a
candidate pair form a tile, and a task verifies each tile against the full texts. Each pair belongs to one tile, which
emits a link count and one spanning edge per set.

Two exact optimizations keep most large groups out of the tiles. A set with too many unique shingles cannot have a
link, however much boilerplate it shares. Also, because Jaccard distance is a metric, all sets within half the allowed
distance of a pivot are linked to each other, so millions of variants of a page are verified against that pivot alone.
Only a large group covered by neither case needs n² comparisons, which are distributed evenly across the tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.shingles import count_overlaps, build_shingle_sets
from docketry.llm.words import iter_text_slices
from docketry.operators.groups import lookup
from docketry.session import get_shuffle_partitions
from docketry.sources.storage import Scratch

# Shingles per block. Each set counts as at least 512 shingles, which also bounds the number of sets per block.
BLOCK_SHINGLES = 1 << 18
_MIN_SET_WEIGHT = 512

# Large neighbourhoods are split further, until there is a tile per partition or blocks are down to this many sets.
_SMALL_SET_COUNT = 64

# If at least this fraction of a node's members search it, assign the rest to the same neighbourhood, since they take
# part in many of its comparisons anyway.
_BINDING_SHARE = 0.25


def assign_neighbourhoods(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``neighbourhood`` of each set with a candidate, and those of its ``nodes`` that any set searches.

    The largest searched node is propagated from searching sets to node members for two rounds, after which
    near-duplicates agree on it. Sets that only belong to a rarely searched node, e.g. through shared boilerplate, stay
    in separate neighbourhoods because they do not need to be compared with each other.
    """
    searches = F.col("searches")
    for _ in range(2):
        hubs = nodes.groupBy("node").agg(
            F.max(F.when(searches, F.col("crowd"))).alias("hub"),
            F.avg(searches.cast("int")).alias("share"),
        )
        best_hub = F.max(
            F.struct(searches | (F.col("share") >= _BINDING_SHARE), "hub")
        ).alias("home")
        by_set = lookup(
            nodes, hubs.where("share > 0"), ["node"], "inner", sized_by=nodes
        ).groupBy("set_id")
        assignments = scratch.table(
            by_set.agg(
                best_hub, F.collect_list(F.struct("node", searches)).alias("nodes")
            )
        )
        nodes = assignments.select(
            "set_id", F.col("home.hub").alias("crowd"), F.inline("nodes")
        )
    return assignments.select(
        "set_id", F.xxhash64("home").alias("neighbourhood"), "nodes"
    )


def _filter_by_shared_shingles(
    members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Keep the sets whose fraction of shingles shared with other candidates is at least ``threshold``."""

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(texts, width)
            yield pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    exploded = members.select(
        "set_id", F.explode(extract_shingles("text")).alias("shingle")
    )
    unique = (
        exploded.groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("n"))
        .where("n = 1")
    )
    with_counts = members.join(
        unique.groupBy("set_id").agg(F.count("*").alias("n_own")), "set_id", "left"
    )
    return with_counts.where(
        (F.col("size") - F.zeroifnull("n_own")) / F.col("size") >= threshold
    ).drop("n_own")


def _n_blocks(block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))) / block_shingles
    ).alias("n_blocks")


def _with_cliques(
    members: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """In each multi-block neighbourhood, move the sets close to a central pivot into a separate ``clique``."""

    @F.arrow_udf("double")
    def jaccard_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        def iter_sets(column: pa.Array) -> Iterator[np.ndarray]:
            for shingles, offsets in (
                build_shingle_sets(texts, width) for texts in iter_text_slices([column])
            ):
                yield from np.split(shingles, offsets[1:-1])

        sizes = (
            (len(np.intersect1d(a, b, True)), len(a) + len(b))
            for a, b in zip(iter_sets(left), iter_sets(right))
        )
        return pa.array(
            [overlap / (total - overlap) for overlap, total in sizes], pa.float64()
        )

    pivot_id = F.max_by("set_id", F.struct(F.size("nodes"), "row_key")).alias("set_id")
    multi_block = (
        members.groupBy("neighbourhood")
        .agg(_n_blocks(block_shingles), pivot_id)
        .where("n_blocks > 1")
    )
    pivots = members.join(multi_block, "set_id", "left_semi").select(
        "neighbourhood", F.col("text").alias("pivot")
    )
    with_pivot = lookup(
        members.select("set_id", "neighbourhood", "text"),
        pivots,
        ["neighbourhood"],
        "inner",
        members,
    )
    close = with_pivot.where(jaccard_similarity("text", "pivot") >= (1 + threshold) / 2)
    marked = members.join(
        close.select("set_id", F.lit(True).alias("clique")), "set_id", "left"
    ).fillna(False, "clique")
    return marked.withColumn(
        "neighbourhood", F.xxhash64("neighbourhood", "clique")
    ).drop("text")


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add each set's ``block`` and its neighbourhood's ``n_blocks``, ``n_documents`` and ``anchor`` (lowest set ID)."""
    target_blocks = math.isqrt(2 * get_shuffle_partitions(members.sparkSession))
    min_blocks = F.least(F.ceil(F.count("*") / _SMALL_SET_COUNT), F.lit(target_blocks))
    n_blocks = F.greatest(_n_blocks(block_shingles), min_blocks).alias("n_blocks")
    aggregates = (
        n_blocks,
        F.sum("copies").alias("n_documents"),
        F.min("set_id").alias("anchor"),
    )
    joined = lookup(
        members,
        members.groupBy("neighbourhood").agg(*aggregates),
        ["neighbourhood"],
        "inner",
        members,
    )
    return joined.withColumn(
        "block", F.xxhash64("neighbourhood", F.pmod(F.xxhash64("row_key"), "n_blocks"))
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Pair each set and its ``block`` with every block (``other``) of the neighbourhoods containing its candidates."""
    exploded = members.select("*", F.inline("nodes"))
    # A set that searches a node is compared with all its members; other members only with the sets that search it.
    targets = exploded.groupBy("node", "neighbourhood", "n_blocks").agg(
        F.bool_or("searches").alias("searched")
    )
    flags = F.when(F.col("searched"), F.lit([True, False])).otherwise(F.lit([True]))
    verified_clique = F.when(F.col("clique"), F.col("neighbourhood")).alias("settled")
    probes = exploded.select("set_id", "block", verified_clique, "node", "searches")
    joined = lookup(
        probes,
        targets.withColumn("searches", F.explode(flags)),
        ["node", "searches"],
        "inner",
        probes,
    )
    hits = joined.where("settled IS DISTINCT FROM neighbourhood").select(
        "set_id", "block", "neighbourhood", "n_blocks"
    )
    parts = hits.distinct().withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return parts.select(
        "set_id", "block", F.xxhash64("neighbourhood", "part").alias("other")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    (sources, targets), labels = np.nonzero(adjacency), np.arange(len(adjacency))
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, labels[sources], labels[targets])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _verify_candidates(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return, per tile, each linked set's count of linked documents and an ``anchor`` in its connected component."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        set_ids, copies, blocks = (
            tile[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        shingles, offsets = build_shingle_sets(tile["text"].combine_chunks(), width)
        overlaps = count_overlaps(shingles, offsets)
        sizes = np.diff(offsets)
        adjacency = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
        adjacency &= tile["other"].to_numpy()[:, None] == blocks
        np.fill_diagonal(adjacency, False)
        links = {
            "set_id": set_ids,
            "n_links": adjacency @ copies,
            "anchor": set_ids[_label_components(adjacency)],
        }
        return pa.table(links).filter(adjacency.any(axis=1))

    keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return (
        tiles.withColumns(keys)
        .groupBy(*keys)
        .applyInArrow(verify, "set_id BIGINT, n_links BIGINT, anchor BIGINT")
    )


def find_links(
    members: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Link the candidate sets whose exact Jaccard similarity is at least ``threshold``.

    ``members`` is the materialized output of ``assign_neighbourhoods``, joined with each set's ``row_key``,
    ``copies``, ``size`` and ``text``.

    Returns ``set_id``, ``n_links`` and ``anchor``. A set's ``n_links`` values sum to the number of documents in the
    other sets it is linked to, and the edges to the anchors span each connected component.
    """
    members = scratch.table(_filter_by_shared_shingles(members, width, threshold))
    marked = scratch.table(_with_cliques(members, width, threshold, block_shingles))
    blocked = scratch.table(_assign_blocks(marked, block_shingles))
    tiles = _tiles(blocked).join(members.select("set_id", "copies", "text"), "set_id")
    in_cliques = blocked.where("clique AND n_documents > copies").selectExpr(
        "set_id", "n_documents - copies", "anchor"
    )
    return _verify_candidates(tiles, width, threshold).union(in_cliques)
