"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of their word n-grams.

Documents with identical shingle sets are deduplicated first, so extra copies add no cost to the join. An LSH forest
generates candidates among the distinct sets (``lsh_forest``), which are then verified exactly (``jaccard_links``).
Clusters are the connected components of the resulting links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.jaccard_links import BLOCK_SHINGLES, find_links, assign_neighbourhoods
from docketry.llm.lsh_forest import Forest, plan_forest, find_shared_nodes
from docketry.llm.rows import (
    split_by_possible_match,
    min_row_key,
    select_kept_rows,
    row_key,
    sanitize_text,
)
from docketry.llm.shingles import build_shingle_sets
from docketry.llm.tables import workspace
from docketry.llm.words import iter_text_slices, mix64, sum_groups
from docketry.operators.graph import connected_components
from docketry.operators.groups import lookup
from docketry.sources.storage import Scratch, materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def _compute_sketches(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, forest: Forest
) -> DataFrame:
    """Compute the 128-bit digest, size and LSH forest paths of each row's shingle set."""

    @F.arrow_udf(
        "digest_high BIGINT, digest_low BIGINT, size BIGINT, paths ARRAY<BIGINT>"
    )
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(texts, shingle_words)
            digests = (
                sum_groups(hashes.view(np.int64), offsets)
                for hashes in (shingles, mix64(shingles))
            )
            paths = forest.paths(shingles, offsets)
            path_lists = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * forest.n_trees, paths.ravel()
            )
            yield pa.StructArray.from_arrays(
                [*digests, np.diff(offsets), path_lists],
                [*_DIGEST_COLUMNS, "size", "paths"],
            )

    sketches = docs.select(
        row_key(id_col, text_col),
        compute_sketch(sanitize_text(text_col)).alias("sketch"),
    )
    return sketches.select(
        "row_key", F.monotonically_increasing_id().alias("row_no"), "sketch.*"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set with its ``copies`` count, taking the key and ``set_id`` from its first row."""
    first = F.min(
        F.struct(
            F.isnull("row_key.id"),
            "row_key",
            F.col("row_no").alias("set_id"),
            "size",
            "paths",
        )
    )
    grouped = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        first.alias("first"), F.count("*").alias("copies")
    )
    return grouped.select(
        *_DIGEST_COLUMNS,
        "copies",
        *(f"first.{name}" for name in ("row_key", "set_id", "size", "paths")),
    )


def _build_clusters(sets: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each linked set's link count, cluster size and cluster representative."""
    edges = links.where("set_id != anchor").select(
        F.col("set_id").alias("source"), F.col("anchor").alias("target")
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked = scratch.table(
        sets.select("set_id", "row_key", "copies")
        .join(link_counts, "set_id")
        .join(components, "set_id")
    )
    clusters = linked.groupBy("component").agg(
        min_row_key().alias("leader"), F.sum("copies").alias("class_size")
    )
    with_cluster = lookup(linked, clusters, ["component"], "inner", sized_by=linked)
    return with_cluster.select("set_id", "n_links", "leader", "class_size")


def _similarity_join(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    threshold: float,
    forest: Forest,
    block_shingles: int,
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.table(
            _compute_sketches(docs, id_col, text_col, shingle_words, forest)
        )
        sets = scratch.table(_deduplicate_sets(sketches))
        nodes = scratch.table(find_shared_nodes(sets, forest, scratch))
        set_metadata = sets.select("set_id", "row_key", "copies", "size")
        candidates = scratch.table(
            assign_neighbourhoods(nodes, scratch).join(set_metadata, "set_id")
        )
        texts, _ = split_by_possible_match(
            docs.select(
                row_key(id_col, text_col), sanitize_text(text_col).alias("text")
            ),
            candidates,
        )
        members = scratch.table(
            candidates.join(texts.dropDuplicates(["row_key"]), "row_key")
        )
        links = scratch.table(
            find_links(members, shingle_words, threshold, block_shingles, scratch)
        )
        clusters = _build_clusters(sets, links, scratch)

        representative = F.coalesce("leader", "row_key")
        per_set = sets.join(clusters, "set_id", "left").select(
            *_DIGEST_COLUMNS,
            representative["id"].alias("class_id"),
            F.coalesce("class_size", "copies").alias("class_size"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.when(representative == F.col("row_key"), F.col("set_id")).alias(
                "kept_row"
            ),
        )
        rows = lookup(
            sketches.drop("size", "paths"),
            per_set,
            _DIGEST_COLUMNS,
            "inner",
            sized_by=sketches,
        )
        is_kept = F.col("row_no").eqNullSafe(F.col("kept_row")).alias("kept")
        return materialize(
            rows.select("row_key", "class_id", "class_size", "n_links", is_kept)
        )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    n_trees: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and lowercased. Every link is verified
    against the full texts. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    are far less likely to be missed.

    Returns a materialized table with one row per input row: the id, ``class_id`` (the smallest id in its cluster),
    ``class_size``, ``n_links`` (the number of other rows linked directly to it, including copies), ``kept`` (true for
    the one row retained per cluster) and the ``row_key`` that ``drop_near_duplicates`` needs.

    A text shorter than one shingle is linked only to texts with the same words; null text is treated as empty. Null ids
    sort last, ties on id are broken by text hash, and only one of several identical rows is kept. Empty input returns
    no rows. Other columns are ignored.
    """
    forest = plan_forest(threshold, recall, n_trees)
    clusters = _similarity_join(
        docs, id_col, text_col, shingle_words, threshold, forest, block_shingles
    )
    return clusters.select(F.col("row_key.id").alias(id_col), "*")


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the retained row of each cluster from ``find_near_duplicates``, with all its columns."""
    return select_kept_rows(docs, row_key(id_col, text_col), clusters, text_col)
