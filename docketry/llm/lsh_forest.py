"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) that generates candidate shingle sets to compare.

Each set's MinHash values define a path in each of several prefix tries. Two sets with Jaccard similarity s share a
prefix of length d in one tree with probability s^d, so the number of trees in which they collide is binomial.
Prefixes are shortened until a pair at the threshold collides in some tree with the target recall. With even shorter
prefixes it collides in several, so a set can skip its largest nodes (following Ahle, Aumüller and Pagh, 2017).
Each set uses the prefix length that yields the fewest candidates. Sets that share only boilerplate collide in few
trees, so they are rarely compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.words import mix64
from docketry.operators.groups import lookup
from docketry.sources.storage import Scratch

# A path is packed into a 64-bit integer, so sorted paths form a trie and a node is a range. From high bits to low, it
# holds a hash of the tree and the shortest prefix, a digit for each longer prefix, and bits reserved for a node's level.
_MAX_DEPTH = 16
_MAX_LEVELS = 3
_DIGIT_BITS = 8
_LEVEL_BITS = 2


@dataclass(frozen=True)
class Forest:
    """A forest of ``n_trees`` tries with ``depth`` MinHash values per path. When paths are truncated by ``level``
    values, a search can skip ``spare_trees[level]`` trees."""

    n_trees: int
    depth: int
    spare_trees: tuple[int, ...]

    def paths(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row for each non-empty set of shingle hashes, with one path per tree."""
        values = shingles.astype(np.uint32)
        factors = (
            mix64(np.arange(1, self.n_trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, offsets[:-1]) for factor in factors],
            np.uint64,
        )

        prefix = mix64(np.arange(1, self.n_trees + 1, dtype=np.uint64))[:, None]
        prefixes = []
        for minhash in minhashes.reshape(self.depth, self.n_trees, -1):
            prefixes.append(prefix := mix64(prefix + minhash))
        paths, *longer_prefixes = prefixes[-len(self.spare_trees) :]
        for prefix in longer_prefixes:
            paths = paths << _DIGIT_BITS | prefix >> (64 - _DIGIT_BITS)
        return (paths << _LEVEL_BITS).view(np.int64).T


def plan_forest(threshold: float, recall: float, n_trees: int) -> Forest:
    """Choose forest parameters that achieve at least ``recall`` for pairs whose similarity equals ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise InvalidConfigError(
            "The threshold must lie in (0, 1] and the recall in (0, 1)."
        )

    def count_spare_trees(depth: int) -> int:
        # The choice of level is data-dependent, so the false negative budget is split across the levels.
        p_match = threshold**depth
        max_miss_rate = (1 - recall) / _MAX_LEVELS
        binomial_pmf = [
            math.comb(n_trees, k) * p_match**k * (1 - p_match) ** (n_trees - k)
            for k in range(n_trees)
        ]
        return (
            int(np.searchsorted(np.cumsum(binomial_pmf), max_miss_rate, side="right"))
            - 1
        )

    for depth in range(_MAX_DEPTH, 0, -1):
        if count_spare_trees(depth) >= 0:
            return Forest(
                n_trees,
                depth,
                tuple(map(count_spare_trees, range(depth, 0, -1)[:_MAX_LEVELS])),
            )
    raise InvalidConfigError(
        f"{n_trees} trees cannot reach a recall of {recall} at a threshold of {threshold}."
    )


def _truncated_bits(level: int) -> int:
    return _LEVEL_BITS + level * _DIGIT_BITS


def _find_shared_prefix_paths(sets: DataFrame, forest: Forest) -> DataFrame:
    """Sort the paths and keep those that share their shortest prefix with an adjacent path.

    Sorting spreads a skewed node across many tasks. Paths at batch boundaries are kept unconditionally.
    """
    shift = _truncated_bits(len(forest.spare_trees) - 1)

    def filter_shared_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same_prefix = np.concatenate(
                [[True], np.diff(batch["path"].to_numpy() >> shift) == 0, [True]]
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])

    paths = sets.select(F.explode("paths").alias("path"), "set_id")
    return paths.orderBy("path", "set_id").mapInArrow(
        filter_shared_prefixes, paths.schema
    )


def _total_size(nodes: Column) -> Column:
    return F.aggregate(
        nodes, F.lit(0).cast("bigint"), lambda total, node: total + node["size"]
    )


def find_shared_nodes(sets: DataFrame, forest: Forest, scratch: Scratch) -> DataFrame:
    """Find the trie nodes that each set shares with others, given a materialized table of ``set_id`` and ``paths``.

    Returns ``set_id``, ``node``, ``searches`` (whether the set must be compared with the node's other members) and
    ``crowd`` (the size and ID of the largest node that the set searches, if any).
    """
    levels = range(len(forest.spare_trees))
    ancestors = (
        F.col("path").bitwiseAND(-1 << _truncated_bits(level)) + level
        for level in levels
    )
    paths = scratch.table(_find_shared_prefix_paths(sets, forest))
    members = paths.select("set_id", F.explode(F.array(*ancestors)).alias("node"))
    sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")

    def collect_nodes_by_size(level: int) -> Column:
        on_level = F.col("node").bitwiseAND((1 << _LEVEL_BITS) - 1) == level
        return F.sort_array(
            F.collect_list(F.when(on_level, F.struct("size", "node"))), asc=False
        )

    with_sizes = lookup(members, sizes, ["node"], "inner", sized_by=members)
    per_set = with_sizes.groupBy("set_id").agg(
        F.array(*map(collect_nodes_by_size, levels)).alias("nodes")
    )
    required = (
        F.slice(F.col("nodes")[level], forest.spare_trees[level] + 1, forest.n_trees)
        for level in levels
    )
    cheapest = F.array_min(
        F.array(
            *(F.struct(_total_size(nodes), nodes.alias("nodes")) for nodes in required)
        )
    )
    selected = per_set.select("set_id", "nodes", cheapest["nodes"].alias("searched"))
    return selected.withColumn("shared", F.explode(F.flatten("nodes"))).select(
        "set_id",
        "shared.node",
        F.array_contains("searched", F.col("shared")).alias("searches"),
        F.get("searched", 0).alias("crowd"),
    )
