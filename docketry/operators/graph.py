"""Graph algorithms as iterative joins, checkpointed to shared storage so executor loss recomputes only one iteration.

The checkpoints are deleted as soon as the result has been written.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.operators.groups import lookup
from docketry.session import limit
from docketry.sources.storage import Scratch, materialize, write_with_metrics

# By default, PageRank squares its matrix if the two-hop path count is at most this or twice the initial edge count.
_DEFAULT_MAX_PATHS = 1_000_000


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salting_candidate(df: DataFrame, n_rows: float) -> DataFrame | None:
    """Return the materialized DataFrame to sample for skew, or None if it is too small to need salting."""
    return (
        df if n_rows > limit(df.sparkSession, "spark.docketry.maxGroupRows") else None
    )


def connected_components(
    edges: DataFrame, rank: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(source, target)`` with a representative of its ``component``.

    Each iteration merges every node into the lowest-ranked node of its closed neighbourhood and drops converged
    components (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). The iteration count is logarithmic in the
    length of the longest path, provided that ``rank`` is random along it. Ranking likely hubs first saves iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        return materialize(_contract_graph(edges, rank, scratch))


def _contract_graph(
    edges: DataFrame, rank: Callable[[Column], Column], scratch: Scratch
) -> DataFrame:
    endpoints, mappings = ("source", "target"), []
    min_endpoint = F.least(
        *(
            F.struct(rank(F.col(c)).alias("rank"), F.col(c).alias("id"))
            for c in endpoints
        )
    )
    edges = scratch.table(edges.distinct())
    while (n_edges := edges.count()) or not mappings:
        incident_edges = edges.select(
            F.explode(F.array(*endpoints)).alias("node"), *endpoints
        )
        mapping = scratch.table(
            incident_edges.groupBy("node").agg(
                F.min(min_endpoint)["id"].alias("component")
            )
        )
        mappings.append((mapping, _salting_candidate(mapping, n_edges)))
        sized_by = _salting_candidate(edges, n_edges)
        for endpoint in endpoints:
            edges = lookup(
                edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
                sized_by,
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        cross_edges = edges.where(F.col("source") != F.col("target"))
        edges = scratch.table(
            cross_edges.select(F.least(*endpoints), F.greatest(*endpoints))
            .toDF(*endpoints)
            .distinct()
        )

    labels, _ = mappings.pop()
    for mapping, sized_by in reversed(mappings):
        relabelled = lookup(
            mapping, labels.toDF("component", "final"), ["component"], sized_by=sized_by
        )
        labels = relabelled.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to rows of ``(node, parent)``; both are null if the path leads to a cycle.

    Uses pointer jumping: each iteration points unresolved nodes at their ancestor's ancestor, doubling the distance
    covered. If an iteration resolves no nodes, the remaining ones cannot reach a root.
    """
    with Scratch(nodes.sparkSession) as scratch:
        return materialize(_run_pointer_jumping(nodes, scratch))


def _run_pointer_jumping(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    is_root = F.col("parent").isNull()
    state = nodes.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("int").alias("depth"),
        is_root.alias("arrived"),
    )
    resolved = []
    while True:
        state, metrics = write_with_metrics(
            state, scratch.path(), n_nodes=F.count("*"), n_arrived=F.count_if("arrived")
        )
        if metrics["n_arrived"] in (0, metrics["n_nodes"]):
            break
        ancestors = _union(state, *resolved).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "arrived").alias("next"),
        )
        resolved.append(state.where("arrived"))
        pending = state.where(~F.col("arrived"))
        state = lookup(
            pending,
            ancestors,
            ["ancestor"],
            "inner",
            _salting_candidate(pending, metrics["n_nodes"]),
        ).select(
            "node",
            "parent",
            "next.ancestor",
            (F.col("depth") + F.col("next.depth")).alias("depth"),
            "next.arrived",
        )
    return _union(state, *resolved).select(
        "node",
        "parent",
        F.when(F.col("arrived"), F.col("ancestor")).alias("root"),
        F.when(F.col("arrived"), F.col("depth")).alias("depth"),
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_paths: int | None = None,
) -> DataFrame:
    """Add the PageRank ``score`` to ``nodes``, one row per ``node``, given distinct edges ``(source, target)``.

    Dangling nodes distribute their score uniformly. That only scales the solution, so the scores are the normalized
    power series 1 + M·1 + M²·1 + ..., where M is the damped transition matrix. Terms are added until the scores'
    total error is below ``tolerance``.

    Citations rarely form long paths, so M² tends to be sparser than M. Each iteration counts the two-hop paths; if
    there are at most ``max_paths`` it squares M, which doubles the terms summed. Otherwise it adds a single term.
    """
    with Scratch(nodes.sparkSession) as scratch:
        return materialize(
            _sum_power_series(nodes, edges, damping, tolerance, max_paths, scratch)
        )


def _sum_power_series(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    max_paths: int | None,
    scratch: Scratch,
) -> DataFrame:
    edge_weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    links = scratch.table(
        lookup(edges, edge_weights, ["source"], "inner", sized_by=edges)
    )
    # The state holds the links and, in rows with a null source, each target's residual (``share``) and accumulated
    # (``settled``) weight. Invariant: the series equals 1 + settled + (I + links + links² + ...)·residual.
    residual = links.groupBy("target").agg(
        F.sum("share").alias("share"), F.lit(0.0).alias("settled")
    )
    state = _union(links, residual)
    decay = damping
    is_link = F.col("source").isNotNull()
    stats = _collect_path_stats(state)
    allowed_error = tolerance * stats.weight
    if max_paths is None:
        max_paths = max(2 * stats.n_links, _DEFAULT_MAX_PATHS)

    while stats.moving_on > allowed_error * (1 - decay):
        links = state.where(is_link)
        residual = state.where(~is_link)
        if stats.n_paths <= max_paths:
            parts = [
                residual,
                _extend_paths(state, links, _salting_candidate(links, stats.n_links)),
            ]
            decay = decay**2
        else:
            settled = residual.withColumns(
                {"settled": F.col("settled") + F.col("share"), "share": F.lit(0.0)}
            )
            # A node with no residual never receives weight again, so its outgoing links can be pruned.
            active_sources = residual.where(F.col("share") > 0).select(
                F.col("target").alias("source")
            )
            parts = [
                settled,
                _extend_paths(residual, links),
                lookup(links, active_sources, ["source"], "left_semi"),
            ]
        state = scratch.table(
            _union(*parts)
            .groupBy("source", "target")
            .agg(*_sum_aggregates(share="share", settled="settled"))
        )
        stats = _collect_path_stats(state)

    node_weights = state.where(~is_link).withColumnRenamed("target", "node")
    score = (1 + F.coalesce(F.col("settled") + F.col("share"), F.lit(0.0))) / (
        nodes.count() + stats.weight
    )
    return nodes.join(node_weights, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _sum_aggregates(**columns: Column | str) -> list[Column]:
    return [
        F.coalesce(F.sum(column), F.lit(0.0)).alias(name)
        for name, column in columns.items()
    ]


def _collect_path_stats(state: DataFrame) -> Row:
    """Return the link and two-hop path counts, the total weight so far, and the weight one more hop would add."""
    endpoints = state.select(
        "*", F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    is_source = F.col("end") == 0
    is_link = F.col("source").isNotNull()
    node_aggs = _sum_aggregates(
        n_out=F.when(is_link & is_source, 1.0),
        n_in=F.when(is_link & ~is_source, 1.0),
        passed_on=F.when(is_link & is_source, F.col("share")),
        moving=F.when(~is_link & ~is_source, F.col("share")),
        settled=F.when(~is_source, F.col("settled")),
    )
    global_aggs = _sum_aggregates(
        n_links="n_out",
        n_paths=F.col("n_in") * F.col("n_out"),
        weight=F.col("settled") + F.col("moving"),
        moving_on=F.col("moving") * F.col("passed_on"),
    )
    return endpoints.groupBy("node").agg(*node_aggs).agg(*global_aggs).collect()[0]


def _extend_paths(
    paths: DataFrame, links: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    next_hops = links.select("source", "target", "share").toDF(
        "target", "beyond", "onward"
    )
    joined = lookup(paths, next_hops, ["target"], "inner", sized_by)
    return joined.select(
        "source",
        F.col("beyond").alias("target"),
        (F.col("share") * F.col("onward")).alias("share"),
    )
