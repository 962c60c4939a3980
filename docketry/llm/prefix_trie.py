"""A prefix trie of conversation turns, built as a burst trie (Heinz, Zobel and Williams, 2002).

All conversations start in one container. A container with too many turns bursts: its node becomes a head node, and its
suffixes are split into new containers by the id of their next turn. The remaining containers are partitioned across
tasks, sorted and scanned to build their nodes. Head nodes are computed only by aggregation, so neither a system prompt
shared by most conversations nor an arbitrarily long conversation concentrates its rows in a single task.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.llm.digests import EMPTY_SHA256, with_running_digest
from docketry.llm.rows import sanitize_text
from docketry.llm.tables import workspace
from docketry.operators.groups import find_skewed_key_hashes, lookup
from docketry.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    group_sum,
    sum_before,
)
from docketry.sources.storage import Scratch, materialize

# Maximum number of turns a container can hold before it bursts.
MAX_CONTAINER_TURNS = 4096

_NODE_SCHEMA = (
    "parent_conv_id BIGINT, conv_id BIGINT, depth BIGINT, n_convs BIGINT, n_children BIGINT, n_leaves BIGINT,"
    " saved_tokens BIGINT, turn_id STRING, ends ARRAY<BIGINT>, is_top BOOLEAN"
)
_NODES_PER_BATCH = 10_000

# Conversations that end at a head node are grouped into runs of ids that differ only in this many low bits.
_RUN_BITS = 14


class PrefixTrie(NamedTuple):
    """The trie's nodes and the conversations that end at each. A node is keyed by ``conv_id`` and ``depth``.

    ``nodes`` has ``conv_id`` (the lowest member id), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (code points saved in its subtree by prefix sharing) and its last ``turn_id``.
    ``ends`` has ascending ``conv_ids``, split into runs of bounded length and ordered by ``run``.
    """

    nodes: DataFrame
    ends: DataFrame


class _Node(NamedTuple):
    conv_id: int
    depth: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    turn_id: str
    ends: list[int]
    is_top: bool


def turn_id() -> Column:
    """Return a turn's id: the first 128 bits of a SHA-256 digest of its role and text, treating null as empty."""
    role = sanitize_text("role")
    return F.left(
        F.sha2(F.concat_ws(":", F.length(role), role, sanitize_text("text")), 256),
        F.lit(32),
    ).alias("turn_id")


def _exclusive_prefix_xor(value: Column) -> WindowMeasure:
    def xor_preceding(column: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.bit_xor(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    return WindowMeasure(
        value,
        xor_preceding,
        lambda column, _: F.bit_xor(column),
        lambda left, right: left.bitwiseXOR(right),
    )


def _steps(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per node on each conversation's path, including the root, with the number of remaining turns.

    ``node`` is a 128-bit hash of the prefix. It is an XOR of (depth, turn) hashes, so it can be computed in slices.
    """
    roots = conv_ids.dropna().distinct().withColumn("n_chars", F.lit(0))
    rows = turns.unionByName(roots, allowMissingColumns=True)
    with_depth = OrderedGroups.of(
        rows, ["conv_id"], ["turn", "turn_id"], sized_by=turns
    ).measure(
        depth=sum_before(F.lit(1)),
        n_steps=group_sum(F.lit(1)),
        chars_before=sum_before(F.col("n_chars")),
    )
    terms = {
        half: F.xxhash64(F.lit(half), "depth", "turn_id") for half in ("high", "low")
    }
    hashed = with_depth.measure(
        **{half: _exclusive_prefix_xor(term) for half, term in terms.items()}
    ).rows()
    node = F.struct(
        *(F.col(half).bitwiseXOR(term).alias(half) for half, term in terms.items())
    ).alias("node")
    n_left = (F.col("n_steps") - F.col("depth") - 1).alias("n_left")
    return hashed.select(
        "conv_id", "depth", node, "turn_id", "n_chars", "chars_before", n_left
    )


def _burst(
    steps: DataFrame, max_turns: int, join_on_conv_id: partial, scratch: Scratch
) -> DataFrame:
    """Return the steps at head nodes, each with the head's lowest member id (``owner``) and a ``childless`` flag.

    Each pass processes only the conversations whose container is still too large. A container is never larger than
    its parent, so one pass can burst several levels; each pass covers four times as many as the previous one.
    """
    depth, passes, max_depth = F.col("depth"), [], 1
    while True:
        pass_steps = steps.where(depth <= max_depth)
        containers = pass_steps.groupBy("node", "depth").agg(
            F.sum(F.col("n_left") + 1).alias("n_turns"),
            F.min("conv_id").alias("owner"),
            (F.max("n_left") == 0).alias("childless"),
        )
        heads = containers.where((F.col("n_turns") > max_turns) | (depth == 0)).drop(
            "n_turns", "depth"
        )
        passes.append(
            scratch.table(
                lookup(pass_steps, heads, ["node"], "inner", sized_by=pass_steps).drop(
                    "node"
                )
            )
        )
        pending_ids = (
            passes[-1]
            .where((depth == max_depth) & (F.col("n_left") > 0))
            .select("conv_id")
        )
        if pending_ids.isEmpty():
            return reduce(DataFrame.unionByName, passes)
        steps = scratch.table(
            join_on_conv_id(steps.where(depth > max_depth), pending_ids)
        )
        max_depth = 4 * max_depth + 1


def _find_head_exits(head_steps: DataFrame) -> DataFrame:
    """Find each conversation's last head node and the prefix of head nodes it shares with a lower ``conv_id``."""
    is_non_owner = F.col("owner") != F.col("conv_id")
    return head_steps.groupBy("conv_id").agg(
        F.max("depth").alias("head_depth"),
        F.max("owner").alias("head_conv_id"),
        F.count_if(is_non_owner).alias("first_own_depth"),
        F.max(F.when(is_non_owner, F.col("owner"))).alias("branches_from"),
        F.sum(F.when(is_non_owner, F.col("n_chars")).otherwise(0)).alias(
            "shared_chars"
        ),
        F.count_if(~is_non_owner & F.col("childless")).alias("own_leaves"),
    )


def _build_nodes_from_suffixes(
    head_conv_id: int, head_depth: int, suffixes: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the nodes below a head from sorted suffixes, finalizing each at the first suffix outside its subtree."""
    path = []

    def finalize_nodes(n_kept: int) -> Iterator[tuple]:
        while len(path) > n_kept:
            depth, (last_turn, n_chars, ends, children) = (
                head_depth + len(path),
                path.pop(),
            )
            conv_id = ends[0] if ends else children[0].conv_id
            n_convs = len(ends)
            n_leaves = 0
            saved = 0
            for child in children:
                conv_id = min(conv_id, child.conv_id)
                n_convs = n_convs + child.n_convs
                n_leaves = n_leaves + child.n_leaves
                saved = saved + child.saved_tokens
            saved += (n_convs - 1) * n_chars
            node = _Node(
                conv_id,
                depth,
                n_convs,
                len(children),
                n_leaves or 1,
                saved,
                last_turn,
                ends,
                not path,
            )
            for child in children:
                yield conv_id, *child
            if path:
                path[-1][-1].append(node)
            else:
                yield head_conv_id, *node

    for *_, turn_ids, conv_id, lengths in suffixes:
        prefix_len = 0
        while (
            prefix_len < min(len(path), len(turn_ids))
            and path[prefix_len][0] == turn_ids[prefix_len]
        ):
            prefix_len += 1
        yield from finalize_nodes(prefix_len)
        path += (
            (turn, n_chars, [], [])
            for turn, n_chars in zip(turn_ids[prefix_len:], lengths[prefix_len:])
        )
        path[-1][2].append(conv_id)
    yield from finalize_nodes(0)


def _build_container_nodes(container_steps: DataFrame) -> DataFrame:
    """Build the nodes inside the containers. ``is_top`` marks those whose parent is a head node."""
    head_key = ("head_conv_id", "head_depth")
    schema = StructType.fromDDL(_NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        nodes = (
            node
            for key, group in itertools.groupby(rows, lambda row: row[:2])
            for node in _build_nodes_from_suffixes(*key, group)
        )
        while node_batch := list(itertools.islice(nodes, _NODES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*node_batch))), arrow_schema)

    turns = F.sort_array(F.collect_list(F.struct("depth", "turn_id", "n_chars"))).alias(
        "turns"
    )
    suffixes = container_steps.groupBy("conv_id", *head_key).agg(turns)
    paths = suffixes.select(
        *head_key, F.col("turns.turn_id").alias("turn_ids"), "conv_id", "turns.n_chars"
    )
    partitioned = paths.repartition(*head_key, F.col("turn_ids")[0])
    return partitioned.sortWithinPartitions(
        *head_key, "turn_ids", "conv_id"
    ).mapInArrow(build_partition_nodes, schema)


def _build_head_nodes(members: DataFrame) -> DataFrame:
    """Build the head nodes from their members' steps, joined with ``_find_head_exits`` and the container totals.

    Each child, leaf or container is attributed to its member with the lowest id, and a turn's savings to all of its
    other members. Subtree statistics are therefore sums over members and need not be propagated up level by level.
    """
    depth = F.col("depth")
    first_own_depth = F.col("first_own_depth")
    owner = F.col("owner")
    parent = F.when(depth == first_own_depth, F.col("branches_from")).when(
        depth > first_own_depth, owner
    )
    owns_child = F.when(
        depth < F.col("head_depth"), depth + 1 >= first_own_depth
    ).otherwise(F.isnotnull("n_leaves"))
    saved_in_heads = F.greatest(F.col("shared_chars") - F.col("chars_before"), F.lit(0))
    return members.groupBy(owner.alias("conv_id"), "depth", "turn_id").agg(
        F.max(parent).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(owns_child).alias("n_children"),
        F.sum(F.col("own_leaves") + F.zeroifnull("n_leaves")).alias("n_leaves"),
        F.sum(saved_in_heads + F.zeroifnull("saved_tokens")).alias("saved_tokens"),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_container_turns: int = MAX_CONTAINER_TURNS,
) -> PrefixTrie:
    """Build and materialize the conversation trie from rows of integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the root at depth 0. A node's members are the conversations that start
    with its prefix. ``conversations`` may list additional ``conv_id`` values; those without turns end at the root. The
    result does not depend on ``max_container_turns``. Texts of any length are hashed once and never shuffled.

    Turns are sorted in ascending order, nulls first, with ties broken by ``turn_id``. A null role or text is treated as
    empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. If there are no
    conversations, the trie has no nodes. Other columns are not read.
    """
    conv_id = F.col("conv_id").cast("long")
    with workspace(turns.sparkSession) as scratch:
        hashed = turns.select(
            conv_id, "turn", turn_id(), F.length(sanitize_text("text")).alias("n_chars")
        )
        hashed = scratch.table(hashed.dropna(subset="conv_id"))
        conv_ids = hashed.select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(conversations.select(conv_id))
        steps = scratch.table(_steps(hashed, conv_ids))
        skewed_key_hashes = find_skewed_key_hashes(steps, ["conv_id"])
        join_on_conv_id = partial(
            lookup, keys=["conv_id"], how="inner", frequent=skewed_key_hashes
        )

        head_steps = _burst(steps, max_container_turns, join_on_conv_id, scratch)
        exits = scratch.table(_find_head_exits(head_steps))
        container_nodes = materialize(
            _build_container_nodes(
                join_on_conv_id(steps, exits).where("depth > head_depth")
            )
        )
        container_roots = container_nodes.where("is_top").select(
            "conv_id", "n_leaves", "saved_tokens"
        )
        heads = materialize(
            _build_head_nodes(
                join_on_conv_id(
                    head_steps, exits.join(container_roots, "conv_id", "left")
                )
            )
        )

        run = F.shiftright(conv_id, _RUN_BITS).alias("run")
        runs = head_steps.where("n_left = 0").groupBy("owner", "depth", run)
        ends_at_heads = materialize(
            runs.agg(F.sort_array(F.collect_list(conv_id)).alias("conv_ids"))
        )
    ends = container_nodes.where(F.size("ends") > 0).selectExpr(
        "conv_id", "depth", "0 AS run", "ends AS conv_ids"
    )
    columns = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens turn_id".split()
    return PrefixTrie(
        container_nodes.select(columns).union(heads.select(columns)),
        ends.union(ends_at_heads),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the ascending, comma-joined ids of conversations ending there."""
    node_key = ["conv_id", "depth"]
    pieces = trie.ends.select(
        *node_key, "run", F.array_join("conv_ids", ",").alias("piece")
    )
    digests = (
        with_running_digest(pieces, node_key, "run", ",")
        .groupBy(node_key)
        .agg(F.max_by("sha256", "run").alias("sha256"))
    )
    return trie.nodes.join(digests, node_key, "left").select(
        *trie.nodes.columns,
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root). The result is the corpus with each
    shared prefix stored once."""
    texts = turns.select(
        turn_id(),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).distinct()
    return lookup(nodes, texts, ["turn_id"], sized_by=nodes).select(
        *nodes.columns, "role", "text"
    )
