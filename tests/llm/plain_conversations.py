"""Test data helpers and pure-Python reference implementations of the conversation operators. All turns are synthetic."""

import functools
import hashlib
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.queries import TABLE_SCHEMAS


def create_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS["conversations"]).coalesce(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group (turn, role, text) rows by conversation, sorted by turn (nulls first), then by role and text."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    conversations.pop(None, None)
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row))
        for key, turns in conversations.items()
    }


def build_trie_nodes(paths: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Build the expected prefix trie nodes by brute force from each conversation's (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[tuple(path[:depth])].append(conv_id)
    children = defaultdict(list)
    subtree = defaultdict(list)
    for node in conv_ids_by_node:
        children[node[:-1]] += [node] * bool(node)
        for depth in range(len(node) + 1):
            subtree[node[:depth]].append(node)
    return [
        {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[subnode] for subnode in subtree[node]),
            "saved_tokens": sum(
                (len(conv_ids_by_node[subnode]) - 1) * len(subnode[-1][1])
                for subnode in subtree[node]
                if subnode
            ),
            "ends_sha256": sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(paths[conv_id]) == len(node)
                )
            ),
        }
        for node, conv_ids in conv_ids_by_node.items()
    ]


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int, role: str, text: str) -> str | None:
        if not (trimmed := text.strip(" \t\n\v\f\r")):
            return "blank"
        return (
            "duplicate"
            if (role, text) in turns[:index]
            else None if trimmed[-1] in ".!?" else "truncated"
        )

    return [classify_fault(index, *turn) for index, turn in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: tuple = (1, 2, 5, 5)
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost repair.

    Tries every edit at every position and breaks ties by comparing full audit strings.
    """
    (relabel_cost, delete_cost, insert_cost, truncation_cost), faults = (
        costs,
        find_faults(turns),
    )

    @functools.cache
    def repair_suffix(index: int, role_initials: str, n_inserted: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return float("inf"), "", ()
        role_initials, candidates = role_initials.replace("uaua", "ua"), []

        def add_candidate(cost: int, edit_code: str, output_turns: tuple) -> None:
            next_state = (index, n_inserted + 1) if edit_code == "I" else (index + 1, 0)
            suffix = repair_suffix(
                next_state[0],
                role_initials + "".join(role[:1] or "?" for role, _ in output_turns),
                next_state[1],
            )
            candidates.append(
                (cost + suffix[0], edit_code + suffix[1], output_turns + suffix[2])
            )

        for new_role in ("user", "assistant") * (n_inserted < 3):
            add_candidate(insert_cost, "I", ((new_role, ""),))
        if index == len(turns):
            candidates.append(
                (
                    0 if re.fullmatch("(s?(ua)+)?", role_initials) else float("inf"),
                    "",
                    (),
                )
            )
        else:
            add_candidate(delete_cost, "D", ())
            if faults[index] in (None, "truncated"):
                penalty = truncation_cost * bool(faults[index])
                add_candidate(penalty, "K", (turns[index],))
                for new_role in ("user", "assistant"):
                    add_candidate(
                        relabel_cost + penalty, "R", ((new_role, turns[index][1]),)
                    )
        return min(candidates)

    # Filling the cache from the end keeps the recursion shallow.
    for start, prefix_initials in itertools.product(
        reversed(range(len(turns))), ["", *"s u ua uau su sua suau".split()]
    ):
        repair_suffix(start, prefix_initials, 0)
    return repair_suffix(0, "", 0)


def expected_repair_row(
    conv_id: int, rows: list[tuple], costs: tuple = (1, 2, 5, 5)
) -> dict:
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired_turns = find_min_cost_repair(turns, costs)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            fault: find_faults(turns).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in itertools.pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(map(":".join, repaired_turns))),
    }
