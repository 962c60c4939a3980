"""Minimum-cost conversation repair: at most one system turn, followed by user/assistant turn pairs.

Spark sorts the turns and detects their faults. The turns then stream through a Viterbi decoder, which buffers only
those whose edit is still undecided. A conversation too long for one task is split into slices: each computes its cost
between every pair of states, the same decoder picks the boundary states, and the slices are repaired in parallel.
"""

import itertools
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.digests import with_running_digest
from docketry.llm.rows import sanitize_text
from docketry.llm.survivors import Transitions, SurvivorPaths, decode
from docketry.operators.groups import find_skewed_key_hashes, lookup
from docketry.operators.ordered import (
    OrderedGroups,
    following,
    number_rows,
    previous_value,
    sum_before,
)
from docketry.session import limit, limit_arrow_batch_size
from docketry.sources.storage import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The state is the previous turn's role: none, system, user or assistant. The final turn transitions to _END.
_STATES = _START, _SYSTEM, _USER, _ASSISTANT = range(4)
_END = len(_STATES)

# The decoder's input alphabet. Each turn is encoded as (role initial, fault, is last turn).
_SYMBOLS = list(itertools.product((None, *"sua"), (None, *FAULTS), (False, True)))

_ORDER = "turn", "role", "text"
_TURNS_PER_PIECE = 256


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for keeping a truncated turn. Keeping a valid turn costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    @property
    def slack(self) -> int:
        """The cost of two insertions and deleting a system turn, after which any state can follow another's edits."""
        return 2 * self.insert + self.delete


def _candidate_edit_scripts(
    state: int, symbol: tuple, costs: EditCosts
) -> Iterator[tuple[list[tuple], int]]:
    """Yield each candidate edit script for one turn as its (edit, new role, cost) steps and the resulting state.

    Insertions are deferred as long as possible, since a later insertion costs the same and its script sorts first.
    """
    initial, fault, is_last = symbol

    def get_expected_turn(from_state: int) -> tuple[str, int]:
        return ("assistant", _ASSISTANT) if from_state == _USER else ("user", _USER)

    def append_insertion(
        steps: list[tuple], from_state: int
    ) -> tuple[list[tuple], int]:
        role, next_state = get_expected_turn(from_state)
        return [*steps, (INSERT, role, costs.insert)], next_state

    candidates = [([(DELETE, None, costs.delete)], state)]
    penalty = costs.truncated * (fault == TRUNCATED)
    if fault not in (BLANK, DUPLICATE):
        if state == _START and initial == "s":
            candidates.append(([(KEEP, None, penalty)], _SYSTEM))
        for steps, from_state in ([], state), append_insertion([], state):
            role, next_state = get_expected_turn(from_state)
            edit = (
                (KEEP, None, penalty)
                if initial == role[0]
                else (REROLE, role, costs.rerole + penalty)
            )
            candidates.append(([*steps, edit], next_state))
    for steps, next_state in candidates:
        while is_last and next_state in (_SYSTEM, _USER):
            steps, next_state = append_insertion(steps, next_state)
        yield steps, _END if is_last else next_state


def _build_automaton(costs: EditCosts) -> tuple[list[Transitions], list[list[tuple]]]:
    """Return each symbol's transitions, sorted by edit codes, and the edit scripts that their labels index."""
    transition_table, scripts = [], []
    for symbol in _SYMBOLS:
        transition_table.append(transitions := {state: [] for state in _STATES})
        for state in _STATES:
            for steps, next_state in sorted(
                _candidate_edit_scripts(state, symbol, costs),
                key=lambda candidate: [step[0] for step in candidate[0]],
            ):
                transitions[state].append(
                    (len(scripts), next_state, sum(cost for *_, cost in steps))
                )
                scripts.append(steps)
    return transition_table, scripts


def _viterbi_decode(
    df: DataFrame,
    get_transitions: Callable,
    slack: int,
    output_col: Column,
    to_array: Callable,
) -> DataFrame:
    """Replace ``symbol``, ``first_state`` and ``last_state`` in sorted rows with their label on the minimum-cost path.

    ``output_col`` supplies the new column's name and type. A batch is buffered only until its last row is decoded.
    """
    input_cols = "symbol", "first_state", "last_state"
    passthrough_cols = df.drop(*input_cols).columns
    schema = df.select(*passthrough_cols, output_col).schema

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches, labels = deque(), []

        def iter_steps() -> Iterator[tuple]:
            for batch in filter(len, batches):
                pending_batches.append(batch.select(passthrough_cols))
                symbols, first_states, last_states = (
                    batch[name].to_pylist() for name in input_cols
                )
                yield from zip(map(get_transitions, symbols), first_states, last_states)

        for label in decode(iter_steps(), slack):
            labels.append(label)
            if len(labels) == len(pending_batches[0]):
                yield pending_batches.popleft().append_column(
                    schema.names[-1], to_array(labels)
                )
                labels = []

    return df.mapInArrow(label_batches, schema)


def _speaker_struct() -> Column:
    return F.struct("turn", F.left("role", F.lit(1)).alias("initial"))


def _classify_turns(positioned_df: DataFrame) -> DataFrame:
    """Derive each turn's ``fault``, ``gap``, ``illegal`` flag and decoder ``symbol``.

    Expects ``seen`` (repeats an earlier turn), ``before`` (the previous speaker) and ``more`` (null on the last turn).
    """
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED)
    )
    initial = _speaker_struct()["initial"]
    prev_speaker = F.col("before")
    role_code = F.zeroifnull(F.array_position(F.lit([*"sua"]), initial))
    fault_code = F.zeroifnull(F.array_position(F.lit([*FAULTS]), F.col("fault")))
    return positioned_df.withColumn("fault", fault).select(
        "conv_id",
        F.col("position").cast("long"),
        *_ORDER,
        "fault",
        F.greatest(F.try_subtract("turn", prev_speaker["turn"]) - 1, F.lit(0)).alias(
            "gap"
        ),
        (
            prev_speaker.isNotNull()
            & ~F.concat(prev_speaker["initial"], initial).isin("su", "ua", "au")
        ).alias("illegal"),
        (
            (role_code * (1 + len(FAULTS)) + fault_code) * 2
            + F.isnull("more").cast("int")
        )
        .cast("int")
        .alias("symbol"),
    )


def _prepare_whole_conversations(turns: DataFrame) -> DataFrame:
    """Sort and classify turns in a single shuffle, and add each conversation's start and end states."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    conversation_window = Window.partitionBy("conv_id").orderBy(*_ORDER, "seen")
    window_cols = {
        "position": F.row_number().over(conversation_window) - 1,
        "before": F.lag(_speaker_struct()).over(conversation_window),
        "more": F.lead(F.lit(True)).over(conversation_window),
    }
    positioned_df = (
        turns.repartition("conv_id")
        .withColumn("seen", F.row_number().over(duplicate_window) > 1)
        .withColumns(window_cols)
    )
    return _classify_turns(
        positioned_df.sortWithinPartitions("conv_id", *_ORDER, "seen")
    ).withColumns(
        {
            "first_state": F.when(F.col("position") == 0, _START),
            "last_state": F.when(F.col("symbol") % 2 == 1, _END),
        }
    )


def _slice_boundary_states(
    sliced_df: DataFrame, transition_table: list[Transitions], slack: int
) -> DataFrame:
    """Return each slice's last position and its entry and exit ``states`` on the minimum-cost path."""

    @F.udf("ARRAY<ARRAY<ARRAY<BIGINT>>>", useArrow=True)
    def compute_slice_costs(symbols: list[int]) -> list:
        decoders = [SurvivorPaths(state, slack) for state in _STATES]
        for decoder, symbol in itertools.product(decoders, symbols):
            decoder.advance(transition_table[symbol])
        return [list(map(list, decoder.costs())) for decoder in decoders]

    def build_slice_transitions(slice_costs: list) -> Transitions:
        return {
            state: [
                ([state, exit_state], exit_state, cost)
                for exit_state, cost in slice_costs[state]
            ]
            for state in _STATES
        }

    slice_costs_df = sliced_df.groupBy("conv_id", "slice").agg(
        compute_slice_costs(
            F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]
        ).alias("symbol"),
        F.max("position").alias("last_position"),
        F.when(F.col("slice") == 0, _START).alias("first_state"),
        F.when(F.max(F.col("symbol") % 2) == 1, _END).alias("last_state"),
    )
    sorted_df = slice_costs_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "slice"
    )
    states = F.lit(None).cast("ARRAY<BIGINT>").alias("states")
    return _viterbi_decode(sorted_df, build_slice_transitions, slack, states, pa.array)


def _prepare_sliced_conversations(
    turns: DataFrame, transition_table: list[Transitions], slack: int
) -> DataFrame:
    """Like ``_prepare_whole_conversations``, but partition by slice, for conversations too long for a single task."""
    indexed_df = turns.withColumn("row_no", F.monotonically_increasing_id())
    positioned = OrderedGroups.of(indexed_df, ["conv_id"], [*_ORDER, "row_no"]).measure(
        position=sum_before(F.lit(1)),
        before=previous_value(_speaker_struct()),
        more=following(F.lit(True)),
    )
    positioned = materialize(
        positioned.rows().withColumn(
            "content", F.sha2(F.to_json(F.struct("role", "text")), 256)
        )
    )
    first_occurrences = positioned.groupBy("conv_id", "content").agg(
        F.min("position").alias("first_position")
    )
    joined_df = lookup(
        positioned,
        first_occurrences,
        ["conv_id", "content"],
        "inner",
        sized_by=positioned,
    )

    position = F.col("position")
    slice_size = limit(turns.sparkSession, "spark.docketry.maxGroupRows")
    classified_df = _classify_turns(
        joined_df.withColumn("seen", position > F.col("first_position"))
    )
    sliced_df = materialize(
        classified_df.withColumn("slice", position - position % slice_size)
    )
    boundary_cols = {
        "first_state": F.when(position == F.col("slice"), F.col("states")[0]),
        "last_state": F.when(position == F.col("last_position"), F.col("states")[1]),
    }
    with_states_df = sliced_df.join(
        _slice_boundary_states(sliced_df, transition_table, slack), ["conv_id", "slice"]
    ).withColumns(boundary_cols)
    sorted_df = with_states_df.repartition("conv_id", "slice").sortWithinPartitions(
        "conv_id", position
    )
    return sorted_df.select(*classified_df.columns, *boundary_cols)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Ties go to the repair whose edit codes sort first.

    Each row is returned with its zero-based ``position``; the first applicable ``fault`` among blank, duplicate (same
    role and text as an earlier turn) and truncated (not ending in ``.``, ``!`` or ``?``); ``gap``, the count of turn
    numbers missing before it; whether its role is ``illegal`` after the previous one; and its ``edits``. The edits are
    structs of ``edit``, new ``role`` and ``cost``: one that keeps (K), re-roles (R) or deletes (D) the turn, plus any
    empty turns inserted (I) around it. Blank and duplicate turns are always deleted.

    Turns are ordered by number (nulls first), then by role and text, so identical rows are adjacent and the later ones
    count as duplicates. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts
    and conversations may have any length. Empty input produces no rows. Other columns are ignored.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise InvalidConfigError(
            "Every edit must cost at least 1, and a truncated turn at least 0."
        )
    limit_arrow_batch_size(turns.sparkSession)
    sanitized_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long"), *sanitized_cols).dropna(
        subset="conv_id"
    )
    transition_table, scripts = _build_automaton(costs)
    if skewed_hashes := find_skewed_key_hashes(turns, ["conv_id"]):
        is_skewed = F.xxhash64("conv_id").isin(skewed_hashes)
        sliced_df = _prepare_sliced_conversations(
            turns.where(is_skewed), transition_table, costs.slack
        )
        prepared_dfs = [
            _prepare_whole_conversations(turns.where(~is_skewed)),
            sliced_df,
        ]
    else:
        prepared_dfs = [_prepare_whole_conversations(turns)]

    scripts = pa.array(
        scripts,
        pa.list_(
            pa.struct({"edit": pa.string(), "role": pa.string(), "cost": pa.int64()})
        ),
    )
    edits = (
        F.lit(None)
        .cast("ARRAY<STRUCT<edit: STRING, role: STRING, cost: BIGINT>>")
        .alias("edits")
    )
    decoded_dfs = (
        _viterbi_decode(
            df, transition_table.__getitem__, costs.slack, edits, scripts.take
        )
        for df in prepared_dfs
    )
    return reduce(DataFrame.unionByName, decoded_dfs)


def _replacement_turns() -> Column:
    """Return the array of (``role``, ``text``) structs that replaces a turn once its edits are applied."""

    def build_turn(edit: Column) -> Column:
        text = F.when(edit["edit"] == INSERT, "").otherwise(F.col("text"))
        return F.struct(
            F.coalesce(edit["role"], "role").alias("role"), text.alias("text")
        )

    return F.transform(
        F.filter("edits", lambda edit: edit["edit"] != DELETE), build_turn
    )


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply ``repair_conversations`` edits, returning ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    exploded_df = repairs.select(
        "conv_id", "position", F.posexplode(_replacement_turns()).alias("step", "said")
    )
    numbered_df = number_rows(exploded_df, ["conv_id"], ["position", "step"], "number")
    return numbered_df.select("conv_id", (F.col("number") - 1).alias("turn"), "said.*")


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` by conversation.

    The columns are ``gaps``, a count for each fault, ``illegal``, ``cost``, ``audit`` (the edit codes in order) and
    ``repaired_sha256`` (the digest of the repaired turns as ``role:text`` lines).
    """
    metrics = {
        "gaps": F.col("gap"),
        **{fault: F.col("fault").eqNullSafe(fault).cast("long") for fault in FAULTS},
        "illegal": F.col("illegal").cast("long"),
        "cost": F.aggregate(
            "edits.cost", F.lit(0).cast("long"), lambda total, cost: total + cost
        ),
    }
    lines = F.transform(
        _replacement_turns(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    ).alias("lines")
    piece_no = (F.col("position") - F.col("position") % _TURNS_PER_PIECE).alias(
        "piece_no"
    )
    grouped_df = repairs.groupBy("conv_id", piece_no).agg(
        *(F.try_sum(metric).alias(name) for name, metric in metrics.items()),
        F.sort_array(
            F.collect_list(
                F.struct("position", F.col("edits.edit").alias("initials"), lines)
            )
        ).alias("run"),
    )
    chunk_text = F.nullif(F.array_join(F.flatten("run.lines"), "\n"), F.lit(""))
    chunks = grouped_df.withColumns(
        {"audit": F.array_join(F.flatten("run.initials"), ""), "piece": chunk_text}
    ).drop("run")
    return (
        with_running_digest(chunks, ["conv_id"], "piece_no", "\n")
        .groupBy("conv_id")
        .agg(
            *(F.try_sum(name).alias(name) for name in metrics),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("piece_no", "audit")))["audit"], ""
            ).alias("audit"),
            F.max_by("sha256", "piece_no").alias("repaired_sha256"),
        )
    )
