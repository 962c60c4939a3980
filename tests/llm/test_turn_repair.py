"""Tests that repairs match an exhaustive search, even across slices. Turns are synthetic and deliberately malformed."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from docketry.errors import InvalidConfigError
from docketry.llm import turn_repair
from docketry.llm.survivors import SurvivorPaths, decode
from tests.llm.corpus import collect_sorted_tuples, with_clashing_columns
from tests.llm.plain_conversations import (
    group_by_conversation,
    expected_repair_row,
    create_turns_df,
)
from tests.support import assert_same_rows, settings

ROLES = ["system", "user", "assistant", "tool"]
SMALL_TASK_SETTINGS = {
    "spark.docketry.maxGroupRows": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def assert_min_cost_repairs(turns, rows, costs=turn_repair.EditCosts()):
    report = turn_repair.summarize_repairs(
        turn_repair.repair_conversations(turns, costs)
    )
    assert_same_rows(
        report,
        [
            expected_repair_row(conv_id, conv_rows, costs)
            for conv_id, conv_rows in group_by_conversation(rows).items()
        ],
    )


def random_rows(rng: random.Random, conv_id: int, n_turns: int) -> list[tuple]:
    def generate_text(turn: int) -> str | None:
        texts = [
            f"Fine {turn}.",
            f"Well {turn}?\n",
            f"cut {turn}",
            "Again!",
            " \t",
            None,
        ]
        return rng.choices(texts, [9, 3, 3, 2, 1, 1])[0]

    role_weights = rng.choice([[1, 1, 1, 1], [1, 6, 6, 0], [0, 1, 0, 0]])
    turn_numbers = (rng.choice([None, *range(2 * n_turns)]) for _ in range(n_turns))
    return [
        (conv_id, number, rng.choices(ROLES, role_weights)[0], generate_text(turn))
        for turn, number in enumerate(turn_numbers)
    ]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
        ("user", "And th"),
    ]
    rows = [(1, turn, *message) for turn, message in zip([0, 1, 1, 2, 5], messages)]
    repairs = turn_repair.repair_conversations(create_turns_df(spark, rows))
    summary_cols = "gaps blank duplicate truncated illegal cost audit".split()
    assert collect_sorted_tuples(
        turn_repair.summarize_repairs(repairs), *summary_cols
    ) == [(2, 0, 1, 1, 3, 5, "KKDRD")]
    assert collect_sorted_tuples(
        turn_repair.apply_repairs(repairs), "turn", "role", "text"
    ) == [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "Because.")]
    assert len(repairs.limit(2).collect()) == 2


def test_inserts_missing_turns_when_insert_cost_is_low(spark):
    turns = create_turns_df(
        spark,
        [
            (1, 0, "system", "Hi."),
            (2, 0, "assistant", "Yes."),
            (2, 1, "user", "Thanks."),
        ],
    )
    repairs = turn_repair.repair_conversations(
        turns, turn_repair.EditCosts(rerole=9, delete=9, insert=1)
    )
    assert collect_sorted_tuples(
        turn_repair.apply_repairs(repairs), "conv_id", "turn", "role", "text"
    ) == [
        (1, 0, "system", "Hi."),
        (1, 1, "user", ""),
        (1, 2, "assistant", ""),
        (2, 0, "user", ""),
        (2, 1, "assistant", "Yes."),
        (2, 2, "user", "Thanks."),
        (2, 3, "assistant", ""),
    ]
    with pytest.raises(InvalidConfigError):
        turn_repair.repair_conversations(turns, turn_repair.EditCosts(insert=0))


@pytest.mark.parametrize("costs", [(1, 2, 5, 5), (1, 1, 1, 0), (3, 4, 1, 2)])
def test_repairs_are_optimal_for_all_short_role_sequences_and_malformed_conversations(
    spark, costs
):
    sequences = [
        roles
        for length in range(1, 6)
        for roles in itertools.product(ROLES, repeat=length)
    ]
    rows = [
        (n, turn, role, f"{turn}.")
        for n, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    rng = random.Random(0)
    rows += [
        row for n in range(1, 400) for row in random_rows(rng, -n, rng.randint(1, 25))
    ]
    assert_min_cost_repairs(
        create_turns_df(spark, rows), rows, turn_repair.EditCosts(*costs)
    )


@pytest.mark.parametrize("costs", [(1, 2, 5, 5), (2, 3, 1, 0)])
def test_sliced_conversations_get_the_same_repairs(spark, costs):
    rng = random.Random(1)
    rows = [
        row for n in range(40) for row in random_rows(rng, n, rng.randint(1, 60))
    ] + random_rows(rng, 50, 300)
    # In these conversations, whether the first turn is deleted is not determined until the last turn.
    rows += [(n, turn, "user", f"{turn}.") for n in (100, 101) for turn in range(n)]
    rows += [(200, 1, "user", "Same.")] * 50
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_min_cost_repairs(
            create_turns_df(spark, rows), rows, turn_repair.EditCosts(*costs)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, None, "user", "a."),
        (2, None, "", "b."),
        (None, 0, "user", "lost."),
    ]
    rows += [(3, 0, "user", "long " * 400_000 + "." + " " * 100_000)]
    rows += [(3, 4, "agent", "Yes!"), (3, 4, "agent", "Yes!"), (4, 0, "User", "")]
    assert_min_cost_repairs(with_clashing_columns(create_turns_df(spark, rows)), rows)
    assert_min_cost_repairs(create_turns_df(spark, []), [])
    assert turn_repair.apply_repairs(
        turn_repair.repair_conversations(create_turns_df(spark, []))
    ).isEmpty()


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=9, max_size=9), min_size=1, max_size=6
    ),
    st.integers(0, 2),
)
def test_decoder_returns_first_min_cost_path(cost_tables, last_state):
    def path_cost(path):
        return sum(
            table[3 * state + next_state]
            for table, state, next_state in zip(cost_tables, (0, *path), path)
        )

    transitions = [
        {
            src: [(dst, dst, table[3 * src + dst]) for dst in range(3)]
            for src in range(3)
        }
        for table in cost_tables
    ]
    unconstrained = [None] * (len(cost_tables) - 1)
    paths = [
        path
        for path in itertools.product(range(3), repeat=len(cost_tables))
        if path[-1] == last_state
    ]
    assert tuple(
        decode(
            zip(transitions, [0, *unconstrained], [*unconstrained, last_state]), slack=2
        )
    ) == min(paths, key=path_cost)


def test_decoder_emits_decided_steps_and_keeps_buffer_bounded():
    transitions, _ = turn_repair._build_automaton(turn_repair.EditCosts())
    symbols = [
        turn_repair._SYMBOLS.index((initial, None, False))
        for initial in "ua" * 20 + "a"
    ]
    survivors = SurvivorPaths(0, turn_repair.EditCosts().slack)
    n_decided = 0
    max_undecided = 0
    for symbol in symbols * 500:
        n_decided += len(survivors.advance(transitions[symbol]))
        max_undecided = max(max_undecided, survivors.n_undecided)
    assert max_undecided < 12 and n_decided + survivors.n_undecided == 500 * len(
        symbols
    )
