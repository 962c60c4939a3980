"""Online Viterbi decoding that emits labels as soon as all survivor paths agree on them."""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

# Maps each state to its outgoing transitions as (label, next state, cost), in tie-breaking order.
Transitions = Mapping[int, Sequence[tuple[Any, int, int]]]


class _Backpointer:
    __slots__ = "label", "parent", "n_references"

    def __init__(self, label: Any, parent: "_Backpointer | None"):
        self.label = label
        self.parent = parent
        self.n_references = 1
        if parent is not None:
            parent.n_references += 1


class SurvivorPaths:
    """The minimum-cost path to each state, stored as a tree of reference-counted backpointers.

    A backpointer is freed when no survivor path references it. Once the oldest step has only one left, it is the common
    ancestor of all survivors, so its label is emitted and removed. Memory usage thus depends only on undecided steps.

    Survivors are stored in lexicographic label order. Extending them in that order also visits full paths in
    lexicographic order, so ties are broken on the entire undecided suffix in constant time, regardless of its length.

    ``slack`` is an upper bound on the difference in remaining cost between any two states. Paths that exceed the
    minimum cost by more than this are pruned, since they cannot be optimal and would only delay coalescence.
    """

    def __init__(self, state: int, slack: int):
        self._paths: dict[int, tuple[int, _Backpointer | None]] = {state: (0, None)}
        self._steps: deque[list[_Backpointer]] = deque()
        self._slack = slack

    @property
    def n_undecided(self) -> int:
        """Number of steps whose label has not been emitted yet."""
        return len(self._steps)

    def costs(self) -> list[tuple[int, int]]:
        """Return (state, cost) for each survivor path, in tie-breaking order."""
        return [(state, cost) for state, (cost, _) in self._paths.items()]

    def advance(self, transitions: Transitions) -> list:
        """Advance one step and return any newly finalized labels."""
        best = {}
        for state, (cost, leaf) in self._paths.items():
            for label, next_state, transition_cost in transitions[state]:
                if (
                    next_state not in best
                    or cost + transition_cost < best[next_state][0]
                ):
                    best.pop(next_state, None)
                    best[next_state] = cost + transition_cost, label, leaf
        bound = min(cost for cost, _, _ in best.values()) + self._slack
        paths = {
            state: (cost, _Backpointer(label, leaf))
            for state, (cost, label, leaf) in best.items()
            if cost <= bound
        }
        for _, leaf in self._paths.values():
            self._release(leaf)
        self._paths = paths
        self._steps.append([leaf for _, leaf in paths.values()])
        return self._coalesced()

    def finish(self, state: int) -> list:
        """End the sequence in the given state and return the remaining labels."""
        for other_state, (_, leaf) in self._paths.items():
            if other_state != state:
                self._release(leaf)
        return self._coalesced()

    def _release(self, pointer: _Backpointer | None) -> None:
        for step in reversed(self._steps):
            pointer.n_references -= 1
            if pointer.n_references:
                return
            step.remove(pointer)
            pointer = pointer.parent

    def _coalesced(self) -> list:
        labels = []
        while self._steps and len(self._steps[0]) == 1:
            (ancestor,) = self._steps.popleft()
            ancestor.parent = None
            labels.append(ancestor.label)
        return labels


def decode(
    steps: Iterable[tuple[Transitions, int | None, int | None]], slack: int
) -> Iterator:
    """Decode consecutive sequences, yielding one label per step. Output lags input by the number of undecided steps.

    Each step is (transitions, start state, end state). The start state is set only on a sequence's first step, and the
    end state only on its last.
    """
    for transitions, start_state, end_state in steps:
        if start_state is not None:
            survivors = SurvivorPaths(start_state, slack)
        yield from survivors.advance(transitions)
        if end_state is not None:
            yield from survivors.finish(end_state)
