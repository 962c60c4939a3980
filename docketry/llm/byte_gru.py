"""A bidirectional GRU for byte-level sequence labelling, implemented in NumPy.

Training uses short sequences, stored as the columns of a ``(steps, batch)`` byte array. Inference takes a stream of any
length, with texts separated by ``PAD``, and propagates the hidden state across each whole text in both directions.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It forces both gates to zero, which resets the hidden state.
PAD = 255

# Upper bound on the update gate, i.e. the fraction of hidden state retained per step. Without it, a unit could depend
# on the start of a text indefinitely, and the segments of a long text would have to be processed sequentially.
MOST_KEPT = 0.9

# A stream is split into lanes (contiguous segments processed as a batch). Convergence is checked after each block.
_LANE_BYTES, _BLOCK_BYTES = 2048, 64

# Hidden states within this tolerance are treated as equal; it is comparable to float32 rounding error.
_STATE_TOLERANCE = 1e-5

# Maximum number of logits (positions times labels) held in memory, and the number of lanes yielded at a time.
_MAX_LOGITS, _LANES_AT_ONCE = 1 << 23, 16

_CACHE_LINE_BYTES = 64

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = slice(None), slice(None, None, -1)


class Weights(NamedTuple):
    """Model parameters. Where applicable, the first axis is the direction and the second indexes the three gates."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_weights(n_hidden: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights with small random values."""
    embedding = rng.normal(0, 0.1, (2, 3, 256, n_hidden))
    embedding[:, _UPDATE] += 1
    embedding[:, :_CANDIDATE, PAD], embedding[:, _CANDIDATE, PAD] = -1e4, 0
    recurrent = rng.normal(0, n_hidden**-0.5, (2, 3, n_hidden, n_hidden))
    output = rng.normal(0, n_hidden**-0.5, (2, n_labels, n_hidden))
    return Weights(
        *(
            array.astype(np.float32)
            for array in (embedding, recurrent, output, np.zeros((n_labels, 1)))
        )
    )


def _forward_steps(
    weights: Weights, direction: int, byte_ids: np.ndarray, state: np.ndarray
) -> Iterator[_Step]:
    """Yield the activations of each time step for one direction. ``byte_ids`` must be in that direction's order."""
    embedding = weights.embedding[direction]
    recurrent = weights.recurrent[direction]
    gate_scales = np.array([1, MOST_KEPT], embedding.dtype).reshape(2, 1, 1) / 2
    for step_ids in byte_ids:
        gates = embedding.take(step_ids, axis=1)
        hidden_proj = state @ recurrent
        # Compute the sigmoid via tanh, which is fastest in NumPy and cannot overflow.
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= gate_scales
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], state)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities in place. Labels are on the second-to-last axis."""
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-2, keepdims=True)
    return logits


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an empty cache-line-aligned array. With NumPy's alignment, SIMD loads and stores may span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def _forward_in_place(
    weights: Weights,
    direction: int,
    byte_ids: np.ndarray,
    init_state: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """In-place ``_forward_steps`` that keeps no activations. Write partial logits to ``out``; return the last state."""
    embedding = weights.embedding[direction]
    recurrent = weights.recurrent[direction].copy()
    recurrent[_CANDIDATE] /= 2
    output, (one, update_scale) = weights.output[direction].T.copy(), np.array(
        [1, MOST_KEPT / 2], init_state.dtype
    )
    buffer = _empty_aligned((7, *init_state.shape), init_state.dtype)
    gates = buffer[:3]
    hidden_proj = buffer[3:6]
    state = buffer[6]
    reset, update, candidate = gates
    sigmoid_gates = gates[:_CANDIDATE]
    gate_proj = hidden_proj[:_CANDIDATE]
    candidate_proj = hidden_proj[_CANDIDATE]
    state[:] = init_state
    for step_ids, step_logits in zip(byte_ids.astype(np.intp), out):
        # Every byte is a valid index, so "wrap" is safe. It avoids the buffering of ``take``'s default mode.
        embedding.take(step_ids, axis=1, out=gates, mode="wrap")
        np.matmul(state, recurrent, out=hidden_proj)
        sigmoid_gates += gate_proj
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += one
        reset *= candidate_proj
        candidate += reset
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= update_scale
        state *= update
        state += candidate
        np.matmul(state, output, out=step_logits)
    return state


def _scan(
    weights: Weights, direction: int, stream: np.ndarray, init_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one direction from ``init_state``. Return its partial ``(steps, lanes, labels)`` logits and final state.

    A sequential scan would not benefit from vectorization, so all lanes run as one batch from a guessed state. Each
    lane is then recomputed from the previous lane's actual final state until it converges with its earlier result. The
    steps needed depend on the network's effective memory. This repeats until no lane's initial state changes.
    """
    order = _DIRECTIONS[direction]
    n_labels = len(weights.bias)
    dtype = weights.bias.dtype
    blocks = (
        stream[order]
        .reshape(-1, _LANE_BYTES // _BLOCK_BYTES, _BLOCK_BYTES)
        .transpose(1, 2, 0)
    )
    n_lanes = blocks.shape[-1]
    logits = np.empty((*blocks.shape, n_labels), dtype)
    states = np.full((len(blocks) + 1, n_lanes, len(init_state)), np.inf, dtype)
    states[0], lanes = init_state, np.arange(n_lanes)
    while len(lanes):
        for i, block in enumerate(blocks):
            all_active = len(lanes) == n_lanes
            block_logits = (
                logits[i]
                if all_active
                else np.empty((_BLOCK_BYTES, len(lanes), n_labels), dtype)
            )
            state = _forward_in_place(
                weights,
                direction,
                block.take(lanes, axis=1),
                states[i, lanes],
                block_logits,
            )
            if not all_active:
                logits[i][:, lanes] = block_logits
            changed = (
                np.abs(state - states[i + 1, lanes]).max(axis=1) > _STATE_TOLERANCE
            )
            lanes = lanes[changed]
            if not len(lanes):
                break
            states[i + 1, lanes] = state[changed]
        lanes = 1 + np.flatnonzero(
            np.abs(states[-1, :-1] - states[0, 1:]).max(axis=1) > _STATE_TOLERANCE
        )
        states[0, lanes] = states[-1, lanes - 1]
    return logits.reshape(_LANE_BYTES, n_lanes, n_labels)[order, order], states[-1, -1]


def _gather_lane_logits(
    logits: np.ndarray, direction: int, start_lane: int
) -> np.ndarray:
    """Return the ``(labels, positions)`` logits for a group of lanes, copying them in memory order."""
    order = _DIRECTIONS[direction]
    lane_logits = logits[:, start_lane : start_lane + _LANES_AT_ONCE][
        order, order
    ].copy()
    return lane_logits[order, order].T.reshape(logits.shape[-1], -1)


def label_stream(
    weights: Weights, byte_ids: np.ndarray, max_logits: int = _MAX_LOGITS
) -> Iterator[np.ndarray]:
    """Yield ``(labels, positions)`` probabilities for consecutive chunks of a byte stream.

    Results match a single continuous pass in each direction. Memory is bounded by chunk size, not stream length.
    """
    chunk_bytes = max(max_logits // len(weights.bias) // _LANE_BYTES, 1) * _LANE_BYTES
    stream = np.pad(byte_ids, (0, -len(byte_ids) % _LANE_BYTES), constant_values=PAD)
    starts = range(0, len(stream), chunk_bytes)
    forward_state = np.zeros(weights.recurrent.shape[-1])
    backward_states = [forward_state]
    for start in reversed(starts[1:]):
        backward_states.append(
            _scan(weights, 1, stream[start : start + chunk_bytes], backward_states[-1])[
                1
            ].copy()
        )
    for start in starts:
        forward, forward_state = _scan(
            weights, 0, stream[start : start + chunk_bytes], forward_state
        )
        backward, _ = _scan(
            weights, 1, stream[start : start + chunk_bytes], backward_states.pop()
        )
        # Restore stream order a few lanes at a time, so results are pooled while still in the CPU cache.
        for lane in range(0, forward.shape[1], _LANES_AT_ONCE):
            logits = (
                _gather_lane_logits(forward, 0, lane)
                + _gather_lane_logits(backward, 1, lane)
                + weights.bias
            )
            yield _softmax(logits)[:, : len(byte_ids) - start - lane * _LANE_BYTES]


def _backprop_through_time(
    steps: list[_Step], grad_output: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the loss gradients with respect to one direction's per-step gate inputs and recurrent weights."""
    prev_states, gates, candidate_proj, _ = (np.stack(values) for values in zip(*steps))
    reset, update, candidate = gates.swapaxes(0, 1)
    # Local derivatives of each step's hidden state with respect to its gate inputs.
    grad_candidate = (1 - update) * (1 - candidate**2)
    grad_reset = grad_candidate * candidate_proj * 2 * reset * (1 - reset)
    grad_update = (prev_states - candidate) * 2 * update * (1 - update / MOST_KEPT)
    grad_inputs = np.stack([grad_reset, grad_update, grad_candidate], axis=1)
    grad_hidden_proj = np.stack(
        [grad_reset, grad_update, grad_candidate * reset], axis=1
    )

    grad_state = 0
    recurrent_t = recurrent.swapaxes(1, 2).copy()
    for step in reversed(range(len(steps))):
        grad_state = grad_state + grad_output[step]
        grad_inputs[step] *= grad_state
        grad_hidden_proj[step] *= grad_state
        grad_state = grad_state * update[step] + (
            grad_hidden_proj[step] @ recurrent_t
        ).sum(axis=0)
    return grad_inputs, (prev_states.swapaxes(1, 2)[:, None] @ grad_hidden_proj).sum(
        axis=0
    )


def loss_and_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss over non-padding positions and its gradients, given per-position labels."""
    init_state = np.zeros(
        (byte_ids.shape[1], weights.recurrent.shape[-1]), weights.recurrent.dtype
    )
    activations = [
        list(_forward_steps(weights, direction, byte_ids[order], init_state))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [np.stack([step.state for step in steps]) for steps in activations]
    partial_logits = (
        output @ hidden[order].swapaxes(1, 2)
        for output, hidden, order in zip(weights.output, states, _DIRECTIONS)
    )
    probabilities = _softmax(sum(partial_logits) + weights.bias)
    loss_weights = ((byte_ids != PAD) / np.count_nonzero(byte_ids != PAD)).astype(
        probabilities.dtype
    )[:, None]
    one_hot_labels = labels[:, None] == np.arange(len(weights.bias))[:, None]
    loss = -(
        loss_weights * one_hot_labels * np.log(np.maximum(probabilities, 1e-30))
    ).sum()
    grad_logits = (probabilities - one_hot_labels) * loss_weights

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    used_ids = np.flatnonzero(np.bincount(byte_ids.ravel())[:PAD])
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, activations)):
        grads.output[direction] = (grad_logits[order] @ states[direction]).sum(axis=0)
        grad_output = grad_logits[order].swapaxes(1, 2) @ weights.output[direction]
        grad_inputs, grads.recurrent[direction] = _backprop_through_time(
            steps, grad_output, weights.recurrent[direction]
        )
        one_hot_ids = (used_ids[:, None] == byte_ids[order].ravel()).astype(
            grad_inputs.dtype
        )
        grads.embedding[direction][:, used_ids] = one_hot_ids @ grad_inputs.swapaxes(
            0, 1
        ).reshape(3, byte_ids.size, -1)
    return float(loss), grads


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_updates: int,
    lr: float,
) -> Weights:
    """Train on batches of bytes and labels using Adam, gradient clipping and a learning rate that decays to zero."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (byte_ids, labels) in zip(range(1, n_updates + 1), batches):
        _, grads = loss_and_gradients(weights, byte_ids, labels)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / n_updates))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad /= max(grad_norm, 1)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
