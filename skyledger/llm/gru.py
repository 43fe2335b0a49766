"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Windows are the columns of a ``(length, batch)`` array of byte values, padded with ``PAD``. The forward and
backward directions are computed in the same step, so the weights have a direction axis of size 2 as well as a
gate axis of size 3: update, reset and candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1
_PAD_GATE_BIAS = 60.0


class Network(NamedTuple):
    """The model weights, or their gradients, which have the same shapes."""

    inputs: np.ndarray  # (gates, directions * vocab_size, hidden_size)
    recurrent: np.ndarray  # (gates, directions, hidden_size, hidden_size)
    output: np.ndarray  # (directions, num_labels, hidden_size)
    bias: np.ndarray  # (num_labels,)


def init_network(
    num_labels: int,
    hidden_size: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> Network:
    """Initialize random weights. Padding saturates the update gate, so it preserves the state and gets no gradient."""
    inputs = rng.normal(0, 0.5, (3, 2, _VOCAB_SIZE, hidden_size))
    inputs[0] += np.linspace(-1, 3, hidden_size)
    inputs[0, :, PAD] = _PAD_GATE_BIAS
    recurrent = rng.normal(0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
    output = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
    weights = (
        inputs.reshape(3, -1, hidden_size),
        recurrent,
        output,
        np.zeros(num_labels),
    )
    return Network(*(param.astype(dtype) for param in weights))


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_steps(
    network: Network, input_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state, update and reset gates, candidate state and candidate recurrent projection."""
    state = np.zeros(
        (*input_ids.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_ids in input_ids:
        input_proj = network.inputs.take(step_ids, axis=1)
        recurrent_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[0]
        state += candidate
        yield state, gates, candidate, recurrent_proj[2]


def _softmax_outputs(network: Network, states: Iterable[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack(
        [network.output @ state.transpose(0, 2, 1) for state in states]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias[:, None]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_position_probs(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape ``(length, num_labels, batch)``, with 0 at padded positions."""
    states = (
        state for state, *_ in _forward_steps(network, _bidirectional_inputs(windows))
    )
    return _softmax_outputs(network, states) * (windows != PAD)[:, None]


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy loss and its gradient using backpropagation through time.

    Every non-padding position is scored against its window's label.
    """
    input_ids = _bidirectional_inputs(windows)
    valid_mask = windows != PAD
    batch_indices = np.arange(len(labels))
    states, gates, candidates, recurrent_projs = map(
        np.stack, zip(*_forward_steps(network, input_ids))
    )
    d_logits = _softmax_outputs(network, states)
    loss = -np.log(d_logits[:, labels, batch_indices][valid_mask] + 1e-30).mean()
    d_logits[:, labels, batch_indices] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.transpose(0, 1, 3, 2) @ network.output

    d_input_proj = np.empty((len(input_ids), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_carry = np.zeros_like(states[0])
    recurrent_transposed = np.ascontiguousarray(network.recurrent.transpose(0, 1, 3, 2))
    for step in reversed(range(len(input_ids))):
        (update, reset), candidate = gates[step], candidates[step]
        prev_state = states[step - 1] if step else np.zeros_like(d_carry)
        d_state = d_states[step] + d_carry
        d_input_proj[step, 0] = (
            d_state * (prev_state - candidate) * update * (1 - update)
        )
        d_input_proj[step, 2] = d_state * (1 - update) * (1 - candidate * candidate)
        d_input_proj[step, 1] = (
            d_input_proj[step, 2] * recurrent_projs[step] * reset * (1 - reset)
        )
        d_recurrent_proj = d_input_proj[step].copy()
        d_recurrent_proj[2] *= reset
        d_recurrent += prev_state.transpose(0, 2, 1) @ d_recurrent_proj
        d_carry = d_state * update + (d_recurrent_proj @ recurrent_transposed).sum(
            axis=0
        )

    grads_by_gate_and_unit = d_input_proj.transpose(1, 4, 0, 2, 3).reshape(
        -1, input_ids.size
    )
    d_inputs = np.stack(
        [
            np.bincount(input_ids.ravel(), grad, 2 * _VOCAB_SIZE)
            for grad in grads_by_gate_and_unit
        ]
    )
    d_inputs = d_inputs.reshape(3, -1, 2 * _VOCAB_SIZE).transpose(0, 2, 1)
    return float(loss), Network(
        d_inputs,
        d_recurrent,
        (d_direction_logits @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2)),
    )


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train ``network`` in place using Adam, with gradient clipping and linear learning rate decay to 0."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, steps + 1):
        _, grads = loss_and_gradient(network, *next(batches))
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(network, grads, moments):
            grad = grad / max(1.0, grad_norm)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
