"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Inputs have shape (step, feature, sequence). Both directions are computed together along an additional axis.
"""

from typing import NamedTuple

import numpy as np

from shoptrail.llm.training import Weights, init_layer_weights, sigmoid


class ForwardCache(NamedTuple):
    """Forward pass activations. `states` has shape (step, direction, unit, sequence) and starts with a zero state."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def initial_weights(num_features: int, units: int, rng: np.random.Generator) -> Weights:
    """Return random weights for `units` hidden units per direction. Gates are stacked as reset, update, candidate."""
    return {
        "input": init_layer_weights(rng, num_features, 2, 3 * units, num_features),
        "input_bias": np.zeros((2, 3 * units, 1), np.float32),
        "recur": init_layer_weights(rng, units, 2, 3 * units, units),
        "key": init_layer_weights(rng, 2 * units, units, 2 * units),
        "attend": init_layer_weights(rng, units, units),
        "output": init_layer_weights(rng, 2 * units, 2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, sequences: np.ndarray) -> ForwardCache:
    """Run the forward pass on a batch of equal-length sequences."""
    units = weights["recur"].shape[2]
    inputs = np.stack([sequences, sequences[::-1]], axis=1)
    states = np.zeros((len(inputs) + 1, 2, units, inputs.shape[3]), inputs.dtype)
    gates = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step] + weights["input_bias"]
        hidden_proj = weights["recur"] @ state
        gate_values = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        reset = gate_values[:, :units]
        update = gate_values[:, units:]
        candidate_proj = hidden_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * candidate_proj)
        states[step + 1] = candidate + update * (state - candidate)
        gates.append((reset, update, candidate, candidate_proj))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    scores = weights["attend"] @ keys
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling the per-step logits is equivalent to pooling the outputs first.
    step_logits = weights["output"] @ outputs
    logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return ForwardCache(
        logits, inputs, states, gates, outputs, keys, attention, step_logits
    )


def _sum_step_gradients(d_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (d_outputs @ inputs.swapaxes(-1, -2)).sum(axis=0)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` through time and return the gradients of the weights and the input sequences."""
    units = weights["recur"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (cache.votes - (cache.logits - weights["output_bias"]))
    d_keys = d_scores[:, None] * weights["attend"][:, None] * (1 - cache.keys**2)
    d_outputs = (
        d_step_logits[:, None] * weights["output"][:, None] + weights["key"].T @ d_keys
    )
    d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

    d_input_proj, d_hidden_proj, d_state = [], [], 0
    for step, (reset, update, candidate, candidate_proj) in reversed(
        list(enumerate(cache.gates))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (cache.states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        )
        d_state = d_state * update + weights["recur"].swapaxes(1, 2) @ d_hidden_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_hidden_proj = np.stack(d_hidden_proj[::-1])
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    gradients = {
        "input": _sum_step_gradients(d_input_proj, cache.inputs),
        "input_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "recur": _sum_step_gradients(d_hidden_proj, cache.states[:-1]),
        "key": _sum_step_gradients(d_keys, cache.outputs),
        "attend": _sum_step_gradients(d_scores[:, None], cache.keys)[0],
        "output": _sum_step_gradients(d_step_logits[:, None], cache.outputs)[0],
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
