"""A bidirectional GRU with attention pooling that outputs one logit per window of word embeddings."""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights, indexed by direction and, where applicable, by gate (reset, update, candidate).

    `heads` projects a hidden state to two values: an attention score and a logit.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "bias": np.zeros((2, 3, 1, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "heads": rng.normal(0, 0.1, (2, hidden_size, 2)),
        "prior": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_gate_inputs(weights: Weights, embeddings: np.ndarray) -> np.ndarray:
    """Precompute each distinct word's input projection for each gate, so a time step only needs a lookup."""
    return embeddings @ weights["input"] + weights["bias"]


def compute_logits(
    weights: Weights, gate_inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per column of `windows`. Its rows are time steps and its values index `gate_inputs` by word."""
    head_outputs = np.zeros((*windows.shape, 2), gate_inputs.dtype)
    for direction, order in enumerate(_DIRECTIONS):
        for head_output, (state, *_) in zip(
            head_outputs[order],
            _steps(
                gate_inputs[direction], weights["recurrent"][direction], windows[order]
            ),
        ):
            head_output += state @ weights["heads"][direction]
    return _attention_pool(head_outputs)[1] + weights["prior"]


def compute_gradients(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the windows' mean cross-entropy loss with respect to the weights and embeddings."""
    gate_inputs = compute_gate_inputs(weights, embeddings)
    caches = [
        [
            np.stack(activation)
            for activation in zip(
                *_steps(
                    gate_inputs[direction],
                    weights["recurrent"][direction],
                    windows[order],
                )
            )
        ]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    head_outputs = sum(
        cache[0][order] @ head_weights
        for cache, order, head_weights in zip(caches, _DIRECTIONS, weights["heads"])
    )
    attention, pooled = _attention_pool(head_outputs)
    grad_logits = (sigmoid(pooled + weights["prior"]) - labels) / len(labels)
    grad_heads = np.stack(
        [
            grad_logits * attention * (head_outputs[..., 1] - pooled),
            grad_logits * attention,
        ],
        axis=-1,
    )

    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "bias", "recurrent", "heads")
    }
    grad_embeddings = np.zeros_like(embeddings)
    for direction, (order, cache) in enumerate(zip(_DIRECTIONS, caches)):
        word_ids = windows[order].ravel()
        grad_states = grad_heads[order] @ weights["heads"][direction].T
        grad_gates, grads["recurrent"][direction] = _backprop_through_time(
            grad_states, weights["recurrent"][direction], *cache
        )
        grads["heads"][direction] = np.tensordot(
            cache[0], grad_heads[order], axes=([0, 1], [0, 1])
        )
        grads["input"][direction] = embeddings[word_ids].T @ grad_gates
        grads["bias"][direction] = grad_gates.sum(axis=1, keepdims=True)
        np.add.at(
            grad_embeddings,
            word_ids,
            (grad_gates @ weights["input"][direction].mT).sum(axis=0),
        )
    return grads | {"prior": grad_logits.sum(keepdims=True)}, grad_embeddings


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, grad in grads.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= learning_rate * (
                exp_avg / (1 - 0.9**self._steps) / denom
                + self._decay * self._weights[name]
            )


def _steps(
    gate_inputs: np.ndarray, recurrent_weights: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each time step's hidden state and the activations needed for backpropagation."""
    state = np.zeros((windows.shape[1], recurrent_weights.shape[-1]), gate_inputs.dtype)
    for word_ids in windows:
        input_proj = gate_inputs.take(word_ids, axis=1)
        hidden_proj = state @ recurrent_weights
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        state = candidate + update * (state - candidate)
        yield state, reset, update, candidate, hidden_proj[2]


def _attention_pool(head_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    attention = np.exp(head_outputs[..., 0] - head_outputs[..., 0].max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, (attention * head_outputs[..., 1]).sum(axis=0)


def _backprop_through_time(
    grad_states: np.ndarray, recurrent_weights: np.ndarray, *cache: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients with respect to each time step's gate inputs and the recurrent weights."""
    states, reset, update, candidate, candidate_hidden_proj = cache
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    candidate_deriv = (1 - update) * (1 - candidate * candidate)
    reset_deriv = candidate_deriv * candidate_hidden_proj * reset * (1 - reset)
    update_deriv = (prev_states - candidate) * update * (1 - update)
    hidden_proj_derivs = np.stack([reset_deriv, update_deriv, candidate_deriv * reset])
    for step in range(len(states) - 1, 0, -1):
        grad_prev_per_gate = (
            grad_states[step] * hidden_proj_derivs[:, step]
        ) @ recurrent_weights.mT
        grad_states[step - 1] += grad_states[step] * update[
            step
        ] + grad_prev_per_gate.sum(axis=0)
    hidden_size = states.shape[-1]
    grad_gates = (
        grad_states * np.stack([reset_deriv, update_deriv, candidate_deriv])
    ).reshape(3, -1, hidden_size)
    return grad_gates, prev_states.reshape(-1, hidden_size).T @ (
        grad_states * hidden_proj_derivs
    ).reshape(3, -1, hidden_size)
