"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Sequences have shape (time, features, batch), so each time step is a few operations on long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialise random weights. Each direction's matrices stack update gate, reset gate and candidate state rows."""
    weights = {
        name: rng.normal(0, 0.3, 2 * hidden_size) for name in ("attention", "output")
    } | {"bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(
            0, input_size**-0.5, (3 * hidden_size, input_size)
        )
        weights[f"{direction}_state"] = rng.normal(
            0, hidden_size**-0.5, (3 * hidden_size, hidden_size)
        )
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _run_recurrence(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    states: np.ndarray,
    tape: list | None,
) -> None:
    """Fill ``states`` in place for one direction, recording activations on ``tape``, if given, for backpropagation."""
    hidden_size = states.shape[1]
    state = np.zeros_like(states[0])
    for step, features in enumerate(inputs):
        input_proj = (
            weights[f"{direction}_input"] @ features + weights[f"{direction}_bias"]
        )
        hidden_proj = weights[f"{direction}_state"] @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size])
        candidate = np.tanh(
            input_proj[2 * hidden_size :]
            + gates[hidden_size:] * hidden_proj[2 * hidden_size :]
        )
        if tape is not None:
            tape.append((state, gates, candidate, hidden_proj[2 * hidden_size :]))
        states[step] = state = candidate + gates[:hidden_size] * (state - candidate)


def _forward_pass(
    weights: Weights, inputs: np.ndarray, tapes: dict[str, list]
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, followed by the per-step hidden states, attention weights and logits."""
    seq_len, _, batch_size = inputs.shape
    states = np.empty((seq_len, len(weights["output"]), batch_size), inputs.dtype)
    for (direction, order), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=1)
    ):
        _run_recurrence(
            weights,
            direction,
            inputs[order],
            direction_states[order],
            tapes.get(direction),
        )
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        states,
        attention,
        step_logits,
    )


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each example."""
    return _forward_pass(weights, inputs, {})[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
    tapes = {direction: [] for direction in _DIRECTIONS}
    logits, states, attention, step_logits = _forward_pass(weights, inputs, tapes)
    d_logits = (sigmoid(logits) - labels.astype(inputs.dtype)) / len(labels)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (logits - weights["bias"]))
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    d_inputs = np.zeros_like(inputs)
    grads["bias"] += d_logits.sum()
    grads["output"] += np.einsum("tfe,te->f", states, d_step_logits)
    grads["attention"] += np.einsum("tfe,te->f", states, d_scores)
    for (direction, order), d_direction_states in zip(
        _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
    ):
        hidden_size = d_direction_states.shape[1]
        d_recurrent = 0
        for step, (prev_state, gates, candidate, hidden_proj) in reversed(
            list(enumerate(tapes[direction]))
        ):
            d_state = d_direction_states[order][step] + d_recurrent
            d_candidate = d_state * (1 - gates[:hidden_size]) * (1 - candidate**2)
            d_gates = (
                np.concatenate(
                    [d_state * (prev_state - candidate), d_candidate * hidden_proj]
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate([d_gates, d_candidate])
            d_hidden_proj = np.concatenate([d_gates, d_candidate * gates[hidden_size:]])
            grads[f"{direction}_input"] += d_input_proj @ inputs[order][step].T
            grads[f"{direction}_state"] += d_hidden_proj @ prev_state.T
            grads[f"{direction}_bias"] += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[order][step] += weights[f"{direction}_input"].T @ d_input_proj
            d_recurrent = (
                d_state * gates[:hidden_size]
                + weights[f"{direction}_state"].T @ d_hidden_proj
            )
    return grads, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grads: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.001 * (grads[name] ** 2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
