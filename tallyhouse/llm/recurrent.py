"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

See Cho et al. (2014) for the GRU and Yang et al. (2016) for attention pooling. Each window is a row
of indices into a table of input vectors, so a frequent word is projected only once.
"""

from dataclasses import dataclass, field

import numpy as np

from tallyhouse.llm.label_model import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. The leading axes are direction and gate (reset, update, candidate)."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3, 1, hidden_size)),
        "attention": rng.normal(0, 0.1, (2, hidden_size)),
        "output": rng.normal(0, 0.1, (2, hidden_size)),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass that computes ``logits`` per window. ``backward`` requires ``keep_gates``."""

    def __init__(
        self,
        weights: Weights,
        vectors: np.ndarray,
        windows: np.ndarray,
        keep_gates: bool = False,
    ) -> None:
        self.weights, self.vectors = weights, vectors
        self.orders = windows.T, windows.T[::-1]
        projected = vectors @ weights["input"] + weights["gate_bias"]
        seq_len, batch_size, hidden_size = *self.orders[0].shape, projected.shape[-1]
        self.states = np.zeros(
            (2, seq_len + 1, batch_size, hidden_size), projected.dtype
        )
        self.gates: list[list[tuple[np.ndarray, ...]]] = [[], []]
        for direction, sequence in enumerate(self.orders):
            for step, indices in enumerate(sequence):
                state = self.states[direction, step]
                x_proj = projected[direction].take(indices, 1)
                h_proj = state @ weights["recurrent"][direction]
                reset, update = sigmoid(x_proj[:2] + h_proj[:2])
                candidate = np.tanh(x_proj[2] + reset * h_proj[2])
                self.states[direction, step + 1] = candidate + update * (
                    state - candidate
                )
                if keep_gates:
                    self.gates[direction].append((reset, update, candidate, h_proj[2]))

        self.by_place = self.states[0, 1:], self.states[1, :0:-1]
        scores = self._read(weights["attention"])
        self.values = self._read(weights["output"])
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = (self.attention * self.values).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the gradients of the weights and input vectors."""
        weights = self.weights
        d_values = d_logits * self.attention
        d_scores = d_values * (self.values - self.pooled)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_projected = np.zeros(
            (2, 3, len(self.vectors), d_recurrent.shape[-1]), d_recurrent.dtype
        )
        for direction, sequence in enumerate(self.orders):
            d_states = d_values[..., None] * weights["output"][direction]
            d_states += d_scores[..., None] * weights["attention"][direction]
            d_states = d_states[::-1] if direction else d_states
            d_x_proj = np.empty((3, *d_states.shape), d_states.dtype)
            d_state = 0
            recurrent_transposed = weights["recurrent"][direction].swapaxes(1, 2)
            for step in reversed(range(len(sequence))):
                reset, update, candidate, h_proj = self.gates[direction][step]
                d_state = d_state + d_states[step]
                prev_state = self.states[direction, step]
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_update = d_state * (prev_state - candidate) * update * (1 - update)
                d_reset = d_candidate * h_proj * reset * (1 - reset)
                d_x_proj[:, step] = d_reset, d_update, d_candidate
                d_h_proj = np.stack([d_reset, d_update, d_candidate * reset])
                d_recurrent[direction] += prev_state.T @ d_h_proj
                d_state = d_state * update + (d_h_proj @ recurrent_transposed).sum(
                    axis=0
                )
            for gate, d_gate in enumerate(d_x_proj.reshape(3, sequence.size, -1)):
                d_projected[direction, gate] = scatter_add_rows(
                    d_gate, sequence.ravel(), len(self.vectors)
                )
        gradients = {
            "input": self.vectors.T @ d_projected,
            "recurrent": d_recurrent,
            "gate_bias": d_projected.sum(axis=2, keepdims=True),
            "attention": np.stack(
                [np.tensordot(d_scores, states) for states in self.by_place]
            ),
            "output": np.stack(
                [np.tensordot(d_values, states) for states in self.by_place]
            ),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, (d_projected @ weights["input"].swapaxes(2, 3)).sum(
            axis=(0, 1)
        )

    def _read(self, projection: np.ndarray) -> np.ndarray:
        return self.by_place[0] @ projection[0] + self.by_place[1] @ projection[1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    rate: float
    steps: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def step(self, weights: Weights, gradients: Weights) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, grad in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * grad
            self.squares[name] = 0.99 * self.squares.get(name, 0) + 0.01 * grad**2
            weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )


def scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into a matrix with ``n_output_rows`` rows."""
    sums = [np.bincount(indices, column, n_output_rows) for column in rows.T]
    return np.stack(sums, axis=1).astype(rows.dtype)
