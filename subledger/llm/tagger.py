"""A NumPy implementation of a BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015).

Inputs are batches of equal-length symbol windows. Arrays are time-major with the batch axis last,
and both directions are computed in the same operations. Tag 0 is the background class.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """The parameters of a tagger, or their gradients."""

    embedding: np.ndarray  # input size x features
    gates: (
        np.ndarray
    )  # direction x (input, forget, output, candidate) x (hidden, input, bias)
    emission: np.ndarray  # direction x tag x hidden
    transition: np.ndarray  # tag x next tag


class Tagger:
    """A BiLSTM-CRF that embeds each symbol as a linear projection of its row in `features`."""

    def __init__(
        self, features: np.ndarray, tags: int, hidden: int, inputs: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self._features, self._hidden = features, hidden
        gates = rng.normal(0, 0.2, (2, 4 * hidden, hidden + inputs + 1))
        gates[:, hidden : 2 * hidden, -1] += 0.5
        initial_weights = (
            rng.normal(0, 0.7, (inputs, features.shape[1])),
            gates,
            rng.normal(0, 0.2, (2, tags, hidden)),
            4 * (np.eye(tags) - 1),
        )
        self.weights = Weights(
            *(param.astype(features.dtype) for param in initial_weights)
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train with Adam for up to `steps` steps, using one (symbols, tags) batch per step."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
            step_size = (
                learning_rate * min(1, 3 * (1 - step / (steps + 1))) / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                clipped_grad = grad / max(1, grad_norm)
                m += 0.1 * (clipped_grad - m)
                v += 0.01 * (clipped_grad**2 - v)
                param -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding."""
        # Normalize the scores so that the all-background path scores exactly 0.
        scores = self.emissions(symbols)
        scores -= scores[:, :1].copy()
        transition = self.weights.transition - self.weights.transition[0, 0]
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1, :, None] + transition[:, :, None]).max(axis=0)

        tags = np.zeros(symbols.shape, np.int8)
        tagged_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
        scores = scores[:, :, tagged_windows]
        next_transition = 0
        for t in reversed(range(len(scores))):
            tags[t, tagged_windows] = best_tags = (scores[t] + next_transition).argmax(
                axis=0
            )
            next_transition = transition[:, best_tags]
        return tags

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (time, tag, batch)."""
        return self._emit(self._states(symbols))

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Compute the mean negative log-likelihood of `tags` and backpropagate its gradients."""
        hidden_size = self._hidden
        weights = self.weights
        tape = []
        states = self._states(symbols, tape)
        loss, d_scores, d_transition = _crf_loss(
            self._emit(states), weights.transition, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = weights.emission.mT @ d_scores

        gates, cells = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        gate_derivatives = 2 * gates * (1 - gates)
        gate_derivatives[:, :, 3 * hidden_size :] = 1 - candidate**2
        d_gates = gate_derivatives * np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        dh_dc = output_gate * (1 - tanh_cells**2)
        recurrent_weights = weights.gates[:, :, :hidden_size].mT
        d_cell = d_hidden_next = 0
        for t in reversed(range(len(symbols))):
            d_state = d_hidden[t] + d_hidden_next
            d_cell = d_cell + d_state * dh_dc[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_cell = d_cell * forget_gate[t]
            d_hidden_next = recurrent_weights @ d_gates[t]

        d_inputs = weights.gates[:, :, hidden_size:-1].mT @ d_gates
        return loss, Weights(
            ((d_inputs[:, 0] + d_inputs[::-1, 1]) @ self._features[symbols]).sum(
                axis=0
            ),
            (d_gates @ states[:-1].mT).sum(axis=0),
            (d_scores @ states[1:, :, :hidden_size].mT).sum(axis=0),
            d_transition,
        )

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run both LSTM directions and return each step's (previous hidden state, input, 1)."""
        hidden_size, weights, (seq_len, batch_size) = (
            self._hidden,
            self.weights,
            symbols.shape,
        )
        embeddings = weights.embedding @ self._features.T
        states = np.empty(
            (seq_len + 1, 2, weights.gates.shape[2], batch_size), embeddings.dtype
        )
        states[0, :, :hidden_size], states[:, :, -1] = 0, 1
        states[:-1, 0, hidden_size:-1] = embeddings.take(symbols, axis=1).swapaxes(0, 1)
        states[:-1, 1, hidden_size:-1] = states[-2::-1, 0, hidden_size:-1]

        gates = np.empty((2, 4 * hidden_size, batch_size), embeddings.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        cell = np.zeros_like(candidate)
        for t in range(seq_len):
            np.tanh(np.matmul(weights.gates, states[t], out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += input_gate * candidate
            np.multiply(output_gate, np.tanh(cell), out=states[t + 1, :, :hidden_size])
            if tape is not None:
                tape.append((gates.copy(), cell.copy()))
        return states

    def _emit(self, states: np.ndarray) -> np.ndarray:
        scores = self.weights.emission @ states[1:, :, : self._hidden]
        return scores[:, 0] + scores[::-1, 1]


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean CRF loss and its gradients with the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=float)
    exp_transition = np.exp(transition, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transition.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales[:, None]
    for t in reversed(range(1, len(scores))):
        backward[t - 1] = exp_transition @ (exp_scores[t] * backward[t])

    one_hot_tags = np.eye(len(transition))[tags].swapaxes(1, 2)
    batch_size = tags.shape[1]
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * scores).sum()
        - (observed_transitions * transition).sum()
    )
    gradients = (
        forward * backward - one_hot_tags,
        expected_transitions - observed_transitions,
    )
    return loss / batch_size, *(
        (grad / batch_size).astype(scores.dtype) for grad in gradients
    )
