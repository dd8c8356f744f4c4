"""A gated recurrent network (GRU) for next-symbol prediction on the sequences within one task.

The cell follows Cho et al., 2014. The output is factored as in Goodman, "Classes for Fast
Maximum Entropy Training", 2001: one softmax picks a class and a second picks a member of it, so
the cost per symbol is 2 * sqrt(V) instead of V for a vocabulary of size V.

Sequences are batched into parallel lanes and processed one window of time steps at a time. The
hidden state carries over between windows and is reset only at sequence boundaries. Arrays are
indexed by step, feature and lane.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.workers import sizes_to_offsets

# Terminates every sequence, so it is also the input for predicting the first symbol.
EOS_SYMBOL = 0

_FLOAT_DTYPE = np.float32


@dataclass(frozen=True)
class RecurrentSettings:
    """Hyperparameters. Vocabulary size is `classes * members`; gradients span one `window`."""

    classes: int = 32
    members: int = 32
    embedding: int = 12
    hidden: int = 16
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The weight shape of each layer. The last column is a bias, except in the embedding."""
        cell_inputs = self.hidden + self.embedding + 1
        features = self.hidden + 1
        return [
            (self.symbols, self.embedding),
            (2 * self.hidden, cell_inputs),
            (self.hidden, cell_inputs),
            (self.classes, features),
            (self.classes, self.members, features),
        ]


class RecurrentNetwork:
    """A GRU that stores its weights in one flat vector, with each layer as a view into it."""

    def __init__(self, settings: RecurrentSettings, weights: np.ndarray | None = None):
        ends = np.cumsum([np.prod(shape) for shape in settings.shapes])
        self.settings = settings
        self.weights = np.zeros(ends[-1], _FLOAT_DTYPE) if weights is None else weights
        layers = map(np.reshape, np.split(self.weights, ends[:-1]), settings.shapes)
        self.embedding, self.gates, self.candidate, self.classes, self.members = layers

    def __reduce__(self) -> tuple:
        return RecurrentNetwork, (self.settings, self.weights)

    @classmethod
    def untrained(
        cls, settings: RecurrentSettings, masses: np.ndarray
    ) -> RecurrentNetwork:
        """Create a network that predicts symbols in proportion to `masses`, ignoring context."""
        network = cls(settings)
        rng = np.random.default_rng(settings.seed)
        for layer in (network.embedding, network.gates, network.candidate):
            layer[:] = rng.normal(0, layer.shape[1] ** -0.5, layer.shape)
        # Update gates start between 0.5 and nearly 0, so that some units retain long-range context.
        network.gates[: settings.hidden, -1] = np.linspace(0, -3, settings.hidden)
        masses = masses.reshape(settings.classes, settings.members)
        network.classes[:, -1] = np.log(masses.sum(axis=1) / masses.sum())
        network.members[:, :, -1] = np.log(masses / masses.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence delimited by `offsets`."""
        sizes = np.diff(offsets)
        lanes, starts = _assign_lanes(sizes, self.settings.lanes)
        slices = [
            np.s_[start : start + size, n]
            for n, start, size in zip(lanes, starts, sizes)
        ]
        batch = np.full(
            ((starts + sizes).max(), lanes.max() + 1), EOS_SYMBOL, symbols.dtype
        )
        for index, (start, end) in zip(slices, pairwise(offsets)):
            batch[index] = symbols[start:end]
        log_probs = np.concatenate(
            [window.log_probabilities() for window in self.windows(batch)]
        )
        return np.array([log_probs[index].sum(dtype=np.float64) for index in slices])

    def windows(self, batch: np.ndarray) -> Iterator[ForwardPass]:
        """Yield a forward pass per window of a (step, lane) batch, each with the latest weights."""
        inputs = np.concatenate([np.full_like(batch[:1], EOS_SYMBOL), batch[:-1]])
        state = np.zeros((self.settings.hidden, batch.shape[1]), self.weights.dtype)
        for start in range(0, len(batch), self.settings.window):
            steps = slice(start, start + self.settings.window)
            window = ForwardPass(self, inputs[steps], batch[steps], state)
            state = window.last_state
            yield window


class ForwardPass:
    """A forward pass over one window that caches activations for the backward pass."""

    def __init__(
        self,
        network: RecurrentNetwork,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._network, self._inputs = network, inputs
        states = self._run_cell(state)
        self.last_state = states[-1, :-1]

        # Sort targets by class so that each class's member logits take one matrix multiplication.
        classes, members = np.divmod(targets.ravel(), network.settings.members)
        self._order = np.argsort(classes, kind="stable")
        self._features = (
            states.transpose(0, 2, 1).reshape(targets.size, -1).take(self._order, 0)
        )
        bounds = pairwise(sizes_to_offsets(np.bincount(classes)).tolist())
        self._runs = [
            (n, slice(*run)) for n, run in enumerate(bounds) if run[0] < run[1]
        ]
        logits = np.empty((network.settings.members, targets.size), state.dtype)
        for class_id, run in self._runs:
            np.matmul(
                network.members[class_id], self._features[run].T, out=logits[:, run]
            )
        self._class = _Softmax(network.classes @ self._features.T, classes[self._order])
        self._member = _Softmax(logits, members[self._order])

    def log_probabilities(self) -> np.ndarray:
        """Return the log probabilities of the targets, indexed by step and lane."""
        log_probs = np.empty(self._inputs.size, self._features.dtype)
        log_probs[self._order] = (
            self._class.log_probabilities + self._member.log_probabilities
        )
        return log_probs.reshape(self._inputs.shape)

    def gradient(self, loss_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the targets' weighted negative log-likelihood."""
        network, features = self._network, self._features
        grads = RecurrentNetwork(network.settings, np.zeros_like(network.weights))
        loss_weights = loss_weights.ravel()[self._order]
        d_class = self._class.gradient(loss_weights)
        d_member = self._member.gradient(loss_weights)
        grads.classes[:] = d_class @ features
        d_features = d_class.T @ network.classes
        for class_id, run in self._runs:
            np.matmul(d_member[:, run], features[run], out=grads.members[class_id])
            d_features[run] += d_member[:, run].T @ network.members[class_id]

        inv_order = np.empty_like(self._order)
        inv_order[self._order] = np.arange(len(inv_order))
        d_states = (
            d_features.take(inv_order, 0)
            .reshape(*self._inputs.shape, -1)
            .transpose(0, 2, 1)
        )
        self._unroll_cell(np.ascontiguousarray(d_states[:, :-1]), grads)
        return grads.weights

    def _run_cell(self, state: np.ndarray) -> np.ndarray:
        """Return the hidden state after each step, with a row of ones appended for the bias."""
        network, size, (steps, lanes) = self._network, len(state), self._inputs.shape
        self._goes_on = (self._inputs != EOS_SYMBOL).astype(state.dtype)
        self._gate_inputs = np.ones((steps, network.gates.shape[1], lanes), state.dtype)
        self._gate_inputs[:, size:-1] = network.embedding.take(
            self._inputs, 0
        ).transpose(0, 2, 1)
        self._candidate_inputs = self._gate_inputs.copy()
        self._steps, states = [], np.ones((steps, size + 1, lanes), state.dtype)
        # Compute sigmoid(x) as (tanh(x / 2) + 1) / 2, which cannot overflow.
        half_weights = network.gates / 2
        for step, (gate_in, candidate_in) in enumerate(
            zip(self._gate_inputs, self._candidate_inputs)
        ):
            prev_state = np.multiply(state, self._goes_on[step], out=gate_in[:size])
            gates = np.tanh(half_weights @ gate_in)
            gates += 1
            gates *= 0.5
            np.multiply(gates[size:], prev_state, out=candidate_in[:size])
            candidate = np.tanh(network.candidate @ candidate_in)
            delta = gates[:size] * (candidate - prev_state)
            state = np.add(prev_state, delta, out=states[step, :size])
            self._steps.append((gates, candidate, delta))
        return states

    def _unroll_cell(self, d_states: np.ndarray, grads: RecurrentNetwork) -> None:
        """Backpropagate through time, truncating at the window's first step."""
        network, (steps, size, lanes) = self._network, d_states.shape
        d_inputs = np.empty((network.settings.embedding, steps, lanes), d_states.dtype)
        d_carry = 0
        for step, (gates, candidate, delta) in reversed(list(enumerate(self._steps))):
            d_hidden = d_states[step] + d_carry
            d_candidate = d_hidden * gates[:size]
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_candidate_in = network.candidate.T @ d_preactivation
            d_gates = 1 - gates
            d_gates[:size] *= d_hidden * delta
            d_gates[size:] *= (
                d_candidate_in[:size] * self._candidate_inputs[step, :size]
            )
            d_gate_in = network.gates.T @ d_gates
            grads.candidate += d_preactivation @ self._candidate_inputs[step].T
            grads.gates += d_gates @ self._gate_inputs[step].T
            np.add(d_candidate_in[size:-1], d_gate_in[size:-1], out=d_inputs[:, step])
            d_carry = (
                d_hidden
                - d_candidate
                + d_candidate_in[:size] * gates[size:]
                + d_gate_in[:size]
            )
            d_carry *= self._goes_on[step]
        symbols = self._inputs.ravel().astype(np.intp)
        for column, values in zip(grads.embedding.T, d_inputs):
            column[:] = np.bincount(symbols, values.ravel(), len(column))


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: RecurrentNetwork, learning_rate: float):
        self.network = RecurrentNetwork(network.settings, network.weights.copy())
        self._learning_rate = learning_rate
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.weights)), _FLOAT_DTYPE)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated sequences, split into lanes of equal length."""
        settings = self.network.settings
        symbols_per_update = settings.window * settings.lanes
        padding = (0, -len(symbols) % symbols_per_update)
        batch = np.pad(symbols, padding).reshape(settings.lanes, -1).T
        loss_mask = (
            np.pad(np.ones(len(symbols), bool), padding).reshape(settings.lanes, -1).T
        )
        window_masks = np.split(loss_mask, len(loss_mask) // settings.window)
        for window, mask in zip(self.network.windows(batch), window_masks):
            self._update(window.gradient(mask / _FLOAT_DTYPE(symbols_per_update)))

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The epsilon terms keep the moments of unused weights out of the slow subnormal range.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-9 - self._square)
        bias_correction = (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self.network.weights -= (
            self._learning_rate * bias_correction * self._mean / np.sqrt(self._square)
        )


class _Softmax:
    """Column-wise softmax that overwrites the logits in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._targets = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._targets)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def gradient(self, loss_weights: np.ndarray) -> np.ndarray:
        d_logits = self._odds * (loss_weights / self._totals)
        d_logits.ravel()[self._targets] -= loss_weights
        return d_logits


def _assign_lanes(sizes: np.ndarray, max_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's lane and start step, balancing lanes without splitting sequences."""
    lane_heap = [
        (0, lane) for lane in range(min(max_lanes, sizes.sum() // sizes.max()))
    ]
    lanes, starts = np.zeros((2, len(sizes)), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(sizes[i]), lane))
        lanes[i], starts[i] = lane, start
    return lanes, starts
