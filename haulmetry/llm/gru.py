"""A GRU language model over integer symbol ids, with a class-factored softmax.

Symbol ids are assigned in descending frequency order and split into classes of consecutive ids. A symbol's
probability is P(class) * P(symbol | class), so each token costs two small softmaxes instead of a large one.

Texts are concatenated into parallel *tracks* (the batch dimension) and processed in windows of a few dozen steps.
The hidden state carries over between windows and is reset only after a text's end symbol. Backpropagation is
truncated at the start of each window.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from haulmetry.llm.arrays import expand_ranges, offsets
from haulmetry.llm.training import Adam, Shapes, named_weight_views, zero_weights

_NO_SYMBOL = -1
_MIN_UPDATES = 64


@dataclass(frozen=True)
class GruSettings:
    """Model and training hyperparameters. Each update covers ``window`` steps of up to ``tracks`` tracks."""

    hidden: int = 16
    classes: int = 32
    window: int = 24
    tracks: int = 256
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Gru:
    """A GRU language model. Class ``c`` covers the symbol ids in ``[class_edges[c], class_edges[c + 1])``."""

    settings: GruSettings
    class_edges: np.ndarray
    end: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end_symbol: int, settings: GruSettings
    ) -> Gru:
        """Initialise a model to the unigram distribution of ``counts``, which must be positive and non-increasing."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        splits = np.searchsorted(
            cumulative_mass,
            np.linspace(0, cumulative_mass[-1], settings.classes, endpoint=False),
            "right",
        )
        edges = np.unique([0, *splits, len(counts)])
        model = cls(
            settings,
            edges,
            end_symbol,
            zero_weights(_weight_shapes(settings.hidden, edges)),
        )

        params = model._parts(model.weights)
        rng = np.random.default_rng(settings.seed)
        params.embedding[:] = rng.normal(0, 0.3, params.embedding.shape)
        for matrix in (params.from_input, params.from_state):
            matrix[:] = rng.normal(0, 0.5 * settings.hidden**-0.5, matrix.shape)
        params.class_bias[:, 0] = np.log(
            np.add.reduceat(counts, edges[:-1]) / counts.sum()
        )
        params.symbol_bias[:, 0] = np.log(counts / counts.sum())
        return model

    def trained_on(self, symbols: np.ndarray) -> Gru:
        """Return a copy trained on concatenated texts for one epoch of truncated backpropagation through time."""
        settings = self.settings
        num_tracks = min(
            max(len(symbols) // (settings.window * _MIN_UPDATES), 1), settings.tracks
        )
        grid = (
            np.pad(symbols, (0, -len(symbols) % num_tracks), constant_values=_NO_SYMBOL)
            .reshape(num_tracks, -1)
            .T
        )
        learning_rate = settings.learning_rate * math.sqrt(num_tracks / settings.tracks)

        model = replace(self, weights=self.weights.copy())
        optimiser = Adam(model.weights)
        state = np.zeros((settings.hidden, num_tracks), np.float32)
        for start, inputs, targets in self._windows(grid, settings.window):
            gradient, state = model.gradient(inputs, targets, state)
            optimiser.step(
                gradient, learning_rate * min(1.0, 2 * (1 - start / len(grid)))
            )
        return model

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text, given the concatenated symbols and the text lengths."""
        num_tracks = min(len(symbols) // lengths.max(), self.settings.tracks)
        starts, num_steps = _assign_to_tracks(lengths, num_tracks)
        positions = expand_ranges(starts, lengths)
        grid = np.full(num_tracks * num_steps, _NO_SYMBOL, symbols.dtype)
        grid[positions] = symbols

        params = self._parts(self.weights)
        log_probs = np.zeros((num_steps, num_tracks), np.float32)
        state = np.zeros((self.settings.hidden, num_tracks), np.float32)
        # Inference needs no gradients, so any window size works. Use longer windows when there are few tracks.
        window_size = self.settings.window * self.settings.tracks // num_tracks
        for start, inputs, targets in self._windows(
            grid.reshape(num_tracks, num_steps).T, window_size
        ):
            states = self._run(params, inputs, state).states
            log_probs[start : start + len(inputs)], state = (
                self._predict(params, states, targets)[0],
                states[-1],
            )
        return np.add.reduceat(
            log_probs.T.ravel()[positions], offsets(lengths)[:-1], dtype=np.float64
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one window, and the final hidden state."""
        gradient = np.zeros_like(self.weights)
        hidden = self.settings.hidden
        params = self._parts(self.weights)
        grads = self._parts(gradient)
        cache = self._run(params, inputs, state)
        d_states = self._predict(params, cache.states, targets, grads)[1]

        d_input = np.empty_like(cache.gates)
        d_recurrent = np.empty_like(cache.gates)
        d_next = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden, -1)
            d_state = d_states[step] + d_next
            d_candidate = d_state * (1 - update)
            d_pre_tanh = d_candidate * (1 - candidate * candidate)
            d_gates = d_recurrent[step].reshape(3, hidden, -1)
            np.multiply(
                d_candidate * update, cache.previous[step] - candidate, out=d_gates[0]
            )
            np.multiply(d_pre_tanh, reset, out=d_gates[2])
            np.multiply(d_gates[2] * (1 - reset), cache.recalled[step], out=d_gates[1])
            d_input[step, : 2 * hidden], d_input[step, 2 * hidden :] = (
                d_recurrent[step, : 2 * hidden],
                d_pre_tanh,
            )
            d_next = (
                d_state * update + params.from_state.T @ d_recurrent[step]
            ) * cache.continues[step]

        grads.from_state[:] = (d_recurrent @ cache.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.from_input[:] = (d_input @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_input.sum(axis=0).sum(axis=1)
        d_embedded = params.from_input.T @ d_input
        for unit in range(hidden):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_embedded[:, unit].ravel(), self.class_edges[-1]
            )
        return (
            gradient / np.float32(np.count_nonzero(targets != _NO_SYMBOL)),
            cache.states[-1],
        )

    def _parts(self, vector: np.ndarray) -> SimpleNamespace:
        return named_weight_views(
            vector, _weight_shapes(self.settings.hidden, self.class_edges)
        )

    def _windows(
        self, grid: np.ndarray, window_size: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start step, inputs and targets for each window of a ``(steps, tracks)`` array."""
        prev_symbols = np.full((1, grid.shape[1]), self.end)
        for start in range(0, len(grid), window_size):
            targets = grid[start : start + window_size]
            yield start, np.concatenate([prev_symbols, targets[:-1]]).clip(
                min=0
            ), targets
            prev_symbols = targets[-1:].astype(np.intp)

    def _run(
        self, params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run a window's forward pass, returning ``(steps, hidden, tracks)`` states and the backpropagation cache."""
        hidden = self.settings.hidden
        embedded = params.embedding.take(inputs, axis=0)
        gates = params.from_input @ embedded.transpose(0, 2, 1)
        gates += params.gate_bias
        state_mask = (inputs != self.end).astype(np.float32)
        previous, state_proj, states = np.empty(
            (3, len(inputs), *state.shape), np.float32
        )
        for step, step_gates in enumerate(gates):
            recurrent = params.from_state @ np.multiply(
                state, state_mask[step], out=previous[step]
            )
            update_reset = step_gates[: 2 * hidden]
            candidate = step_gates[2 * hidden :]
            update_reset[:] = 0.5 + 0.5 * np.tanh(
                0.5 * (update_reset + recurrent[: 2 * hidden])
            )
            state_proj[step] = recurrent[2 * hidden :]
            np.tanh(candidate + update_reset[hidden:] * state_proj[step], out=candidate)
            state = np.add(
                candidate,
                update_reset[:hidden] * (previous[step] - candidate),
                out=states[step],
            )
        return SimpleNamespace(
            embedded=embedded,
            gates=gates,
            continues=state_mask,
            previous=previous,
            recalled=state_proj,
            states=states,
        )

    def _predict(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, also fill its output layers and return state gradients."""
        order = np.argsort(targets.ravel(), kind="stable")[
            np.count_nonzero(targets == _NO_SYMBOL) :
        ]
        sorted_targets = targets.ravel()[order]
        sorted_states = (
            states.transpose(0, 2, 1).reshape(targets.size, -1).take(order, axis=0)
        )
        bounds = np.searchsorted(sorted_targets, self.class_edges)
        log_probs = np.zeros(len(sorted_states), np.float32)
        d_states = np.zeros_like(sorted_states)

        def apply_softmax(
            layer: str, outputs: slice, tokens: slice, labels: np.ndarray
        ) -> None:
            weights = getattr(params, f"{layer}_weights")[outputs]
            bias = getattr(params, f"{layer}_bias")[outputs]
            logits = weights @ sorted_states[tokens].T
            logits += bias
            logits -= logits.max(axis=0)
            label_indices = labels.astype(np.intp) * len(labels) + np.arange(
                len(labels)
            )
            log_probs[tokens] += logits.take(label_indices)
            exp_sums = np.exp(logits, out=logits).sum(axis=0)
            log_probs[tokens] -= np.log(exp_sums)
            if grads:
                logits /= exp_sums
                logits.ravel()[label_indices] -= 1
                getattr(grads, f"{layer}_weights")[outputs] = (
                    logits @ sorted_states[tokens]
                )
                getattr(grads, f"{layer}_bias")[outputs, 0] = logits.sum(axis=1)
                d_states[tokens] += logits.T @ weights

        apply_softmax(
            "class",
            slice(None),
            slice(None),
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
        )
        for (low, high), (start, stop) in zip(
            pairwise(self.class_edges.tolist()), pairwise(bounds.tolist())
        ):
            if stop > start and high - low > 1:
                apply_softmax(
                    "symbol",
                    slice(low, high),
                    slice(start, stop),
                    sorted_targets[start:stop] - low,
                )

        def restore_order(values: np.ndarray) -> np.ndarray:
            restored = np.zeros((targets.size, *values.shape[1:]), np.float32)
            restored[order] = values
            return restored.reshape(*targets.shape, *values.shape[1:])

        return restore_order(log_probs), (
            restore_order(d_states).transpose(0, 2, 1).copy() if grads else None
        )


def _weight_shapes(hidden: int, class_edges: np.ndarray) -> Shapes:
    num_symbols = int(class_edges[-1])
    num_classes = len(class_edges) - 1
    return {
        "embedding": (num_symbols, hidden),
        "from_input": (3 * hidden, hidden),
        "from_state": (3 * hidden, hidden),
        "gate_bias": (3 * hidden, 1),
        "class_weights": (num_classes, hidden),
        "class_bias": (num_classes, 1),
        "symbol_weights": (num_symbols, hidden),
        "symbol_bias": (num_symbols, 1),
    }


def _assign_to_tracks(lengths: np.ndarray, num_tracks: int) -> tuple[np.ndarray, int]:
    """Assign each text, longest first, to the least loaded track. Return the start offsets and steps per track."""
    load_heap = [(0, track) for track in range(num_tracks)]
    assignments = np.empty((len(lengths), 2), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable"):
        assignments[text_idx] = load, track = load_heap[0]
        heapq.heapreplace(load_heap, (load + int(lengths[text_idx]), track))
    num_steps = max(load_heap)[0]
    return assignments[:, 1] * num_steps + assignments[:, 0], num_steps
