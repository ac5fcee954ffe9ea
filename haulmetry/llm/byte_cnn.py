"""A byte-level convolutional neural network for text classification.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a convolution, max pooling
and a hidden layer. The hidden activations are then averaged over the chunks to predict one probability per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from haulmetry.llm.arrays import offsets
from haulmetry.llm.training import Adam, Shapes, named_weight_views, zero_weights

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class CnnSettings:
    """Model hyperparameters. Each training step samples ``batch_chunks`` chunks from each of ``batch_texts`` texts."""

    chunk_bytes: int = 256
    overlap_bytes: int = 16
    filter_bytes: int = 4
    filters: int = 32
    hidden: int = 16
    steps: int = 400
    batch_texts: int = 32
    batch_chunks: int = 2
    learning_rate: float = 0.02
    seed: int = 0

    def shapes(self) -> Shapes:
        """Return the shape of each weight array, keyed by name."""
        return {
            "filters": (self.filter_bytes, 256, self.filters),
            "hidden": (self.filters, self.hidden),
            "hidden_bias": (self.hidden,),
            "output": (self.hidden,),
            "output_bias": (1,),
        }

    def chunks(self, text: bytes) -> list[bytes]:
        """Split ``text`` into one or more full-length chunks, padding if needed. The last is aligned to its end."""
        text = text.ljust(self.chunk_bytes, _PADDING)
        starts = range(
            0, len(text) - self.chunk_bytes, self.chunk_bytes - self.overlap_bytes
        )
        return [
            *(text[start : start + self.chunk_bytes] for start in starts),
            text[-self.chunk_bytes :],
        ]

    def as_matrix(self, chunks: bytes) -> np.ndarray:
        """Reshape concatenated chunks into a matrix with one row per chunk."""
        return np.frombuffer(chunks, np.uint8).reshape(-1, self.chunk_bytes)


@dataclass(frozen=True)
class ByteCnn:
    """A trained byte-level CNN classifier."""

    settings: CnnSettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        chunk_counts: np.ndarray,
        labels: np.ndarray,
        settings: CnnSettings,
    ) -> ByteCnn:
        """Train on texts of ``chunk_counts`` consecutive chunks each. With no texts, the model always predicts 0.5."""
        rng = np.random.default_rng(settings.seed)
        model = cls(settings, zero_weights(settings.shapes()))
        params = named_weight_views(model.weights, settings.shapes())
        params.filters[:] = rng.normal(0, 0.1, params.filters.shape)
        params.hidden[:] = rng.normal(0, settings.filters**-0.5, params.hidden.shape)

        optimizer = Adam(model.weights)
        chunk_offsets = offsets(chunk_counts)
        for step in range(settings.steps if len(labels) else 0):
            text_ids = rng.integers(len(labels), size=settings.batch_texts)
            chunk_text_ids = np.repeat(text_ids, settings.batch_chunks)
            batch = chunks[
                chunk_offsets[chunk_text_ids]
                + rng.integers(chunk_counts[chunk_text_ids])
            ]
            learning_rate = settings.learning_rate * (1 - step / settings.steps)
            optimizer.step(model.gradient(batch, labels[text_ids]), learning_rate)
        return model

    def probabilities(self, chunks: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for texts of ``chunk_counts`` consecutive chunks each."""
        params = named_weight_views(self.weights, self.settings.shapes())
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(params.filters, batch).max(axis=0) for batch in batches]
        )
        hidden = np.tanh(pooled.astype(np.float64) @ params.hidden + params.hidden_bias)
        mean_hidden = (
            np.add.reduceat(hidden, offsets(chunk_counts)[:-1]) / chunk_counts[:, None]
        )
        return _sigmoid(mean_hidden @ params.output + params.output_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss. All texts must have the same number of chunks."""
        gradient = np.zeros_like(self.weights)
        params, grads = (
            named_weight_views(vector, self.settings.shapes())
            for vector in (self.weights, gradient)
        )
        chunks_per_text = len(chunks) // len(labels)

        feature_maps = _convolve(params.filters, chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        hidden = np.tanh(pooled @ params.hidden + params.hidden_bias)
        mean_hidden = hidden.reshape(len(labels), chunks_per_text, -1).mean(axis=1)
        d_logits = (
            _sigmoid(mean_hidden @ params.output + params.output_bias) - labels
        ) / len(labels)

        grads.output[:], grads.output_bias[:] = d_logits @ mean_hidden, d_logits.sum()
        d_hidden = (
            np.repeat(d_logits / chunks_per_text, chunks_per_text)[:, None]
            * params.output
            * (1 - hidden * hidden)
        )
        grads.hidden[:], grads.hidden_bias[:] = pooled.T @ d_hidden, d_hidden.sum(
            axis=0
        )
        d_pooled = d_hidden @ params.hidden.T
        for offset, d_filter in enumerate(grads.filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                d_filter, (input_bytes, np.arange(self.settings.filters)), d_pooled
            )
        return gradient


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return feature maps indexed by (position, chunk, filter). Convolving one-hot bytes is a sum of table lookups."""
    bytes_by_position = chunks.T.astype(np.intp, order="C")
    num_positions = len(bytes_by_position) - len(filters) + 1
    feature_maps = filters[0].take(bytes_by_position[:num_positions], axis=0)
    for offset in range(1, len(filters)):
        feature_maps += filters[offset].take(
            bytes_by_position[offset : offset + num_positions], axis=0
        )
    return feature_maps


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
