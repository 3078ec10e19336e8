"""A small NumPy neural network that predicts a token from its left and right context.

The context embeddings pass through one hidden layer into a two-level hierarchical softmax: first the token class,
then the token within that class. A prediction therefore costs 2 * sqrt(vocabulary size) and is still normalised.
The last hidden unit is fixed at 1, so its outgoing weights act as the biases of both levels.
"""

from collections.abc import Iterator
from math import prod
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2
CLASS_SIZE = 64
VOCAB_SIZE = CLASS_SIZE**2

# Pads the start and end of every document. Used as context, but never as a prediction target.
BOUNDARY_TOKEN = VOCAB_SIZE

_EMBEDDING, _HIDDEN = 16, 32
_STRIP_TOKENS, _BATCH_STRIPS = 64, 48
_CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]


class _Layers(NamedTuple):
    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    members: np.ndarray


_LAYER_SHAPES = (
    (VOCAB_SIZE + 1, _EMBEDDING),
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN + 1),
    (_HIDDEN + 1,),
    (_HIDDEN + 1, CLASS_SIZE),
    (CLASS_SIZE, _HIDDEN + 1, CLASS_SIZE),
)


class _ForwardPass(NamedTuple):
    """Forward pass results for a batch of sequences, with target tokens sorted by class."""

    places: np.ndarray
    runs: list[tuple[int, slice]]
    inputs: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    """Softmax probabilities over all classes, and over all tokens in the target's class."""
    actual: np.ndarray
    """Flat indices into ``odds`` of each target's class and of the target token itself."""


def initialize_weights(token_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return a flat weight vector. Biases start as the unigram model, so training only has to learn context."""
    weights = (
        np.random.default_rng(seed)
        .normal(0, 0.1, sum(map(prod, _LAYER_SHAPES)))
        .astype(np.float32)
    )
    layers = _layers(weights)
    counts = token_counts.reshape(CLASS_SIZE, CLASS_SIZE) + 0.01
    layers.hidden_bias[:] = 0
    layers.classes[-1] = np.log(counts.sum(axis=1) / counts.sum())
    layers.members[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


class Network:
    """Holds a copy of the weights and reusable buffers; allocating them per batch would take a third of the runtime."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self._gradient = np.zeros_like(weights)
        self._layers, self._slopes = _layers(self.weights), _layers(self._gradient)
        self._arrays: dict[str, np.ndarray] = {}

    def log_probabilities(
        self, tokens: np.ndarray, doc_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each token, given its context within the same document."""
        scores = []
        for batch in _iter_batches(_build_sequences(tokens, doc_bounds)):
            forward = self._forward(batch)
            log_probs = np.empty(len(batch) * _STRIP_TOKENS)
            log_probs[forward.places] = np.log(forward.odds.take(forward.actual)).sum(
                axis=0
            )
            scores.append(
                log_probs[
                    batch[:, CONTEXT_RADIUS:-CONTEXT_RADIUS].ravel() != BOUNDARY_TOKEN
                ]
            )
        return np.concatenate(scores)

    def gradient(self, batch: np.ndarray) -> np.ndarray:
        """Return the gradient of the target tokens' summed negative log-likelihood. The next call overwrites it."""
        layers = self._layers
        grads = self._slopes
        forward = self._forward(batch)
        self._gradient.fill(0)
        forward.odds.reshape(-1)[forward.actual] -= 1
        class_error, member_error = forward.odds

        hidden_error, scratch = self._array("errors", 2, *forward.hidden.shape)
        for class_id, span in forward.runs:
            np.dot(
                forward.hidden[span].T, member_error[span], out=grads.members[class_id]
            )
            np.dot(
                member_error[span], layers.members[class_id].T, out=hidden_error[span]
            )
        np.dot(forward.hidden.T, class_error, out=grads.classes)
        hidden_error += np.dot(class_error, layers.classes.T, out=scratch)
        hidden_error *= np.subtract(
            1, np.square(forward.hidden, out=scratch), out=scratch
        )
        np.dot(forward.inputs.T, hidden_error, out=grads.hidden)
        np.dot(
            np.ones(len(hidden_error), hidden_error.dtype),
            hidden_error,
            out=grads.hidden_bias,
        )

        # A token is context for several targets. Accumulate their gradients per position, then scatter-add once.
        ordered_error = self._array("in_order", len(batch) * _STRIP_TOKENS, _HIDDEN + 1)
        token_grad = self._array("along", *batch.shape, _EMBEDDING)
        offset_grad = self._array("share", len(ordered_error), _EMBEDDING)
        ordered_error[:], token_grad[:] = 0, 0
        ordered_error[forward.places] = hidden_error
        for offset, block in zip(
            _CONTEXT_OFFSETS,
            layers.hidden.reshape(len(_CONTEXT_OFFSETS), _EMBEDDING, -1),
        ):
            np.dot(ordered_error, block.T, out=offset_grad)
            token_grad[:, offset : offset + _STRIP_TOKENS] += offset_grad.reshape(
                len(batch), _STRIP_TOKENS, -1
            )
        flat_indices = batch.reshape(-1, 1).astype(np.intp) * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        np.add.at(grads.embedding.reshape(-1), flat_indices.ravel(), token_grad.ravel())
        return self._gradient

    def _forward(self, batch: np.ndarray) -> _ForwardPass:
        layers = self._layers
        targets = batch[:, CONTEXT_RADIUS:-CONTEXT_RADIUS].ravel()
        class_ids = (targets // CLASS_SIZE).astype(np.uint8)
        ends = np.cumsum(
            np.bincount(class_ids, minlength=CLASS_SIZE)[:CLASS_SIZE]
        ).tolist()
        class_spans = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(zip([0, *ends], ends))
            if start < end
        ]
        count = ends[-1]
        positions = np.argsort(class_ids, kind="stable")[: ends[-1]]

        context = batch.ravel().take(
            (positions + positions // _STRIP_TOKENS * 2 * CONTEXT_RADIUS)[:, None]
            + _CONTEXT_OFFSETS
        )
        inputs = self._array("inputs", count, len(layers.hidden))
        hidden = self._array("hidden", count, _HIDDEN + 1)
        layers.embedding.take(
            context.ravel(), axis=0, out=inputs.reshape(-1, _EMBEDDING), mode="clip"
        )
        np.tanh(
            np.add(
                np.dot(inputs, layers.hidden, out=hidden),
                layers.hidden_bias,
                out=hidden,
            ),
            out=hidden,
        )
        hidden[:, -1] = 1

        probs = self._array("odds", 2, count, CLASS_SIZE)
        np.dot(hidden, layers.classes, out=probs[0])
        for class_id, span in class_spans:
            np.dot(hidden[span], layers.members[class_id], out=probs[1, span])
        # Clipping the logits keeps the softmax finite and positive, and is cheaper than subtracting the row maximum.
        np.exp(np.clip(probs, -35, 35, out=probs), out=probs)
        probs /= probs @ np.ones((CLASS_SIZE, 1), probs.dtype)
        target_indices = np.arange(2 * count).reshape(
            2, count
        ) * CLASS_SIZE + np.divmod(targets[positions], CLASS_SIZE)
        return _ForwardPass(
            positions, class_spans, inputs, hidden, probs, target_indices
        )

    def _array(self, name: str, *shape: int) -> np.ndarray:
        if name not in self._arrays or len(self._arrays[name]) < prod(shape):
            self._arrays[name] = np.empty(prod(shape), self.weights.dtype)
        return self._arrays[name][: prod(shape)].reshape(shape)


class Trainer:
    """Trains a network with the Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self, network: Network, learning_rate: float, seed: int):
        self._network = network
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._steps = 0
        self._slopes, self._squares = np.zeros((2, len(network.weights)), np.float32)

    def learn(self, tokens: np.ndarray, doc_bounds: np.ndarray) -> None:
        """Train for one epoch on mini-batches of shuffled sequences."""
        for batch in _iter_batches(
            self._random.permutation(_build_sequences(tokens, doc_bounds))
        ):
            self._step(self._network.gradient(batch))

    def _step(self, grad: np.ndarray) -> None:
        """Apply one update, overwriting ``grad``. The decayed sums are 10x and 100x Adam's moments, which cancels."""
        # The offset keeps the sums of unused weights from decaying into subnormal floats, which are slow.
        grad += 1e-15
        self._steps += 1
        self._slopes *= 0.9
        self._slopes += grad
        self._squares *= 0.99
        self._squares += np.square(grad, out=grad)
        update = np.divide(
            self._slopes,
            np.add(np.sqrt(self._squares, out=grad), 0.1, out=grad),
            out=grad,
        )
        update *= self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._network.weights -= update


def _layers(weights: np.ndarray) -> _Layers:
    parts = np.split(weights, np.cumsum(list(map(prod, _LAYER_SHAPES)))[:-1])
    return _Layers(*(part.reshape(shape) for part, shape in zip(parts, _LAYER_SHAPES)))


def _build_sequences(tokens: np.ndarray, doc_bounds: np.ndarray) -> np.ndarray:
    """Join documents with boundary tokens and split them into fixed-length sequences with overlapping context."""
    stream = np.insert(tokens, np.repeat(doc_bounds, CONTEXT_RADIUS), BOUNDARY_TOKEN)
    stream = np.pad(stream, (0, _STRIP_TOKENS), constant_values=BOUNDARY_TOKEN)
    return np.lib.stride_tricks.sliding_window_view(
        stream, _STRIP_TOKENS + 2 * CONTEXT_RADIUS
    )[::_STRIP_TOKENS]


def _iter_batches(sequences: np.ndarray) -> Iterator[np.ndarray]:
    return (
        sequences[start : start + _BATCH_STRIPS]
        for start in range(0, len(sequences), _BATCH_STRIPS)
    )
