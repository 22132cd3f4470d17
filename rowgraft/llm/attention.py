"""A small causal self-attention network with backpropagation, implemented in numpy.

One attention head and one hidden layer predict the *class* of the next subword, as a multiplier on
the class prior (its relative frequency in the corpus). The network is kept small so that it can
train on and score every token of a corpus on ordinary CPUs. For the same reason, sums and
broadcasts along short rows are written as products with a matrix of ones, which is several times
faster in numpy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from math import e, gcd, log2, prod
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.introspect import opt_func_info

from rowgraft.errors import ConfigurationError
from rowgraft.llm.arrays import offsets_from_lengths, segment_ids

# Exponents are clipped to this range, so softmax does not need to find each row's maximum.
_EXPONENT_LIMIT = 30.0
# Tall, narrow matrices multiply about twice as fast in batches of this many rows as in one call.
_MATMUL_BATCH_ROWS = 384
# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Architecture:
    """The dimensions of a network.

    The ``embedded`` most frequent subwords have their own embeddings; the rest use their class's.
    Texts are scored in windows of ``context`` subwords. The first ``overlap`` subwords repeat the
    end of the previous window and serve only as context.
    """

    embedded: int = 1024
    classes: int = 64
    width: int = 16
    hidden: int = 16
    context: int = 32
    overlap: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context or self.classes < 3:
            raise ConfigurationError(
                "A network needs 3 classes, and an overlap below its context"
            )

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter group."""
        return {
            "embedding": (self.embedded + self.classes, self.width),
            "query": (self.width, self.width),
            "key": (self.width, self.width),
            "distance": (self.context,),
            "value": (self.width, self.hidden),
            "residual": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }


class ContextWindows(NamedTuple):
    """Sliding windows over concatenated texts. Each scores the positions in ``[first, end)``."""

    text: np.ndarray
    start: np.ndarray
    first: np.ndarray
    end: np.ndarray
    length: int

    @classmethod
    def over(cls, offsets: np.ndarray, length: int, overlap: int) -> Self:
        """Build windows that score every position exactly once and never span two texts."""
        stride = length - overlap
        window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        window_offsets = offsets_from_lengths(window_counts)
        text_ids = segment_ids(window_offsets)
        index_in_text = np.arange(len(text_ids)) - window_offsets[text_ids]
        start = offsets[text_ids] + index_in_text * stride
        end = np.minimum(start + length, offsets[text_ids + 1])
        return cls(text_ids, start, start + overlap * (index_in_text > 0), end, length)

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's positions, padded with the window's last, and a scoring mask."""
        for offset in range(0, len(order), batch_size):
            window_ids = order[offset : offset + batch_size, None]
            positions = self.start[window_ids] + np.arange(self.length)
            is_scored = (positions >= self.first[window_ids]) & (
                positions < self.end[window_ids]
            )
            yield np.minimum(positions, self.end[window_ids] - 1), is_scored


class Kernels(NamedTuple):
    """An exponential function, the factor converting base-e exponents to its base, and a tanh."""

    power: np.ufunc
    to_base: float
    tanh: Callable[..., np.ndarray]


def _tanh_via_exp(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.add(values, values, out=out)
    np.exp(out.clip(-_EXPONENT_LIMIT, _EXPONENT_LIMIT, out=out), out=out)
    out += 1
    return np.subtract(1, np.divide(2, out, out=out), out=out)


BASE_TWO = Kernels(np.exp2, log2(e), np.tanh)
BASE_E = Kernels(np.exp, 1.0, _tanh_via_exp)


@cache
def fastest_kernels() -> Kernels:
    """Select kernels for this CPU. ``exp2`` is faster only when vectorized, which needs AVX-512."""
    loops = opt_func_info("^exp2$", "float32").get("exp2", {}).values()
    return (
        BASE_TWO if any("baseline" not in loop["current"] for loop in loops) else BASE_E
    )


class _Activations(NamedTuple):
    """Activations of a forward pass.

    ``attention`` and ``factors`` are unnormalized; their normalizers are ``masses`` and ``totals``.
    """

    vectors: np.ndarray
    transposed: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    masses: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    factors: np.ndarray
    totals: np.ndarray


class AttentionNetwork:
    """An attention network defined by a flat ``parameters`` vector and the class ``priors``."""

    def __init__(
        self, architecture: Architecture, priors: np.ndarray, parameters: np.ndarray
    ):
        self.architecture = architecture
        self.parameters = parameters
        self.kernels = fastest_kernels()
        self._shares = priors.astype(parameters.dtype)
        self._weights = self._named(parameters)
        positions = np.arange(architecture.context)
        self._distances = np.abs(positions[:, None] - positions)
        self._is_visible = positions[:, None] >= positions
        self._ones = np.ones(
            (architecture.context, architecture.width), parameters.dtype
        )
        embeddings = self._weights["embedding"]
        self._embedding_cells = np.arange(embeddings.size).reshape(embeddings.shape)

    @classmethod
    def untrained(
        cls, architecture: Architecture, priors: np.ndarray, seed: int
    ) -> Self:
        """Initialize a network that attends mostly to recent subwords and predicts the priors."""
        num_params = sum(map(prod, architecture.shapes().values()))
        parameters = np.random.default_rng(seed).normal(
            0, architecture.width**-0.5, num_params
        )
        network = cls(architecture, priors, parameters.astype(np.float32))
        network._weights["distance"][:] = -np.log1p(np.arange(architecture.context))
        network._weights["output"][:] = 0
        return network

    def lifts(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target class's probability given the inputs so far, divided by its prior.

        ``targets`` may cover only the last positions of each window.
        """
        state = self._forward(inputs, inputs.shape[1] - targets.shape[1])
        target_factors = state.factors.take(self._cells(targets.ravel()))
        return (target_factors / state.totals).reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, is_scored: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the scored targets."""
        weights = self._weights
        state = self._forward(inputs)
        gradient = np.zeros_like(self.parameters)
        grads = self._named(gradient)

        # The gradient with respect to the logits is errors * priors * scale. The last two factors
        # are applied after the matrix products, where the matrices are narrower.
        errors, labels = state.factors, targets.ravel()
        np.add.at(
            errors.ravel(),
            self._cells(labels),
            -state.totals / self._shares.take(labels),
        )
        scale = is_scored.ravel() / state.totals / int(np.count_nonzero(is_scored))
        scale = scale.repeat(self.architecture.hidden).reshape(state.hidden.shape)
        scaled_hidden = state.hidden * scale
        grads["output"][:] = _sum_outer_products(scaled_hidden, errors) * self._shares

        d_hidden = _batched_matmul(errors, (weights["output"] * self._shares).T)
        scaled_hidden *= state.hidden
        scale -= scaled_hidden
        d_hidden *= scale
        grads["value"][:] = _sum_outer_products(state.attended, d_hidden)
        grads["residual"][:] = _sum_outer_products(state.vectors, d_hidden)

        d_sums = _batched_matmul(d_hidden, weights["value"].T)
        d_sums /= state.masses
        d_scores = d_sums @ state.transposed
        d_scores -= _batched_matmul(d_sums * state.attended, self._ones.T)
        d_scores *= state.attention
        grads["distance"][:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )

        d_queries = d_scores @ state.vectors
        d_query_key = (
            _sum_outer_products(state.vectors, d_queries) / self.architecture.width
        )
        grads["query"][:] = d_query_key @ weights["key"]
        grads["key"][:] = d_query_key.T @ weights["query"]

        d_vectors = d_scores.mT @ state.queries
        d_vectors *= 1 / self.kernels.to_base
        d_vectors += state.attention.mT @ d_sums
        d_vectors += _batched_matmul(d_hidden, weights["residual"].T)
        d_vectors += _batched_matmul(d_queries, self._pairing().T)
        flat_indices = self._embedding_cells.take(inputs, axis=0)
        np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), d_vectors.ravel())
        return gradient

    def keep_in_range(self) -> None:
        """Bound the weights used in exponents so that probabilities never underflow or overflow."""
        weights = self._weights
        np.clip(
            weights["distance"],
            -_EXPONENT_LIMIT,
            _EXPONENT_LIMIT,
            out=weights["distance"],
        )
        weights["output"] /= np.maximum(
            np.abs(weights["output"]).sum(axis=0) / _EXPONENT_LIMIT, 1
        )

    def _forward(self, inputs: np.ndarray, prefix_length: int = 0) -> _Activations:
        """Run the forward pass. Each window's first ``prefix_length`` inputs are context only."""
        weights, (power, to_base, tanh) = self._weights, self.kernels
        vectors = weights["embedding"].take(inputs, axis=0)
        query_inputs = np.ascontiguousarray(vectors[:, prefix_length:])
        transposed = vectors.mT.copy()
        queries = _batched_matmul(query_inputs, self._pairing() * to_base)
        attention = queries @ transposed
        power(
            attention.clip(-_EXPONENT_LIMIT, _EXPONENT_LIMIT, out=attention),
            out=attention,
        )
        distance_weights = (
            np.exp(weights["distance"]).take(self._distances) * self._is_visible
        )
        attention *= distance_weights[prefix_length:]
        attended = attention @ vectors
        row_sums = _batched_matmul(attention, self._ones)
        attended /= row_sums

        hidden = _batched_matmul(attended, weights["value"])
        hidden += _batched_matmul(query_inputs, weights["residual"])
        factors = _batched_matmul(tanh(hidden, out=hidden), weights["output"] * to_base)
        totals = (
            power(factors, out=factors).reshape(-1, len(self._shares)) @ self._shares
        )
        return _Activations(
            vectors,
            transposed,
            queries,
            attention,
            row_sums,
            attended,
            hidden,
            factors,
            totals,
        )

    def _pairing(self) -> np.ndarray:
        """Return the fused query-key projection, scaled so attention does not saturate early."""
        return self._weights["query"] @ self._weights["key"].T / self.architecture.width

    def _cells(self, class_ids: np.ndarray) -> np.ndarray:
        """Return the index of each row's class in the flattened factors."""
        return (
            np.arange(0, len(class_ids) * len(self._shares), len(self._shares))
            + class_ids
        )

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, start = {}, 0
        for name, shape in self.architecture.shapes().items():
            views[name] = flat[start : start + prod(shape)].reshape(shape)
            start += prod(shape)
        return views


class AdamOptimizer:
    """An Adam optimizer that updates a network's parameters in place."""

    def __init__(self, network: AttentionNetwork, learning_rate: float):
        self._network = network
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(network.parameters)
        self._square = np.zeros_like(network.parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update."""
        self._steps += 1
        # Without the offset, the moments of unused embeddings decay into slow subnormal numbers.
        gradient = gradient + 1e-15
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SQUARED_MOMENTUM) * (gradient**2 - self._square)
        bias_correction = (1 - _SQUARED_MOMENTUM**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        update = self._mean / (np.sqrt(self._square) + 1e-8)
        self._network.parameters -= self._rate * bias_correction * update
        self._network.keep_in_range()


def _reshape_to_batches(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[-1]
    return rows.reshape(-1, gcd(rows.size // width, _MATMUL_BATCH_ROWS), width)


def _batched_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` in batches."""
    return (_reshape_to_batches(rows) @ np.ascontiguousarray(matrix)).reshape(
        *rows.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding rows."""
    return (_reshape_to_batches(left).mT @ _reshape_to_batches(right)).sum(axis=0)
