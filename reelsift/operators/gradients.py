"""Gradient steps on the vectors of one cell of a factorisation. Runs inside a task; see ``factorization``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Pairs or vectors handled at once, few enough to stay in the processor's cache.
_CHUNK_SIZE = 4096

# Places count as spread out if more than this share of them differ.
_SPREAD_THRESHOLD = 0.35


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def pairwise_slopes(
    scores: np.ndarray, usable: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Bayesian personalised ranking (Rendle et al., 2009): raise ``ln sigmoid(observed - drawn)``."""
    pull = _sigmoid(scores[1:] - scores[0]) * usable * values
    return np.vstack([pull.sum(axis=0), -pull])


def skipgram_gradients(
    scores: np.ndarray, usable: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Skip-gram with negative sampling (Mikolov et al., 2013): tell observed pairs from drawn ones."""
    return np.vstack([_sigmoid(-scores[0]), -_sigmoid(scores[1:]) * usable]) * values


def squared_error_slopes(
    scores: np.ndarray, usable: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Least squares: bring each observed pair's score towards its value."""
    return values - scores


@dataclass(frozen=True)
class Objective:
    """What a factorisation maximises.

    ``slopes`` gets the scores of observed pairs (first row) and of the ``negatives`` drawn for each (other rows),
    which draws are usable, and the pairs' values. It returns the derivative by each score. Every vector pays
    ``penalty + pair_penalty * its pairs`` times half its squared length.
    """

    slopes: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    negatives: int
    step_size: float
    penalty: float = 0.0
    pair_penalty: float = 0.0
    steps_per_epoch: int = 1
    # Columns are drawn in proportion to their observed values raised to this power; zero draws them evenly.
    draw_power: float = 0.0


class AdaGradVectors:
    """The row or column vectors of a cell, moved by AdaGrad with one rate per vector. Those without pairs rest."""

    def __init__(self, vectors: np.ndarray, pairs: np.ndarray, objective: Objective):
        self.rank, self.pairs = vectors.shape[1], pairs
        self.entries = np.require(
            np.pad(vectors, [(0, 0), (0, 1)]) if self.rank % 2 else vectors,
            np.float32,
            "CW",
        )
        penalties = objective.penalty * (pairs > 0) + objective.pair_penalty * pairs
        self._decay = (penalties / objective.steps_per_epoch).astype(np.float32)
        self._gradient = np.zeros_like(self.entries)
        self._history = np.full(len(vectors), 1e-8, dtype=np.float32)
        self._first_part = np.empty(len(vectors), np.int32)

    @property
    def vectors(self) -> np.ndarray:
        return self.entries[:, : self.rank]

    def add_gradient(self, places: np.ndarray, parts: np.ndarray) -> None:
        """Add each part to the gradient at its place, in the given order. This dominates training.

        Adding entry by entry is several times slower once the vectors outgrow the processor's cache. So if the places
        are spread out, the first part of each is added as a whole vector.
        """
        places, parts = places.ravel(), parts.reshape(
            places.size, self.entries.shape[1]
        )
        numbers = np.arange(len(places), dtype=np.int32)
        self._first_part.put(places, len(places))
        np.minimum.at(self._first_part, places, numbers)
        is_first = self._first_part.take(places) == numbers
        if np.count_nonzero(is_first) > _SPREAD_THRESHOLD * len(places):
            targets = places.compress(is_first)
            vector = f"V{self._gradient.strides[0]}"
            totals = self._gradient.take(targets, axis=0)
            totals += parts.compress(is_first, axis=0)
            self._gradient.view(vector).put(targets, totals.view(vector))
            places = places.compress(~is_first)
            parts = parts.compress(~is_first, axis=0)
        self._add_entries(places, parts)

    def _add_entries(self, places: np.ndarray, parts: np.ndarray) -> None:
        """Reading two entries as one complex number halves the count of scattered additions."""
        total = self._gradient.view(np.complex64)
        width = total.shape[1]
        targets = np.repeat((places - np.arange(len(places))) * width, width)
        targets += np.arange(len(targets))
        np.add.at(total.ravel(), targets, parts.ravel().view(np.complex64))

    def step(self, size: float) -> None:
        for first in range(0, len(self.entries), _CHUNK_SIZE):
            some = slice(first, first + _CHUNK_SIZE)
            entries = self.entries[some]
            gradient = self._gradient[some]
            history = self._history[some]
            gradient -= self._decay[some, None] * entries
            history += np.einsum("nd,nd->n", gradient, gradient) / self.rank
            gradient *= (size / np.sqrt(history))[:, None]
            entries += gradient
            gradient.fill(0)


def _systematic_sample(
    odds: np.ndarray, shape: tuple[int, int], random: np.random.Generator
) -> np.ndarray:
    """Columns in random order, each as often as its odds say, give or take one (systematic sampling)."""
    count = shape[0] * shape[1]
    totals = np.cumsum(odds)
    edges = np.minimum(totals / totals[-1] * count + random.random(), count).astype(
        np.int64
    )
    return random.permutation(
        np.repeat(np.arange(len(odds)), np.diff(edges, prepend=0))
    ).reshape(shape)


class NoiseDistribution(NamedTuple):
    """For each column of a cell: its ``odds`` of being drawn as a negative, and the ``load`` of a draw on its vector.

    ``confined`` lists runs of pairs that may draw only the columns of a mask.
    """

    odds: np.ndarray
    load: np.ndarray
    confined: Sequence[tuple[slice, np.ndarray]] = ()

    def draw(
        self, negatives: int, pairs: int, random: np.random.Generator
    ) -> np.ndarray:
        drawn = _systematic_sample(self.odds, (negatives, pairs), random)
        for run, allowed in self.confined:
            drawn[:, run] = _systematic_sample(
                self.odds * allowed, drawn[:, run].shape, random
            )
        return drawn


def _fibonacci_hash(keys: np.ndarray, bits: int) -> np.ndarray:
    """A hash of this many bits for each key (Fibonacci hashing)."""
    return (
        keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    ).view(np.int64)


def train_cell(
    objective: Objective,
    vectors: tuple[np.ndarray, np.ndarray],
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
    noise: NoiseDistribution,
    epochs: int,
    step_size: float,
    move_columns: bool,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Pass ``epochs`` times over ``pairs`` (row place, column place, value), starting from row and column vectors.

    Those may be overwritten: they are most of a cell's memory, so they are not copied.
    """
    row_of, column_of, values = pairs
    height, width = map(len, vectors)
    observed = np.sort(row_of * width + column_of)
    load = noise.load.astype(np.float32)
    # Few draws hit an observed pair, and a table of their hashes spares most of the others the search.
    slot_bits = len(observed).bit_length() + 2
    marked = np.zeros(1 << slot_bits, bool)
    marked[_fibonacci_hash(observed, slot_bits)] = True
    draws = noise.odds * noise.load * objective.negatives * len(values)
    rows = AdaGradVectors(vectors[0], np.bincount(row_of, minlength=height), objective)
    columns = AdaGradVectors(
        vectors[1], np.bincount(column_of, minlength=width) + draws, objective
    )

    def add_gradients(chunk: np.ndarray, drawn: np.ndarray) -> None:
        row = row_of[chunk]
        column = np.vstack([column_of[chunk], drawn])
        keys = row * width + drawn
        unobserved = ~marked.take(_fibonacci_hash(keys, slot_bits))
        doubtful = np.nonzero(~unobserved)
        unobserved[doubtful] = (
            observed.take(np.searchsorted(observed, keys[doubtful]), mode="clip")
            != keys[doubtful]
        )
        left = rows.entries.take(row, axis=0)
        right = columns.entries.take(column, axis=0)
        slopes = objective.slopes(
            np.einsum("nd,knd->kn", left, right), unobserved, values[chunk]
        ).astype(np.float32)
        rows.add_gradient(row, np.einsum("kn,knd->nd", slopes, right))
        if move_columns:
            slopes[1:] *= load[drawn]
            columns.add_gradient(column, np.einsum("kn,nd->knd", slopes, left))

    for _ in range(epochs):
        step_of = random.integers(objective.steps_per_epoch, size=len(values))
        negatives = noise.draw(objective.negatives, len(values), random)
        for step in range(objective.steps_per_epoch):
            batch = np.flatnonzero(step_of == step)
            for chunk in np.split(batch, range(_CHUNK_SIZE, len(batch), _CHUNK_SIZE)):
                add_gradients(chunk, negatives[:, chunk])
            rows.step(step_size)
            if move_columns:
                columns.step(step_size)
    return rows.vectors, columns.vectors
