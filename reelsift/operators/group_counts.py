"""Exact counts of the items scoring above a probe, optimised for items that share categorical features such as genres.

Runs inside a tile. An item's score differs from that of its group's centre by at most the group radius times the query
norm (Ram and Gray, 2012), so most groups fall entirely above or below a probe and are counted in bulk. Otherwise only
the non-categorical features are multiplied, in float32, falling back to float64 if rounding could affect the count.
"""

import numpy as np

# Scores within this tolerance are tied; such differences come from floating-point summation order.
SCORE_TOLERANCE = 1e-11

# Features with at most this many distinct values are categorical. Groups below the minimum size cost more than they save.
_MAX_CATEGORIES = 8
_MIN_GROUP_SIZE = 32

# Groups are processed in concentric shells, outermost first, each small enough for its counts to fit in a uint8.
_ITEMS_PER_SHELL = 248
_PROBE_BATCH_SIZE = 512


def group_by_categorical_features(
    vectors: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the row indices of each large group with equal categorical features, and a mask of the other features."""
    continuous_mask = np.array(
        [len(np.unique(column)) > _MAX_CATEGORIES for column in vectors.T], bool
    )
    if continuous_mask.all() or not np.isfinite(vectors).all():
        return [], continuous_mask
    order = np.lexsort(vectors[:, ~continuous_mask].T)
    groups = np.split(
        order,
        np.flatnonzero(np.diff(vectors[:, ~continuous_mask][order], axis=0).any(axis=1))
        + 1,
    )
    return [group for group in groups if len(group) >= _MIN_GROUP_SIZE], continuous_mask


def _count_above(margins: np.ndarray, threshold: float) -> np.ndarray:
    return np.add.reduce((margins > threshold).view(np.uint8), axis=0, dtype=np.uint8)


def _count_positive_in_shell(shell: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Count the rows of ``shell`` that have a positive dot product with each probe. Row norms must be below two."""
    norms = (
        np.sqrt(np.einsum("nd,nd->n", probes, probes))
        + SCORE_TOLERANCE / np.finfo(np.float32).eps
    )
    shell_f32 = shell.astype(np.float32)
    probes_f32 = (probes / norms[:, None]).astype(np.float32)
    error_bound = 2 * (shell.shape[1] + 4) * np.finfo(np.float32).eps
    counts = np.empty((2, len(probes)))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        margins = shell_f32 @ probes_f32[batch].T
        counts[:, batch] = _count_above(margins, -error_bound), _count_above(
            margins, error_bound
        )
    ambiguous_indices = np.flatnonzero(counts[0] != counts[1])
    for batch in np.split(
        ambiguous_indices,
        range(_PROBE_BATCH_SIZE, len(ambiguous_indices), _PROBE_BATCH_SIZE),
    ):
        margins = shell @ probes[batch].T
        counts[:, batch] = _count_above(margins, -SCORE_TOLERANCE), _count_above(
            margins, SCORE_TOLERANCE
        )
    return counts.mean(axis=0)


class ScoreProbes:
    """Threshold ``scores`` to rank items against, each for the query indexed by ``owner``. Ties count as 0.5."""

    def __init__(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        scores: np.ndarray,
        continuous_mask: np.ndarray,
    ):
        self.queries = queries
        self.owner = query_indices
        self.scores = scores
        self.free = continuous_mask
        self._free_entries = np.ascontiguousarray(
            np.pad(queries[:, continuous_mask], [(0, 0), (0, 1)])
        )
        self._lengths = np.linalg.norm(self._free_entries, axis=1)[query_indices]

    def ahead_in_group(self, vectors: np.ndarray) -> np.ndarray:
        """Count the items scoring above each probe. Items must differ only in their continuous (``free``) features."""
        center = np.where(self.free, vectors.mean(axis=0), vectors[0])
        offsets = (vectors - center)[:, self.free]
        margins = (self.queries @ center)[self.owner] - self.scores
        radii = np.linalg.norm(offsets, axis=1)
        active_indices = np.arange(len(margins))
        counts = (margins > 0) * float(len(vectors))
        for shell in np.split(
            np.argsort(-radii), range(_ITEMS_PER_SHELL, len(radii), _ITEMS_PER_SHELL)
        ):
            radius = max(radii[shell[0]] * (1 + SCORE_TOLERANCE), 1e-100)
            within_bound = np.flatnonzero(
                np.abs(margins)
                <= self._lengths.take(active_indices) * radius + 2 * SCORE_TOLERANCE
            )
            active_indices = active_indices.take(within_bound)
            margins = margins.take(within_bound)
            probes = (
                self._free_entries.take(self.owner.take(active_indices), axis=0)
                * radius
            )
            probes[:, -1] = margins
            scaled_shell = np.column_stack(
                [offsets[shell] / radius, np.ones(len(shell))]
            )
            counts[active_indices] += _count_positive_in_shell(scaled_shell, probes) - (
                margins > 0
            ) * len(shell)
        return counts

    def ahead_in_pairs(
        self, vectors: np.ndarray, query_indices: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """For each probe, count the given (query, item) pairs that belong to its query and score above it."""
        # Complex numbers sort by real part first, so they serve as a composite (query, score) sort key.
        keys = query_indices.astype(complex)
        for start in range(0, len(keys), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            keys.imag[batch] = np.einsum(
                "nd,nd->n",
                self.queries[query_indices[batch]],
                vectors[item_indices[batch]],
            )
        keys.sort()
        low, high = (
            keys.searchsorted(self.owner + 1j * (self.scores + delta), "right")
            for delta in (-SCORE_TOLERANCE, SCORE_TOLERANCE)
        )
        return keys.searchsorted(self.owner + 0.5) - (low + high) / 2
