"""Two optimizations that use relations between sets to speed up a set similarity join (Wang et al., 2017).

*Answer-level skipping.* Highly similar sets are grouped into a family, stored as one pivot set plus a small delta
per member. Only pivots are intersected; a member's overlaps are derived from its pivot's by applying the delta.

*Index-level skipping.* Each inverted list is split into blocks of equal set size, sorted by the shingle's position
in its set. Once an entry's position is too late to meet the threshold, the rest of its block can be skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from reelsift.llm.batches import bounds_to_row_indices, concat_ranges

# Minimum Jaccard similarity, computed over shared shingles, for a set to join a pivot's family.
FAMILY_SIMILARITY = 0.5
_COLUMN_BATCH_SIZE = 4096


class SetFamily(NamedTuple):
    """A group of similar sets, delta-encoded against a pivot set.

    Member ``i`` is ``pivot`` with each of the sorted ``changes`` whose ``owners`` entry is ``i`` added or removed.
    It has ``sizes[i]`` shingles, including those unique to it, and represents ``copies[i]`` documents.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    owners: np.ndarray


class PostingEntries(NamedTuple):
    """Posting list entries of an inverted index.

    ``reach`` encodes a shingle's position as a size bound: the size of the largest set that can still meet the
    threshold if this is the first shingle the two sets have in common. Later positions have a smaller bound.
    """

    keys: np.ndarray
    sizes: np.ndarray
    reach: np.ndarray


def _build_prefix_entries(
    shingles: np.ndarray, remaining: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> PostingEntries:
    """Build one entry per shingle in any member's prefix, using the least restrictive size and position."""
    numerator, denominator = threshold.as_integer_ratio()
    prefix = np.flatnonzero(remaining * denominator >= sizes * numerator)
    prefix = prefix[np.argsort(shingles[prefix])]
    keys, key_starts = np.unique(shingles[prefix], return_index=True)
    reach = remaining[prefix] * (numerator + denominator) // numerator - sizes[prefix]
    return PostingEntries(
        keys,
        np.minimum.reduceat(sizes[prefix], key_starts),
        np.maximum.reduceat(reach, key_starts),
    )


def build_set_families(
    ids: np.ndarray,
    sizes: np.ndarray,
    copies: np.ndarray,
    shingles: np.ndarray,
    bounds: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[SetFamily, PostingEntries]]:
    """Cluster a bounded group of sets into families. ``shingles`` holds each set's shared shingles, rarest first."""
    lengths = np.diff(bounds)
    vocabulary, codes, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    unassigned = np.ones(len(ids), bool)
    for pivot in np.lexsort((ids, -np.add.reduceat(frequencies[codes], bounds[:-1]))):
        if not unassigned[pivot]:
            continue
        pivot_codes = np.sort(codes[bounds[pivot] : bounds[pivot + 1]])
        code_to_column = np.full(len(vocabulary), -1)
        code_to_column[pivot_codes] = np.arange(len(pivot_codes))
        overlaps = np.add.reduceat(
            (code_to_column >= 0)[codes], bounds[:-1], dtype=np.int64
        )
        members = np.flatnonzero(
            unassigned
            & (overlaps >= FAMILY_SIMILARITY * (lengths + len(pivot_codes) - overlaps))
        )
        unassigned[members] = False

        positions = concat_ranges(bounds[members], lengths[members])
        owners = np.repeat(np.arange(len(members)), lengths[members])
        columns = code_to_column[codes[positions]]
        is_added = columns < 0
        is_removed = np.ones((len(members), len(pivot_codes)), bool)
        is_removed[owners[~is_added], columns[~is_added]] = False
        removed_owners, removed_columns = np.nonzero(is_removed)
        changes = vocabulary[
            np.concatenate([codes[positions[is_added]], pivot_codes[removed_columns]])
        ]
        order = np.argsort(changes)
        change_owners = np.concatenate([owners[is_added], removed_owners])[order]
        family = SetFamily(
            ids[members],
            sizes[members],
            copies[members],
            vocabulary[pivot_codes],
            changes[order],
            change_owners,
        )
        remaining = bounds[members + 1][owners] - positions
        yield family, _build_prefix_entries(
            shingles[positions], remaining, family.sizes[owners], threshold
        )


def probe_inverted_index(
    index: PostingEntries, probes: PostingEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all (entry, probe) pairs with equal keys and sizes within each other's ``reach``.

    Keys must be small integers. A probe visits only the blocks whose set size is within its ``reach``, and uses
    binary search to find the cutoff in each block.
    """
    order = np.lexsort((-index.reach, index.sizes, index.keys))
    radix = 1 + max(
        values.max(initial=0)
        for values in (index.sizes, index.reach, probes.sizes, probes.reach)
    )
    block_keys, starts = np.unique(
        (index.keys * radix + index.sizes)[order], return_index=True
    )
    entry_keys = (
        bounds_to_row_indices(np.append(starts, len(order))) * radix
        - index.reach[order]
    )

    first_blocks = np.searchsorted(block_keys, probes.keys * radix)
    num_blocks = (
        np.searchsorted(block_keys, probes.keys * radix + probes.reach, "right")
        - first_blocks
    )
    probe_ids = np.repeat(np.arange(len(first_blocks)), num_blocks)
    block_ids = concat_ranges(first_blocks, num_blocks)
    num_matches = (
        np.searchsorted(
            entry_keys, block_ids * radix - probes.sizes[probe_ids], "right"
        )
        - starts[block_ids]
    )
    return order[concat_ranges(starts[block_ids], num_matches)], np.repeat(
        probe_ids, num_matches
    )


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def _build_delta_matrix(
    family: SetFamily, signs: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(family.ids), len(shingles)), np.float32)
    mask = _isin_sorted(shingles, family.changes)
    matrix[family.owners[mask], np.searchsorted(shingles, family.changes[mask])] = (
        signs[mask]
    )
    return matrix


def compute_intersection_sizes(left: SetFamily, right: SetFamily) -> np.ndarray:
    """Return the pairwise intersection sizes, over shared shingles, between the members of two families."""
    left_signs, right_signs = (
        1 - 2 * _isin_sorted(family.pivot, family.changes) for family in (left, right)
    )
    left_delta = np.bincount(
        left.owners, left_signs * _isin_sorted(right.pivot, left.changes), len(left.ids)
    )
    right_delta = np.bincount(
        right.owners,
        right_signs * _isin_sorted(left.pivot, right.changes),
        len(right.ids),
    )
    pivot_overlaps = (
        np.count_nonzero(_isin_sorted(left.pivot, right.pivot)) + right_delta
    )
    overlaps = (pivot_overlaps + left_delta[:, None]).astype(np.int64)
    changed_in_both = (
        np.unique(left.changes[_isin_sorted(right.changes, left.changes)])
        if len(right.changes)
        else ()
    )
    for start in range(0, len(changed_in_both), _COLUMN_BATCH_SIZE):
        shingles = changed_in_both[start : start + _COLUMN_BATCH_SIZE]
        product = (
            _build_delta_matrix(left, left_signs, shingles)
            @ _build_delta_matrix(right, right_signs, shingles).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def summarize_links(
    left: SetFamily, right: SetFamily, threshold: Fraction
) -> np.ndarray:
    """Summarize the similarity links between two families, or within one, with a column per linked member.

    The three rows hold the member's id, the minimum id in its connected component under these links, and the number
    of documents it is linked to.
    """
    numerator, denominator = threshold.as_integer_ratio()
    linked = (
        compute_intersection_sizes(left, right) * (numerator + denominator)
        >= numerator * left.sizes[:, None] + numerator * right.sizes
    )
    is_self_join = left.ids[0] == right.ids[0]
    if is_self_join:
        np.fill_diagonal(linked, True)
    left_roots = left.ids
    right_roots = right.ids
    sentinel = np.iinfo(np.int64).max
    while True:
        right_roots = np.minimum(
            right_roots, np.where(linked, left_roots[:, None], sentinel).min(axis=0)
        )
        new_left_roots = np.minimum(
            left_roots, np.where(linked, right_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_roots, left_roots):
            break
        left_roots = new_left_roots
    summary = np.stack(
        [left.ids, left_roots, linked @ right.copies - is_self_join * left.copies]
    )
    if not is_self_join:
        summary = np.hstack(
            [summary, np.stack([right.ids, right_roots, left.copies @ linked])]
        )
    return summary[:, summary[2] > 0]
