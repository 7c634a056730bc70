"""Shortlist the documents that can rank in a query's top results under any of many signal blends.

Each document is a *point*: its signals multiplied by its text relevance. Each blend is a *direction*, and a score is
the dot product of the two. A document that matches only one query term can rank at the top only if it does so in that
term's posting list, which is computed once for all queries. A query's longest posting list therefore needs only
lookups, not a full scan.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.functions.values import TIE_MARGIN
from reelsift.operators.arrays import run_start_mask, to_values
from reelsift.operators.list_tiles import ListTile, on_tiles, shards_for
from reelsift.session import materialize, estimate_num_partitions

# Number of per-shard shortlists merged by one task.
SHORTLISTS_PER_TASK = 10_000

_CHUNK_ENTRIES = 1 << 20


def _top_points_mask(
    points: np.ndarray, directions: np.ndarray, depth: int, floor: float = -np.inf
) -> np.ndarray:
    """Return a mask of at least the top ``depth`` points in each direction. Points must be in tie-break order.

    All points are kept if, in any direction, fewer than ``depth`` of them score at least ``floor``.
    """
    if len(points) <= depth:
        return np.ones(len(points), bool)
    mask = np.zeros(len(points), bool)
    chunk_size = _CHUNK_ENTRIES // len(points) + 1
    for start in range(0, len(directions), chunk_size):
        scores = directions[start : start + chunk_size] @ points.T
        thresholds = np.partition(scores, -depth, axis=1)[:, -depth]
        if thresholds.min() < floor:
            return np.ones(len(points), bool)
        row_idx, point_idx = np.nonzero(
            scores >= (thresholds - TIE_MARGIN - 1e-12 * np.abs(thresholds))[:, None]
        )
        is_tied = scores[row_idx, point_idx] == thresholds[row_idx]
        mask[point_idx[~is_tied]] = True
        row_idx = row_idx[is_tied]
        point_idx = point_idx[is_tied]
        mask[
            point_idx[
                np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < depth
            ]
        ] = True
    return mask


def _iter_run_indices(is_run_start: np.ndarray) -> Iterator[np.ndarray]:
    return itertools.starmap(
        np.arange,
        itertools.pairwise([*np.flatnonzero(is_run_start), len(is_run_start)]),
    )


def _shortlist_tile(
    tile: ListTile, signals: Sequence[str], directions: np.ndarray
) -> Iterator[tuple]:
    weights = tile.of_asks("weight")
    depths = tile.of_asks("depth")
    points = np.column_stack([tile.of_postings(name) for name in signals])
    min_weights = np.full(len(tile.lengths), np.inf)
    np.minimum.at(min_weights, tile.lists, weights)
    for depth in np.unique(depths):
        terms_at_depth = np.flatnonzero(depths == depth)
        is_top = np.ones(len(points), bool)
        top_by_list = {}
        for list_idx in np.unique(tile.lists[terms_at_depth]):
            if tile.lengths[list_idx] > depth:
                span = slice(
                    tile.starts[list_idx],
                    tile.starts[list_idx] + tile.lengths[list_idx],
                )
                # Matching more terms is only guaranteed not to lower a score if that score is non-negative.
                is_top[span] = _top_points_mask(
                    min_weights[list_idx] * points[span], directions, depth, floor=0.0
                )
                top_by_list[list_idx] = span.start + np.flatnonzero(is_top[span])
        shortlists = []
        for run in _iter_run_indices(run_start_mask(tile.texts[terms_at_depth])):
            query_terms = terms_at_depth[run]
            longest = query_terms[tile.lengths[tile.lists[query_terms]].argmax()]
            top_postings = top_by_list.get(tile.lists[longest])
            term_idx, posting_idx = tile.postings_of(
                query_terms
                if top_postings is None
                else query_terms[query_terms != longest]
            )
            if top_postings is not None:
                extra_postings = np.union1d(
                    top_postings,
                    tile.find(tile.lists[longest], tile.docs[posting_idx])[1],
                )
                term_idx, posting_idx = np.append(
                    term_idx, np.full(len(extra_postings), longest)
                ), np.append(posting_idx, extra_postings)
            docs, doc_idx, term_counts = np.unique(
                tile.docs[posting_idx], return_inverse=True, return_counts=True
            )
            is_candidate = term_counts > 1
            is_candidate[doc_idx[is_top[posting_idx]]] = True
            sums = np.column_stack(
                [
                    np.bincount(doc_idx, weights[term_idx] * signal)[is_candidate]
                    for signal in points[posting_idx].T
                ]
            )
            mask = _top_points_mask(sums, directions, depth)
            shortlists.append(
                (
                    np.full(mask.sum(), tile.texts[longest]),
                    docs[is_candidate][mask],
                    *sums[mask].T,
                )
            )
        texts, docs, *signal_sums = map(np.concatenate, zip(*shortlists))
        yield texts, tile.doc_ids.take(docs), *signal_sums


def build_shortlists(
    weights: DataFrame,
    points: DataFrame,
    query_depths: DataFrame,
    directions: np.ndarray,
) -> DataFrame:
    """Return at least the top ``depth`` documents per direction for each ``text_id`` and ``depth`` in ``query_depths``.

    ``points`` holds postings: ``term``, ``doc_id``, and each signal multiplied by the impact. The result has the
    ``doc_id`` and each signal's sum, weighted by the query's ``weights``. Ties at six decimal places are broken by the
    smaller ``doc_id``.
    """
    signals = [name for name in points.columns if name not in ("term", "doc_id")]
    num_shards = shards_for(points)
    query_terms = weights.join(query_depths, "text_id").selectExpr(
        "struct(text_id, depth) AS text_id", "term", "weight", "depth"
    )
    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in signals)])
    shortlists = on_tiles(
        materialize(query_terms),
        points,
        ["term"],
        num_shards,
        lambda tile: _shortlist_tile(tile, signals, directions),
        schema,
    ).select("text_id.*", "doc_id", *signals)
    if num_shards == 1:
        return shortlists

    def merge_shards(table: pa.Table) -> pa.Table:
        table = table.drop_columns("task").sort_by(
            [(name, "ascending") for name in ("text_id", "depth", "doc_id")]
        )
        sums = np.column_stack([to_values(table[name]) for name in signals])
        depths = to_values(table["depth"])
        runs = _iter_run_indices(
            run_start_mask(to_values(table["text_id"])) | run_start_mask(depths)
        )
        return table.filter(
            np.concatenate(
                [
                    _top_points_mask(sums[run], directions, depths[run[0]])
                    for run in runs
                ]
            )
        )

    num_tasks = estimate_num_partitions(
        points.sparkSession, num_shards * query_depths.count(), SHORTLISTS_PER_TASK
    )
    with_task = shortlists.selectExpr(
        "*", f"int(pmod(xxhash64(text_id, depth), {num_tasks})) AS task"
    )
    return (
        with_task.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(merge_shards, shortlists.schema)
    )
