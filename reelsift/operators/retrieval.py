"""Batch scoring of queries against posting lists.

Each query (``text_id``) has a positive ``weight`` per term, and each posting holds the ``impact`` of a term in a
document (``doc_id``). A document's score is the sum of weight times impact. All impacts of one document have the
same sign.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reelsift.functions.values import TIE_MARGIN, rounded_sort_key
from reelsift.operators.arrays import top_k_indices_per_group, run_start_mask
from reelsift.operators.list_tiles import ListTile, on_tiles, shards_for
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.skew import salted_join
from reelsift.session import is_broadcastable, materialize, sql, estimate_num_partitions

# Below this many query-posting pairs, exhaustive scoring is faster than pruning.
PRUNE_FROM_PAIRS = 4_000_000

PAIRS_PER_TASK = 1_000_000

# Skipping a posting list costs one lookup per candidate. It is only worthwhile for a query's few longest lists, and
# only if each holds at least this fraction of the query's postings; the others are joined in full.
MAX_SKIPPED_LISTS = 4
LONG_LIST_FRACTION = 0.05

# Posting list tiers: the top k postings, those tied with the k-th, and the rest.
HEAD, TIES, TAIL = range(3)

_LONGEST_FIRST_WINDOW = "PARTITION BY text_id ORDER BY list_length DESC, term"


@dataclass(frozen=True)
class TermWeights:
    """Materialised query terms (``text_id``, ``term``, ``weight``, ``list_length``) with their row and pair counts."""

    rows: DataFrame
    count: int
    pairs: int

    @classmethod
    def of(cls, rows: DataFrame) -> "TermWeights":
        materialized_df = materialize(rows)
        (counts,) = materialized_df.selectExpr(
            "count(*)", "coalesce(sum(list_length), 0)"
        ).collect()
        return cls(materialized_df, *counts)


def score_all_matches(weights: TermWeights, impacts: DataFrame) -> DataFrame:
    """Return ``text_id``, ``doc_id`` and ``score`` for every document that contains a query term.

    Work is partitioned by document, never by term or query.
    """
    num_partitions = estimate_num_partitions(
        impacts.sparkSession, weights.pairs, PAIRS_PER_TASK
    )
    postings_df = impacts.selectExpr("term", "doc_id", "impact")
    if is_broadcastable(weights.count):
        pairs_df = postings_df.repartition(num_partitions, "doc_id").join(
            weights.rows.hint("broadcast"), "term"
        )
    else:
        pairs_df = salted_join(
            postings_df, weights.rows, ["term"], "doc_id", num_partitions
        ).repartition(num_partitions, "doc_id")
    return sql(
        "SELECT text_id, doc_id, sum(weight * impact) AS score FROM $pairs GROUP BY ALL",
        pairs=pairs_df,
    )


def top_k_matches(weights: TermWeights, impacts: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` of ``score_all_matches`` per query, with ``rank``. Ties go to the lower ``doc_id``."""
    scores_df = (
        score_all_matches(weights, impacts)
        if weights.pairs < PRUNE_FROM_PAIRS
        else _score_candidates(weights, impacts, k)
    )
    return top_n_per_group(
        scores_df, "text_id", f"{rounded_sort_key('score')} DESC, doc_id", k
    )


def _top_k_in_tile(tile: ListTile, k: int) -> Iterator[tuple]:
    impacts = tile.of_postings("impact")
    weights = tile.of_asks("weight")
    lookup_slots = tile.of_asks("lookup")
    query_starts = np.flatnonzero(run_start_mask(tile.texts))
    thresholds, max_gains = (
        np.maximum.reduceat(tile.of_asks(name), query_starts)
        for name in ("bar", "slack")
    )
    skipped_terms_by_slot = np.full((lookup_slots.max(), len(thresholds)), -1)
    skipped_term_idx = np.flatnonzero(lookup_slots)
    skipped_terms_by_slot[
        lookup_slots[skipped_term_idx] - 1, tile.texts[skipped_term_idx]
    ] = skipped_term_idx
    for term_idx, posting_idx in tile.pairs(lookup_slots == 0):
        pair_keys, inverse_idx = np.unique(
            tile.texts[term_idx] * tile.width + tile.docs[posting_idx],
            return_inverse=True,
        )
        (query_idx, doc_idx), scores = np.divmod(pair_keys, tile.width), np.bincount(
            inverse_idx, weights[term_idx] * impacts[posting_idx]
        )
        is_candidate = scores + max_gains[query_idx] >= thresholds[query_idx]
        query_idx = query_idx[is_candidate]
        doc_idx = doc_idx[is_candidate]
        scores = scores[is_candidate]
        for skipped_term_by_query in skipped_terms_by_slot:
            candidate_idx = np.flatnonzero(skipped_term_by_query[query_idx] >= 0)
            lookup_term_idx = skipped_term_by_query[query_idx[candidate_idx]]
            found, found_posting_idx = tile.find(
                tile.lists[lookup_term_idx], doc_idx[candidate_idx]
            )
            scores[candidate_idx[found]] += (
                weights[lookup_term_idx[found]] * impacts[found_posting_idx]
            )
        top_idx = np.flatnonzero(scores >= thresholds[query_idx])
        top_idx = top_idx[
            top_k_indices_per_group(
                query_idx[top_idx], np.rint(scores[top_idx] * 1e6), k
            )
        ]
        yield query_idx[top_idx], tile.doc_ids.take(doc_idx[top_idx]), scores[top_idx]


def _add_up(tiers: TermWeights, tiered: DataFrame, shards: int, k: int) -> DataFrame:
    """Sum scores per query and document in each tile, emitting a query's top ``k`` that reach its threshold (``bar``).

    Tiers with a positive ``lookup`` slot generate no candidates, and together add at most the query's ``slack``.
    Other tiers may underestimate ``bar`` and ``slack``, so each tile uses the query's maximum of each.
    """
    query_terms_df = tiers.rows.drop("list_length")
    tile_fn = partial(_top_k_in_tile, k=k)
    return on_tiles(
        query_terms_df,
        tiered,
        ["term", "tier"],
        shards,
        tile_fn,
        "doc_id bigint, score double",
    )


def _compute_list_bounds(weights: TermWeights, impacts: DataFrame, k: int) -> DataFrame:
    """For each list of at least ``k`` postings, find the k-th best posting, its tie count and the adjacent impacts."""
    long_lists_df = sql(
        f"""
        SELECT term, doc_id, impact
        FROM $impacts LEFT SEMI JOIN (SELECT DISTINCT term FROM $weights WHERE list_length >= {k}) USING (term)
        """,
        weights=weights.rows,
        impacts=impacts,
    )
    return sql(
        f"""
        SELECT term, kth_best, kth_doc, count_if(impact = kth_best AND doc_id > kth_doc) AS ties,
               max(impact) FILTER (WHERE impact < kth_best) AS tail_best,
               min(if(impact > kth_best, impact - kth_best, double('Infinity'))) AS step_up
        FROM $lists
        JOIN (SELECT term, impact AS kth_best, doc_id AS kth_doc FROM $heads WHERE rank = {k}) USING (term)
        GROUP BY ALL
        """,
        lists=long_lists_df,
        heads=top_n_per_group(long_lists_df, "term", "impact DESC, doc_id", k),
    )


def _build_skip_plan(weights: TermWeights, bounds: DataFrame) -> DataFrame:
    """Annotate each query term with the query's score threshold (``bar``), ``slack`` and the ``last_tier`` to join."""
    query_terms_df = weights.rows
    if is_broadcastable(
        *bounds.selectExpr(
            "count(*)", "coalesce(sum(octet_length(string(term))), 0)"
        ).first()
    ):
        query_terms_df = query_terms_df.repartition("text_id")
        bounds = bounds.hint("broadcast")
    return sql(
        f"""
        WITH measured AS (
            SELECT *, weight * greatest(tail_best, 0) AS tail_gain, weight * greatest(kth_best, 0) AS tie_gain,
                   row_number() OVER ({_LONGEST_FIRST_WINDOW}) AS place, sum(list_length) OVER query AS query_length,
                   max(if(kth_best > 0, weight * kth_best, double('-Infinity'))) OVER query - {TIE_MARGIN}D AS bar
            FROM $weights LEFT JOIN $bounds USING (term)
            WINDOW query AS (PARTITION BY text_id)
        ), judged AS (
            SELECT *, kth_best IS NOT NULL AND place <= {MAX_SKIPPED_LISTS}
                          AND list_length >= {LONG_LIST_FRACTION}D * query_length AS worthwhile
            FROM measured
        ), chosen AS (
            SELECT *, worthwhile AND sum(if(worthwhile, tail_gain, 0)) OVER ({_LONGEST_FIRST_WINDOW}) < bar AS skipped
            FROM judged
        )
        SELECT text_id, term, weight, list_length, ties, bar, place,
               CASE WHEN NOT skipped THEN {TAIL}
                    WHEN sum(if(skipped, tie_gain, 0)) OVER query < bar THEN {HEAD}
                    WHEN sum(int(skipped)) OVER query = 1 AND weight * step_up > {TIE_MARGIN}D THEN {HEAD}
                    ELSE {TIES} END AS last_tier,
               sum(if(skipped, tie_gain, 0)) OVER query AS slack
        FROM chosen
        WINDOW query AS (PARTITION BY text_id)
        """,
        weights=query_terms_df,
        bounds=bounds,
    )


def _score_candidates(weights: TermWeights, impacts: DataFrame, k: int) -> DataFrame:
    """Compute exact scores for all top-``k`` candidates using MaxScore pruning (Turtle and Flood, 1995).

    A query's score threshold (``bar``) comes from a posting list whose ``k`` head documents each reach it from that
    list alone. Tiers of long lists that together cannot reach the threshold produce no candidates. Neither does a
    list's ties tier if all other lists are joined in full, because documents matching only that tier lose the
    ``doc_id`` tie-break to the head. These tiers are not joined, only looked up for candidates from other tiers.
    """
    bounds = materialize(_compute_list_bounds(weights, impacts, k))
    # Most lists are too short ever to be skipped, so omit their query's bar and slack to reduce shuffle size.
    tiers = sql(
        f"""
        SELECT text_id, term, tier, weight, if(ties IS NULL, double('-Infinity'), bar) AS bar,
               if(ties IS NULL, 0D, slack) AS slack, if(tier <= last_tier, postings, 0) AS list_length,
               if(tier <= last_tier, 0, {TAIL} * (place - 1) + tier) AS lookup
        FROM $plan
        LATERAL VIEW posexplode(array(least(list_length, {k}), ties, list_length - ties - {k})) AS tier, postings
        WHERE postings > 0
        """,
        plan=_build_skip_plan(weights, bounds),
    )
    tiered_postings = sql(
        f"""
        SELECT term, doc_id, impact,
               CASE WHEN impact < kth_best THEN {TAIL} WHEN impact = kth_best AND doc_id > kth_doc THEN {TIES}
                    ELSE {HEAD} END AS tier
        FROM $impacts LEFT JOIN $bounds USING (term)
        """,
        impacts=impacts,
        bounds=bounds,
    )
    return _add_up(TermWeights.of(tiers), tiered_postings, shards_for(impacts), k)
