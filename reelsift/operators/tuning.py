"""Tune the personalised search weights by grid search, using the titles that users clicked as relevance judgments.

A title's score is linear in seven features, so the matches that can reach the results page are collected once and each
candidate blend is evaluated with a matrix product. No sorting is needed: a request's top-scoring relevant title sets a
threshold, and its rank is one plus the number of titles that beat that threshold.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.functions.relevance import SIGNALS, Blend
from reelsift.operators.arrays import from_matrix
from reelsift.operators.personalized import (
    DEFAULT_BLEND,
    PAGE_SIZE,
    PersonalizedSearch,
    TitleCorpus,
)
from reelsift.operators.shortlists import build_shortlists
from reelsift.operators.skew import salted_join
from reelsift.session import materialize, create_small_df, sql, estimate_num_partitions

WEIGHT_NAMES = ("user", *SIGNALS)

# Search grid: each weight is tried at these multiples of its baseline value, then at these absolute values.
WEIGHT_MULTIPLIERS = (1.0, 0.1, 10.0, 0.0)
WEIGHT_VALUES = (1.0, 0.1, 10.0)

# Users held out of tuning as the test set.
HOLDOUT_CONDITION = "user_id % 5 = 0"

# A request's candidates are scored in slices, with one slice per this many relevant or user-owned titles.
TITLES_PER_SLICE = 4096

REQUESTS_PER_TASK = 4096


def candidate_blends(baseline: Blend) -> list[Blend]:
    """Return the blends to evaluate, closest to ``baseline`` first, so that ties favour the smallest change."""
    baseline_weights = np.array([getattr(baseline, name) for name in WEIGHT_NAMES])
    multiplier_idx = sorted(
        itertools.product(range(len(WEIGHT_MULTIPLIERS)), repeat=len(WEIGHT_NAMES)),
        key=sum,
    )
    grid = [
        *(baseline_weights * np.take(WEIGHT_MULTIPLIERS, multiplier_idx)).tolist(),
        *itertools.product(WEIGHT_VALUES, repeat=len(WEIGHT_NAMES)),
    ]
    return [
        replace(baseline, **dict(zip(WEIGHT_NAMES, weights)))
        for weights in grid
        if any(weights[1:])
    ]


def _relevant_matches(search: PersonalizedSearch, judgments: DataFrame) -> DataFrame:
    """Return the relevant titles that match each request, with their text relevance as ``score``."""
    return sql(
        """
        SELECT query_id, user_id, text_id, doc_id, sum(weight * impact) AS score
        FROM (SELECT DISTINCT query_id, user_id, text_id, doc_id FROM $wanted JOIN $requests USING (query_id))
        JOIN $impacts USING (doc_id) JOIN $weights USING (text_id, term)
        GROUP BY ALL
        """,
        wanted=judgments.join(search.corpus.titles, "title").select(
            "query_id", "doc_id"
        ),
        requests=search.requests,
        impacts=search.corpus.text.impacts(),
        weights=search.queries.weights.rows,
    )


def build_evaluation_slices(
    search: PersonalizedSearch, judgments: DataFrame, blends: list[Blend]
) -> DataFrame:
    """Collect the candidate titles for each request that matches a relevant title.

    Candidates are the relevant matches plus every match that any of the ``blends`` ranks on the results page. They are
    grouped into slices of bounded size, split by the ``relevant`` flag. Each title has its id in ``doc_ids`` and seven
    features in ``terms``, whose dot product with ``_blend_coefficients`` is its score. All matches among the user's own
    titles are included. The rest come from a per-query shortlist that is deep enough to fill a page without them.
    """
    relevant_matches = materialize(_relevant_matches(search, judgments))
    matched_requests = relevant_matches.select(
        "query_id", "user_id", "text_id"
    ).distinct()
    own_matches = matched_requests.join(search.own_matches(), ["user_id", "text_id"])
    personal_matches = materialize(
        sql(
            """
            SELECT query_id, user_id, text_id, doc_id, max(score) AS score, bool_or(relevant) AS relevant,
                   bool_or(NOT relevant) AS owned
            FROM $hits GROUP BY ALL
            """,
            hits=relevant_matches.selectExpr("*", "true AS relevant").unionByName(
                own_matches.selectExpr("*", "false AS relevant")
            ),
        )
    )
    # Round depths up so that most users with the same query share one shortlist.
    depth_expr = (
        f"{PAGE_SIZE} + bigint(pow(4, ceil(log(4, greatest(count_if(owned), 4)))))"
    )
    request_sizes = materialize(
        sql(
            f"""
            SELECT query_id, user_id, text_id, {depth_expr} AS depth, ceil(count(*) / {TITLES_PER_SLICE}) AS slices
            FROM $personal GROUP BY ALL
            """,
            personal=personal_matches,
        )
    )
    signal_exprs = (
        f"impact * total.{name} / total.doc_count AS {name}" for name in SIGNALS
    )
    shortlists = build_shortlists(
        search.queries.weights.rows,
        search.corpus.text.impacts().selectExpr("term", "doc_id", *signal_exprs),
        request_sizes.select("text_id", "depth").distinct(),
        np.unique(
            [_blend_coefficients(blend)[: len(SIGNALS)] for blend in blends], axis=0
        ),
    )
    num_partitions = estimate_num_partitions(
        request_sizes.sparkSession, request_sizes.count(), REQUESTS_PER_TASK
    )
    sum_exprs = [
        *(f"total.{name} - own.{name}" for name in SIGNALS),
        "own.doc_count",
        *(f"own.{name}" for name in SIGNALS),
    ]
    feature_exprs = ", ".join(
        f"({expr}) * score / total.doc_count" for expr in sum_exprs
    )
    return sql(
        f"""
        WITH hits AS (
            SELECT query_id, user_id, slices, doc_id, relevant, array({feature_exprs}) AS terms
            FROM $personal JOIN $askers USING (query_id, user_id, text_id)
            UNION ALL
            SELECT query_id, user_id, slices, doc_id, false, array({", ".join([*SIGNALS, *["0D"] * len(WEIGHT_NAMES)])})
            FROM $others LEFT ANTI JOIN $apart USING (query_id, doc_id)
        )
        SELECT asker, relevant, titles.doc_id AS doc_ids, flatten(titles.terms) AS terms
        FROM (
            SELECT struct(query_id, {HOLDOUT_CONDITION} AS held_out) AS asker, relevant,
                   collect_list(struct(doc_id, terms)) AS titles
            FROM hits GROUP BY query_id, user_id, relevant, pmod(xxhash64(doc_id), slices)
        )
        """,
        personal=search.with_sums(personal_matches),
        apart=personal_matches,
        askers=request_sizes,
        others=salted_join(
            request_sizes, shortlists, ["text_id", "depth"], "query_id", num_partitions
        ),
    )


def _blend_coefficients(blend: Blend) -> list[float]:
    other_weights = [getattr(blend, name) / blend.other_divisor for name in SIGNALS]
    return [
        blend.boost * weight
        for weight in other_weights
        + [getattr(blend, name) / blend.own_divisor for name in WEIGHT_NAMES]
    ]


def _reduce_per_blend(
    slices: DataFrame,
    blends: list[Blend],
    reducer: Callable[..., tuple],
    **output_types: str,
) -> DataFrame:
    """Apply ``reducer`` to each slice's rounded scores, ids and extra arrays. Returns ``asker`` and per-blend arrays."""
    coefficients = np.array([_blend_coefficients(blend) for blend in blends]).T

    def reduce_slice(
        doc_ids: np.ndarray, features: np.ndarray, *extra_arrays: np.ndarray
    ) -> tuple:
        return reducer(
            np.rint(features.reshape(len(doc_ids), -1) @ coefficients * 1e6),
            doc_ids[:, None],
            *extra_arrays,
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                rows = [
                    reduce_slice(*(cell.values.to_numpy() for cell in row))
                    for row in zip(*chunk.columns[1:])
                ]
                columns = [from_matrix(np.array(values)) for values in zip(*rows)]
                yield pa.record_batch(
                    [chunk["asker"], *columns], ["asker", *output_types]
                )

    output_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in output_types.items()
    )
    return slices.mapInArrow(
        score_batches, f"{slices.select('asker').schema.toDDL()}, {output_ddl}"
    )


def _aggregate_slices(array_expr: str, merge_expr: str) -> str:
    """Return a SQL aggregate that merges the per-blend arrays of a request's slices element-wise."""
    collected = f"collect_list({array_expr})"
    return f"aggregate(slice({collected}, 2, size({collected})), {collected}[0], (done, more) -> zip_with(done, more, {merge_expr}))"


def _top_scoring_title(
    scores: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    max_scores = scores.max(axis=0)
    return max_scores, np.where(scores == max_scores, doc_ids, doc_ids.max()).min(
        axis=0
    )


def _count_higher_ranked_titles(
    scores: np.ndarray, doc_ids: np.ndarray, bars: np.ndarray, bar_ids: np.ndarray
) -> tuple[np.ndarray]:
    return (((scores > bars) | (scores == bars) & (doc_ids < bar_ids)).sum(axis=0),)


def sum_reciprocal_ranks(slices: DataFrame, blends: list[Blend]) -> DataFrame:
    """Sum reciprocal ranks, cut off at ``PAGE_SIZE``, into a ``total`` per blend (``choice``) and train/test split."""
    pick_higher_ranked = (
        "(a, b) -> if(a.bar > b.bar OR a.bar = b.bar AND a.bar_id < b.bar_id, a, b)"
    )
    thresholds = sql(
        f"""
        SELECT asker, listed.bar AS bars, listed.bar_id AS bar_ids
        FROM (SELECT asker, {_aggregate_slices("arrays_zip(bar, bar_id)", pick_higher_ranked)} AS listed FROM $best GROUP BY asker)
        """,
        best=_reduce_per_blend(
            slices.filter("relevant").drop("relevant"),
            blends,
            _top_scoring_title,
            bar="double",
            bar_id="bigint",
        ),
    )
    return sql(
        f"""
        SELECT choice, asker.held_out, sum(1 / (1 + ahead)) AS total
        FROM (SELECT asker, {_aggregate_slices("ahead", "(a, b) -> a + b")} AS listed FROM $ahead GROUP BY asker)
        LATERAL VIEW posexplode(listed) AS choice, ahead
        WHERE ahead < {PAGE_SIZE} GROUP BY ALL
        """,
        ahead=_reduce_per_blend(
            slices.drop("relevant").join(thresholds, "asker"),
            blends,
            _count_higher_ranked_titles,
            ahead="bigint",
        ),
    )


def tune_weights(
    corpus: TitleCorpus,
    requests: DataFrame,
    judgments: DataFrame,
    baseline: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Return one row per weight with its baseline and tuned values, and the mean reciprocal rank (MRR) of both blends.

    Every request with a user and a title in ``judgments`` (``query_id``, ``title``) is evaluated, and scores zero if no
    relevant title is on its results page. Each candidate blend ranks all of the request's matches. The blend with the
    best training MRR is selected, or ``baseline`` if there are no training users. The ``test`` columns report on the
    users matching ``HOLDOUT_CONDITION``. MRR is null for a split with no requests.
    """
    judged_requests = materialize(
        requests.filter("user_id IS NOT NULL").join(judgments, "query_id", "left_semi")
    )
    split_counts = dict(
        judged_requests.selectExpr(f"{HOLDOUT_CONDITION} AS held_out")
        .groupBy("held_out")
        .count()
        .collect()
    )
    blends = candidate_blends(baseline)
    slices = materialize(
        build_evaluation_slices(
            PersonalizedSearch(corpus, judged_requests), judgments, blends
        )
    )
    totals = {
        (row.held_out, row.choice): row.total
        for row in sum_reciprocal_ranks(slices, blends).collect()
    }
    best_idx = max(
        range(len(blends)),
        key=lambda blend_idx: round(totals.get((False, blend_idx), 0.0), 9),
    )
    metrics = [split_counts.get(held_out, 0) for held_out in (False, True)] + [
        (
            totals.get((held_out, blend_idx), 0.0) / split_counts[held_out]
            if held_out in split_counts
            else None
        )
        for held_out in (False, True)
        for blend_idx in (0, best_idx)
    ]
    return create_small_df(
        requests.sparkSession,
        "weight_name string, default_value double, tuned_value double, train_requests bigint, test_requests bigint,"
        " default_train_mrr double, tuned_train_mrr double, default_test_mrr double, tuned_test_mrr double",
        [
            (name, getattr(baseline, name), getattr(blends[best_idx], name), *metrics)
            for name in WEIGHT_NAMES
        ],
    )
