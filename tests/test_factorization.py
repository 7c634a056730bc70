"""Tests that training behaves consistently regardless of how the matrix is partitioned."""

import numpy as np
import pytest

from reelsift.operators import models
from reelsift.operators.factorization import Factorization
from reelsift.operators.gradients import NoiseDistribution, Objective
from reelsift.plans import loading_sql, recommend
from tests import brute_force
from tests.helpers import query_duckdb
from tests.test_recommenders import get_factors_by_kind


def test_ranker_auc_is_stable_across_block_counts(spark, large_dir, cut_into):
    pairs = query_duckdb(large_dir, loading_sql.POSITIVES)
    aucs = []
    for num_blocks in (1, 16, 96):
        cut_into(num_blocks)
        rows = recommend.train_pairwise_ranker(spark, large_dir).collect()
        (user_ids, users), (movie_ids, movies) = get_factors_by_kind(
            rows, "user"
        ), get_factors_by_kind(rows, "movie")
        positive_mask = brute_force.pair_mask(pairs, user_ids[1::4], movie_ids)
        aucs.append(brute_force.mean_auc(users[1::4] @ movies.T, positive_mask))
        baseline_scores = np.broadcast_to(
            movies @ users.mean(axis=0), positive_mask.shape
        )
        assert aucs[-1] > max(
            0.97, brute_force.mean_auc(baseline_scores, positive_mask)
        )
    assert np.ptp(aucs) < 0.005


def test_negative_pool_rotation_sends_full_catalog_to_a_cell(spark, cut_into):
    cut_into(4)
    pairs_df = spark.range(400).selectExpr(
        "id AS row_id", "id % 3 AS column_id", "1 AS value"
    )
    factorization = Factorization(
        pairs_df,
        models.RANKER_OBJECTIVE,
        1,
        0,
        fixed=spark.range(500).selectExpr("id", "array(1F) AS vector"),
    )
    pools = [
        factorization.destinations(rotation)
        .filter("destination = 1 AND pooled_odds > 0")
        .collect()
        for rotation in range(4)
    ]
    assert sorted(row.id for pool in pools for row in pool) == list(range(500))


def test_sliced_row_never_samples_its_positives_as_negatives(spark, cut_into):
    """The row's positive columns are zero vectors, so a negative sample that scores zero is really a positive."""

    def checked_gradients(scores, valid_mask, values):
        assert valid_mask.any() and scores[1:][valid_mask].all()
        return np.zeros_like(scores)

    cut_into(5)
    pairs_df = spark.range(0, 4000, 2).selectExpr(
        "7L AS row_id", "id AS column_id", "1 AS value"
    )
    fixed_df = spark.range(4000).selectExpr("id", "array(float(id % 2)) AS vector")
    factorization = Factorization(
        pairs_df,
        Objective(checked_gradients, negatives=2, step_size=0.1),
        1,
        0,
        fixed_df,
    )
    assert factorization.lists.count() == 5 and factorization.fit([1, 2]).count() == 1


@pytest.mark.parametrize("pairs", [0, 1, 1000])
def test_negative_sample_frequencies_match_probabilities(pairs):
    probabilities = np.array([0.5, 0, 0.3004, 0.1996])
    samples = NoiseDistribution(probabilities, np.ones(4)).draw(
        3, pairs, np.random.default_rng(0)
    )
    assert (
        samples.shape == (3, pairs)
        and (
            np.abs(
                np.bincount(samples.ravel(), minlength=4) - probabilities * samples.size
            )
            < 1
        ).all()
    )
