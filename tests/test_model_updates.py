"""Tests for incrementally updating saved models from a delivery instead of retraining from scratch."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelsift.cli import main
from reelsift.jobs import recommending
from reelsift.operators import models, new_words
from reelsift.operators.factorization import Factorization
from reelsift.plans import features, features_sql, loading_sql, recommend, recommend_sql
from reelsift.session import create_small_df
from reelsift.sources.inputs import read_catalog
from reelsift.sources.store import SCHEMAS
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    to_ids_and_matrix,
    collect_tuples,
)
from tests.test_cli import write_csv
from tests.test_recommenders import read_factors

USER_MOVIE_SCHEMA = "user_id bigint, movie_id bigint"


def cosine_similarities(left, right):
    return (
        np.einsum("nd,nd->n", left, right)
        / np.linalg.norm(left, axis=1)
        / np.linalg.norm(right, axis=1)
    )


def reference_induced_vectors(titles, known_vectors):
    context_weights = defaultdict(Counter)
    for words in (title.split(" ") for title in titles if title is not None):
        for i, word in enumerate(words):
            for j in range(max(0, i - 5), min(len(words), i + 6)):
                if words[j] != word and words[j] in known_vectors:
                    context_weights[word][words[j]] += 6 - abs(i - j)
    inputs = {
        word: np.r_[
            1,
            np.average(
                [known_vectors[neighbor] for neighbor in context],
                0,
                np.sqrt(list(context.values())),
            ),
        ]
        for word, context in context_weights.items()
    }
    train_words = [word for word in inputs if word in known_vectors]
    ridge_rows = np.sqrt(new_words.RIDGE_PENALTY) * np.eye(11)
    design_matrix = [*ridge_rows, *(inputs[word] for word in train_words)]
    targets = [*ridge_rows[:, 1:], *(known_vectors[word] for word in train_words)]
    weights = np.linalg.lstsq(np.array(design_matrix), np.array(targets))[0]
    return {
        word: row @ weights for word, row in inputs.items() if word not in known_vectors
    }


def test_induced_vectors_match_ridge_regression_and_existing_vectors_are_unchanged(
    spark, data_dir, query_store
):
    result_df = features.extend_word_vectors(spark, data_dir)
    assert_matches_sql(
        result_df.drop("vector"), data_dir, features_sql.EXTENDED_VOCABULARY
    )
    trained = collect_tuples(query_store["word_vectors"].read(version=1))
    assert_same_rows(
        collect_tuples(result_df.filter("NOT induced").drop("induced")), trained
    )
    titles = [
        title
        for _, title, _ in query_duckdb(data_dir, loading_sql.CATALOG_AFTER_DELIVERY)
    ]
    expected = reference_induced_vectors(
        titles, {word: vector for word, _, vector in trained}
    )
    induced = dict(collect_tuples(result_df.filter("induced").select("word", "vector")))
    assert len(expected) > 100 and induced.keys() == expected.keys()
    np.testing.assert_allclose(
        [induced[word] for word in expected], list(expected.values()), atol=1e-7
    )


def test_induced_vectors_for_held_out_words_are_close_to_trained_vectors(
    spark, large_dir
):
    trained_df = features.train_word_vectors(spark, large_dir)
    induced_df = new_words.induce_word_vectors(
        read_catalog(spark, large_dir), trained_df.filter("crc32(word) % 10 != 0")
    )
    trained_vectors = dict(collect_tuples(trained_df.select("word", "vector")))
    words, _, vectors = zip(*collect_tuples(induced_df))
    centroid = np.mean(list(trained_vectors.values()), axis=0)
    actual = vectors - centroid
    expected = [trained_vectors[word] for word in words] - centroid
    assert len(words) > len(trained_vectors) / 12
    assert (
        cosine_similarities(actual, expected).mean()
        > 0.5 + cosine_similarities(actual, np.roll(expected, 1, axis=0)).mean()
    )


def test_induced_vector_falls_back_to_context_mean_without_training_examples(spark):
    known_vectors_df = create_small_df(
        spark, SCHEMAS["word_vectors"], [("Old", 1, [0.5] * 10)]
    )
    titles = ["Old New New", "Alone", "Two Strangers", "", None]
    catalog_df = create_small_df(
        spark, "movie_id bigint, title string", enumerate(titles)
    )
    assert_same_rows(
        collect_tuples(new_words.induce_word_vectors(catalog_df, known_vectors_df)),
        [("New", 2, [0.5] * 10)],
    )


def test_updated_ranker_matches_retrained_auc_and_stays_close_to_old_factors(
    spark, data_dir, query_store
):
    result_df = recommend.update_ranker_after_delivery(spark, data_dir)
    assert_matches_sql(
        result_df.drop("factors"), data_dir, recommend_sql.ENTITIES_AFTER_DELIVERY
    )
    pairs = query_duckdb(data_dir, recommend_sql.POSITIVES_AFTER_DELIVERY)
    old_ids, old_factors = to_ids_and_matrix(
        collect_tuples(query_store["movie_factors"].read(version=1).drop("positives"))
    )
    user_ids, users, movie_ids, movies = read_factors(query_store)
    positive_mask = brute_force.pair_mask(pairs, user_ids, movie_ids)
    known_mask = np.isin(movie_ids, old_ids)
    assert (
        cosine_similarities(
            movies[known_mask], old_factors[np.isin(old_ids, movie_ids)]
        ).mean()
        > 0.8
    )

    recommending.train_ranker(
        query_store, create_small_df(spark, USER_MOVIE_SCHEMA, pairs)
    )
    _, retrained_users, _, retrained_movies = read_factors(query_store)
    for movie_mask in (known_mask, ~known_mask):
        updated_auc, retrained_auc = (
            brute_force.mean_auc(
                user_factors @ movie_factors[movie_mask].T, positive_mask[:, movie_mask]
            )
            for user_factors, movie_factors in [
                (users, movies),
                (retrained_users, retrained_movies),
            ]
        )
        assert updated_auc > max(0.9, retrained_auc - 0.01)


def test_interrupted_update_resumes_and_next_update_uses_new_negative_pools(
    spark, store, fail_once, monkeypatch
):
    pairs_df = spark.range(60).selectExpr("id % 12 AS user_id", "id % 7 AS movie_id")
    for name in ("user_factors", "movie_factors"):
        store[name].replace_with([(1, 1, [0.5, -0.5, 0.1]), (99, 1, [1.0, 1.0, 1.0])])
    destinations = Factorization.destinations
    rotations = []
    monkeypatch.setattr(
        Factorization,
        "destinations",
        lambda factorization, rotation: rotations.append(rotation)
        or destinations(factorization, rotation),
    )

    fail_once("movie_factors")
    with pytest.raises(Exception, match="stopped for the test"):
        recommending.update_ranker(store, pairs_df)
    committed_users = collect_tuples(store["user_factors"].read())
    first_rotations = set(rotations)
    users_df, movies_df = recommending.update_ranker(store, pairs_df)
    assert store["ranker_epochs"].version() == len(models.CHECKPOINT_FRACTIONS)
    assert_same_rows(collect_tuples(users_df), committed_users)
    assert sorted(
        (movie, len(factors)) for movie, _, factors in collect_tuples(movies_df)
    ) == [(movie, 3) for movie in range(7)]

    rotations.clear()
    recommending.update_ranker(store, pairs_df)
    assert rotations and first_rotations.isdisjoint(rotations)


def test_cli_updates_stored_models_after_delivery(six_dir, store, tmp_path):
    main(["load", store.folder, six_dir])
    main(["add-predictions", store.folder, "--top", "2"])
    features_before = collect_tuples(store["item_features"].read())
    write_csv(
        tmp_path / "movies.csv",
        "movieId,title,genres",
        [(9, "Toy Harbour (1995)", "Comedy")],
    )
    write_csv(
        tmp_path / "ratings.csv", "userId,movieId,rating,timestamp", [(77, 9, 4.0, 0)]
    )
    main(["apply-csv", store.folder, str(tmp_path)])
    main(["update-models", store.folder])
    assert_same_rows(
        collect_tuples(store["item_features"].read().filter("movie_id != 9")),
        features_before,
    )
    new_key_by_table = {
        "word_vectors": "Harbour",
        "item_features": 9,
        "movie_factors": 9,
        "user_factors": 77,
    }
    for name, key in new_key_by_table.items():
        assert [row[0] for row in collect_tuples(store[name].read())].count(key) == 1
