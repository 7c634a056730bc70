import itertools

import numpy as np
import pytest

from reelsift.functions.vectors import vector_key
from reelsift.plans import features, taste
from tests.helpers import query_duckdb, collect_tuples, write_tables


@pytest.mark.parametrize("blocks", [1, 16, 96])
def test_adjacent_words_get_similar_vectors(spark, large_dir, cut_into, blocks):
    cut_into(blocks)
    words, _, vectors = zip(
        *collect_tuples(features.train_word_vectors(spark, large_dir))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    word_index = {word: i for i, word in enumerate(words)}
    titles = [
        title.split(" ")
        for (title,) in query_duckdb(
            large_dir, "SELECT title FROM movies WHERE title IS NOT NULL"
        )
    ]
    pairs = {
        tuple(sorted((word_index[a], word_index[b])))
        for title in titles
        for a, b in itertools.pairwise(title)
        if a != b
    }
    mean_similarity = (
        np.square(unit_vectors.sum(axis=0)).sum() - len(unit_vectors)
    ) / (len(unit_vectors) * (len(unit_vectors) - 1))
    assert (
        np.mean([unit_vectors[a] @ unit_vectors[b] for a, b in pairs])
        > mean_similarity + 0.1
    )


def test_vector_key_has_six_decimals_and_no_exponent_or_negative_zero(spark):
    key = (
        spark.range(1)
        .selectExpr(vector_key("array(-1e-9, 1e-6, -2.5D, 1e10)"))
        .first()[0]
    )
    assert key == "0.000000,0.000001,-2.500000,10000000000.000000"


def test_genre_vectors_support_high_cardinality_labels(spark, tmp_path):
    labels = sorted(f"label {number}" for number in range(10_001))
    movies = [(1, "All", "|".join(labels)), (2, "Last", labels[-1])]
    input_dir = write_tables(
        tmp_path, {"movies": movies, "ratings": [(1, 5, 2, 4.0, 0)]}
    )
    assert dict(collect_tuples(features.genre_count_vectors(spark, input_dir))) == {
        1: [1] * 10_001,
        2: [0] * 10_000 + [1],
    }
    assert collect_tuples(taste.user_profile_vectors(spark, input_dir)) == [
        (5, [0] * 10_000 + [4], 1)
    ]
