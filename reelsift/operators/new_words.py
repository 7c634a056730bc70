"""Embeddings for out-of-vocabulary words added to the catalogue after the word vectors were trained.

Retraining would change every vector and invalidate all downstream features and models. Instead, a linear map from
a word's mean context vector to its own vector is fitted on the known words and applied to the new ones
(Khodak et al., 2018). Spark aggregates the normal equations over all known words; only that small matrix is collected.
"""

import numpy as np
from pyspark.sql import DataFrame

from reelsift.functions.vectors import weighted_mean_vector
from reelsift.operators.features import WORD_VECTOR_SIZE, word_contexts, word_counts
from reelsift.session import materialize, sql

# L2 regularisation on the linear map, which keeps the system solvable for very small vocabularies.
RIDGE_PENALTY = 1e-3

# The map's input is an intercept term followed by the mean context vector.
_INPUT_SIZE = 1 + WORD_VECTOR_SIZE


def _build_context_features(catalog: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return the regression ``inputs`` and any existing ``vector`` for words that co-occur with another known word."""
    return sql(
        f"""
        SELECT word, w.occurrences, array_prepend(mean, 1D) AS inputs, vector
        FROM $words w
        JOIN (
            SELECT row_id, {weighted_mean_vector("vector", "value", WORD_VECTOR_SIZE)} AS mean
            FROM $contexts JOIN $known ON column_id = xxhash64(word)
            WHERE row_id != column_id
            GROUP BY row_id
        ) ON row_id = xxhash64(word)
        LEFT JOIN $known USING (word)
        """,
        words=word_counts(catalog),
        contexts=word_contexts(catalog),
        known=word_vectors,
    )


def _fit_linear_map(training_df: DataFrame) -> np.ndarray:
    """Fit a ridge regression from ``inputs`` to ``vector``, regularised towards returning the context mean unchanged."""
    exploded_df = training_df.selectExpr(
        "concat(inputs, vector) AS entries", "posexplode(inputs) AS (place, factor)"
    )
    sum_exprs = ", ".join(
        f"sum(factor * entries[{index}])"
        for index in range(_INPUT_SIZE + WORD_VECTOR_SIZE)
    )
    moments = RIDGE_PENALTY * np.hstack(
        [np.eye(_INPUT_SIZE), np.eye(_INPUT_SIZE)[:, 1:]]
    )
    for index, row in sql(
        f"SELECT place, array({sum_exprs}) FROM $both GROUP BY place", both=exploded_df
    ).collect():
        moments[index] += row
    return np.linalg.solve(moments[:, :_INPUT_SIZE], moments[:, _INPUT_SIZE:])


def induce_word_vectors(catalog: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return ``word``, ``occurrences`` and ``vector`` for title words in ``catalog`` missing from ``word_vectors``.

    Words that never co-occur with a known word are omitted, so a later batch can still induce vectors for them.
    """
    context_features = materialize(_build_context_features(catalog, word_vectors))
    component_exprs = (
        " + ".join(
            f"inputs[{index}] * {weight!r}D" for index, weight in enumerate(weights)
        )
        for weights in _fit_linear_map(
            context_features.filter("vector IS NOT NULL")
        ).T.tolist()
    )
    return context_features.filter("vector IS NULL").selectExpr(
        "word", "occurrences", f"array({', '.join(component_exprs)}) AS vector"
    )
