"""Recommendation models. Factor tables have a ``user_id`` or ``movie_id`` and an array of ``factors``."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelsift.functions.vectors import dot, mean_vector
from reelsift.operators.factorization import COLUMN, ROW, Factorization
from reelsift.operators.features import WORD_VECTOR_SIZE
from reelsift.operators.gradients import (
    Objective,
    pairwise_slopes,
    squared_error_slopes,
)
from reelsift.operators.reports import RATING_SCALE
from reelsift.session import materialize, sql

NUM_FACTORS = 30
EPOCHS = 80
# Updating a trained ranker with new ratings needs fewer epochs.
UPDATE_EPOCHS = 30

# Average and checkpoint the vectors at these fractions of the epochs; more often early on, when cells could diverge.
CHECKPOINT_FRACTIONS = (1 / 16, 3 / 16, 1 / 2, 1)

RANKER_OBJECTIVE = Objective(
    pairwise_slopes, negatives=1, step_size=0.2, penalty=0.1, pair_penalty=0.02
)

CONTENT_EPOCHS = 20
CONTENT_RANKER_OBJECTIVE = Objective(
    pairwise_slopes, negatives=1, step_size=0.1, penalty=1.0, pair_penalty=0.1
)

# Target standard deviations of the content ranker's two feature blocks. Titles predict taste less well than genres.
TITLE_SPREAD, GENRE_SPREAD = 0.7, 2.0

RATING_MODEL_EPOCHS = (5, 15, 30)
RATING_MODEL_OBJECTIVE = Objective(
    squared_error_slopes, negatives=0, step_size=0.1, penalty=0.3, pair_penalty=0.15
)

# Shrink each user or movie bias towards zero, as if it had this many additional average ratings.
BIAS_DAMPING = 5


def _to_interaction_matrix(positives: DataFrame) -> DataFrame:
    return positives.selectExpr(
        "user_id AS row_id", "movie_id AS column_id", "1 AS value"
    )


def _build_factor_table(
    vectors: DataFrame, side: int, positives: DataFrame
) -> DataFrame:
    key = "user_id" if side == ROW else "movie_id"
    return sql(
        f"""
        SELECT {key}, positives, cast(vector AS array<double>) AS factors
        FROM (SELECT {key}, count(*) AS positives FROM $positives GROUP BY {key})
        JOIN $vectors ON {key} = id AND side = {side}
        """,
        vectors=vectors,
        positives=positives,
    )


def _checkpoint_epochs(epochs: int) -> list[int]:
    return sorted({math.ceil(fraction * epochs) for fraction in CHECKPOINT_FRACTIONS})


def train_ranker(
    positives: DataFrame,
    seed: int,
    save: Callable[[DataFrame, str], DataFrame],
    num_factors: int = NUM_FACTORS,
    epochs: int = EPOCHS,
) -> tuple[DataFrame, DataFrame]:
    """Train user and movie factors that rank each user's materialised ``positives`` above other movies.

    ``save`` checkpoints the vectors under a name, and may return an existing checkpoint with that name instead.
    """
    factorization = Factorization(
        _to_interaction_matrix(positives), RANKER_OBJECTIVE, num_factors, seed
    )
    checkpoint_epochs = _checkpoint_epochs(epochs)
    vectors = factorization.fit(
        checkpoint_epochs,
        lambda df, epoch: save(
            df, f"{factorization.fingerprint}-{epochs}-epoch-{epoch}"
        ),
    )
    return _build_factor_table(vectors, ROW, positives), _build_factor_table(
        vectors, COLUMN, positives
    )


def _warm_start_vectors(
    positives: DataFrame,
    side: int,
    existing_factors: DataFrame,
    opposite_factors: DataFrame,
    rank: int,
) -> DataFrame:
    """Return one side's existing factors, initialising new IDs to the mean ``opposite_factors`` of their positives."""
    key, opposite_key = (
        ("user_id", "movie_id") if side == ROW else ("movie_id", "user_id")
    )
    return sql(
        f"""
        SELECT {side} AS side, {key} AS id, cast(factors AS array<float>) AS vector
        FROM (
            SELECT {key}, factors FROM $own
            UNION ALL
            SELECT {key}, {mean_vector("factors", rank)}
            FROM $positives LEFT ANTI JOIN $own USING ({key}) JOIN $partners USING ({opposite_key}) GROUP BY {key}
        )
        """,
        positives=positives,
        own=existing_factors,
        partners=opposite_factors,
    )


def update_ranker(
    positives: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    generation: int,
    seed: int,
    save: Callable[[DataFrame, str], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Retrain the ranker on all current ``positives``, warm-starting from ``user_factors`` and ``movie_factors``.

    New users and movies get factors, and those without positives are dropped. ``generation`` is the version number of
    the input factors. Each generation samples negatives from new pools, so repeated updates cover all of a large
    catalogue for each user.
    """
    (rank,) = movie_factors.selectExpr(
        f"coalesce(max(size(factors)), {NUM_FACTORS})"
    ).first()
    user_vectors = _warm_start_vectors(
        positives, ROW, user_factors, movie_factors, rank
    )
    movie_vectors = _warm_start_vectors(
        positives, COLUMN, movie_factors, user_factors, rank
    )
    factorization = Factorization(
        _to_interaction_matrix(positives), RANKER_OBJECTIVE, rank, seed
    )
    vectors = factorization.fit(
        _checkpoint_epochs(UPDATE_EPOCHS),
        lambda df, epoch: save(
            df, f"{factorization.fingerprint}-after-{generation}-epoch-{epoch}"
        ),
        known=user_vectors.unionByName(movie_vectors),
        legs_before=generation * len(CHECKPOINT_FRACTIONS),
    )
    return _build_factor_table(vectors, ROW, positives), _build_factor_table(
        vectors, COLUMN, positives
    )


def _fit_user_factors(
    positives: DataFrame,
    movie_factors: DataFrame,
    objective: Objective,
    epochs: int,
    seed: int,
) -> DataFrame:
    matched_positives = materialize(
        positives.selectExpr("user_id", "movie_id").join(
            movie_factors, "movie_id", "left_semi"
        )
    )
    (rank,) = movie_factors.selectExpr("coalesce(max(size(factors)), 1)").first()
    fixed_vectors = movie_factors.selectExpr("movie_id AS id", "factors AS vector")
    return _build_factor_table(
        Factorization(
            _to_interaction_matrix(matched_positives),
            objective,
            rank,
            seed,
            fixed_vectors,
        ).fit([epochs]),
        ROW,
        matched_positives,
    )


def fold_in(positives: DataFrame, movie_factors: DataFrame, seed: int = 0) -> DataFrame:
    """Fit factors for new users from their positives on movies that have factors. Movie factors stay fixed."""
    return _fit_user_factors(positives, movie_factors, RANKER_OBJECTIVE, EPOCHS, seed)


def build_content_factors(features: DataFrame) -> DataFrame:
    """Build movie factors from the materialised item features by rescaling the title and genre blocks separately."""
    variances = sql(
        f"""
        SELECT place < {WORD_VECTOR_SIZE} AS in_title, sum(variance)
        FROM (
            SELECT place, var_pop(entry) AS variance
            FROM $features LATERAL VIEW posexplode(features) AS place, entry GROUP BY place
        ) GROUP BY 1
        """,
        features=features,
    )
    stddevs = {
        in_title: math.sqrt(variance)
        for in_title, variance in variances.collect()
        if variance > 1e-12
    }
    title_scale = TITLE_SPREAD / stddevs.get(True, 1.0)
    genre_scale = GENRE_SPREAD / stddevs.get(False, 1.0)
    scale_expr = (
        f"if(place < {WORD_VECTOR_SIZE}, {title_scale:.6e}D, {genre_scale:.6e}D)"
    )
    return features.selectExpr(
        "movie_id",
        f"transform(features, (entry, place) -> entry * {scale_expr}) AS factors",
    )


def train_content_ranker(
    positives: DataFrame, content_factors: DataFrame, seed: int = 0
) -> DataFrame:
    """Train user factors that rank positives above other movies, given the output of ``build_content_factors``."""
    return _fit_user_factors(
        positives, content_factors, CONTENT_RANKER_OBJECTIVE, CONTENT_EPOCHS, seed
    )


def train_rating_model(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Fit materialised ratings as global mean + movie bias + user bias + a dot product of factors (Koren, 2009).

    Each row has a ``kind`` (``mean``, ``user`` or ``movie``), an ``entity_id``, ``factors`` and an ``offset`` (bias).
    """
    ((global_mean,),) = ratings.selectExpr("coalesce(avg(rating), 0D)").collect()
    residuals = ratings.selectExpr(
        "user_id AS row_id",
        "movie_id AS column_id",
        f"rating - {global_mean!r}D AS value",
    )
    bias_dfs = []
    for side, key in [(COLUMN, "column_id"), (ROW, "row_id")]:
        bias_expr = f"sum(value) / (count(*) + {BIAS_DAMPING})"
        bias_df = materialize(
            sql(
                f"SELECT {side} AS side, {key} AS id, {bias_expr} AS offset FROM $rows GROUP BY {key}",
                rows=residuals,
            )
        )
        residuals = sql(
            f"SELECT row_id, column_id, value - offset AS value FROM $rows JOIN $offsets ON {key} = id",
            rows=residuals,
            offsets=bias_df,
        )
        bias_dfs.append(bias_df)
    return sql(
        f"""
        SELECT if(side = {ROW}, 'user', 'movie') AS kind, id AS entity_id,
               cast(vector AS array<double>) AS factors, offset
        FROM $vectors JOIN $offsets USING (side, id)
        UNION ALL
        SELECT 'mean', NULL, NULL, {global_mean!r}D
        """,
        vectors=Factorization(
            materialize(residuals), RATING_MODEL_OBJECTIVE, NUM_FACTORS, seed
        ).fit(RATING_MODEL_EPOCHS),
        offsets=bias_dfs[0].unionByName(bias_dfs[1]),
    )


def predict_ratings(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the global mean as ``baseline``, and an ``estimate`` clipped to the rating scale that defaults to that mean."""
    min_rating, max_rating = RATING_SCALE
    user_term = f"coalesce(u.offset + {dot('u.factors', 'm.factors', NUM_FACTORS)}, 0)"
    return sql(
        f"""
        SELECT p.*, least(greatest(baseline + coalesce(m.offset + {user_term}, 0), {min_rating}D), {max_rating}D) AS estimate
        FROM (SELECT *, (SELECT max(offset) FROM $model WHERE kind = 'mean') AS baseline FROM $pairs) p
        LEFT JOIN $model u ON u.kind = 'user' AND u.entity_id = user_id
        LEFT JOIN $model m ON m.kind = 'movie' AND m.entity_id = movie_id
        """,
        model=model,
        pairs=pairs,
    )
