"""Genre feature vectors: count vectors for movies and taste profiles for users."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.operators.ranking import top_n_per_group
from reelsift.session import broadcast_if_small, create_small_df, sql

GENRES_PER_USER = 10

# Pivoting to one column per label is fastest, but Spark's code generation only supports about this many columns.
MAX_PIVOT_COLUMNS = 90


def collect_genre_labels(catalog: DataFrame) -> list[str]:
    """Collect the catalogue's distinct genre labels, sorted by code point. There is one per vector dimension."""
    return sorted(
        label
        for (label,) in sql(
            "SELECT DISTINCT explode(genres) FROM $catalog", catalog=catalog
        ).collect()
    )


def _with_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    return df.withColumn(
        "_labels", F.from_json(F.lit(json.dumps(labels)), "array<string>")
    )


def with_genre_counts(movies: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``genre_counts``, the number of times each label occurs in ``genres``. Unknown labels are ignored."""
    label_count_expr = (
        "if(genres IS NULL, 0D, size(genres) - size(array_remove(genres, label)))"
    )
    genre_counts_expr = (
        f"transform(_labels, label -> {label_count_expr}) AS genre_counts"
    )
    return _with_labels(movies, labels).selectExpr(
        "* EXCEPT (_labels)", genre_counts_expr
    )


def compute_genre_means(
    ratings: DataFrame, catalog: DataFrame, top_genres: int | None = GENRES_PER_USER
) -> DataFrame:
    """Compute the rating count and mean for each user's most rated genres; ``top_genres=None`` keeps all genres."""
    means_df = sql(
        """
        SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS mean_rating
        FROM $ratings JOIN (SELECT movie_id, array_distinct(genres) AS labels FROM $catalog) USING (movie_id)
        LATERAL VIEW explode(labels) AS genre
        GROUP BY user_id, genre
        """,
        ratings=ratings,
        catalog=catalog,
    )
    ranked_df = top_n_per_group(
        means_df, "user_id", "rating_count DESC, genre", top_genres
    )
    return ranked_df.selectExpr(
        "user_id", "genre", "rank", "rating_count", "mean_rating"
    )


def build_profile_vectors(means_df: DataFrame, labels: list[str]) -> DataFrame:
    """Pivot the output of ``compute_genre_means`` to one unscaled ``profile`` per user, with zero for missing labels."""
    label_index_df = create_small_df(
        means_df.sparkSession, "place bigint, genre string", enumerate(labels, 1)
    )
    if len(labels) <= MAX_PIVOT_COLUMNS:
        pivot_exprs = (
            f"sum(if(place = {position}, mean_rating, 0D))"
            for position in range(1, len(labels) + 1)
        )
        profile_expr = f"cast(array({', '.join(pivot_exprs)}) AS array<double>)"
    else:
        mean_map_expr = "map_from_entries(collect_list(struct(place, mean_rating)) FILTER (WHERE place > 0))"
        profile_expr = f"transform(sequence(1L, {len(labels)}L), wanted -> coalesce({mean_map_expr}[wanted], 0D))"
    return sql(
        f"""
        SELECT user_id, {profile_expr} AS profile, int(count(*)) AS genre_count
        FROM $means LEFT JOIN $places USING (genre)
        GROUP BY user_id
        """,
        means=means_df,
        places=broadcast_if_small(label_index_df, len(labels)),
    )
