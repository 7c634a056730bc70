"""Build the ratings index and model training data from rating history, live events and signal patches.

Ratings are always on the left of an inner or left join with the catalogue, where Spark can split a skewed movie
across tasks. Skewed full outer joins cannot be split, so none uses ``movie_id`` as its only join key.
"""

from pyspark.sql import DataFrame

from reelsift.functions.values import finite_or_null, floor_at_zero
from reelsift.operators.ranking import latest_per_key
from reelsift.session import sql

PAIR_KEY = ("user_id", "movie_id")

# Index columns written by enrichment jobs and external systems.
DERIVED_SIGNALS = ("cluster_mean", "predicted_rating")

# This many ratings of one movie by one user is treated as suspicious rather than as ordinary re-rating.
REPEAT_RATER_MIN_LINES = 10


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest record per user and movie. Null user ids count as one user; non-finite ratings become null."""
    cleaned_df = ratings.selectExpr(
        "user_id",
        "movie_id",
        f"{finite_or_null('rating')} AS rating",
        "rated_at",
        "line_no",
    )
    return latest_per_key(cleaned_df, PAIR_KEY, "line_no")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest record per user and movie, dropping it if the user or rating is null."""
    return filter_rated_rows(latest_ratings(ratings))


def filter_rated_rows(index: DataFrame) -> DataFrame:
    """Keep rows with a user and a rating. Models train only on these, never on rows they generated."""
    return index.filter("user_id IS NOT NULL AND rating IS NOT NULL")


def filter_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose movie is in the catalogue."""
    return sql(
        "SELECT r.* FROM $rows r LEFT SEMI JOIN $catalog USING (movie_id)",
        rows=df,
        catalog=catalog,
    )


def with_movie_metadata(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``, both null for an unknown movie."""
    return sql(
        "SELECT r.*, m.title, m.genres FROM $rows r LEFT JOIN $catalog m ON r.movie_id = m.movie_id",
        rows=df,
        catalog=catalog,
    )


def outer_join_ratings(
    catalog: DataFrame, ratings: DataFrame, rated: DataFrame | None = None
) -> DataFrame:
    """Left join ratings to the catalogue and append one null-padded row for each unrated movie.

    ``rated`` is an optional table with the same movie ids as ``ratings`` that is cheaper to read.
    """
    unrated_df = sql(
        """
        SELECT movie_id, title, genres
        FROM $catalog LEFT ANTI JOIN (SELECT DISTINCT movie_id FROM $rated) USING (movie_id)
        """,
        catalog=catalog,
        rated=ratings if rated is None else rated,
    )
    return with_movie_metadata(ratings, catalog).unionByName(
        unrated_df, allowMissingColumns=True
    )


def ratings_index(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the denormalised table used by personalised search, with one row per user and movie."""
    index = outer_join_ratings(catalog, latest_ratings(ratings), rated=ratings)
    return index.selectExpr(
        "user_id", "movie_id", "title", "genres", "rating", "rated_at"
    )


def with_signal_columns(index: DataFrame) -> DataFrame:
    """Add any missing derived signal columns to the index as nulls."""
    return index.selectExpr(
        "*",
        *(
            f"double(NULL) AS {name}"
            for name in DERIVED_SIGNALS
            if name not in index.columns
        ),
    )


def patch_value_expression(signal: str) -> str:
    """Return the SQL for a patched signal value. Non-finite values become null and negative predictions zero."""
    return (
        floor_at_zero(finite_or_null("field_value"))
        if signal == "predicted_rating"
        else finite_or_null("field_value")
    )


def latest_patches(patches: DataFrame) -> DataFrame:
    """Return each signal's latest value per patched user and movie, with ``<signal>_set`` true if it was patched."""
    signal_exprs = ", ".join(
        f"max_by({patch_value_expression(name)}, patch_id) FILTER (WHERE field_name = '{name}') AS {name},"
        f" bool_or(field_name = '{name}') AS {name}_set"
        for name in DERIVED_SIGNALS
    )
    return sql(
        f"""
        SELECT user_id, movie_id, {signal_exprs}
        FROM $patches WHERE field_name IN {DERIVED_SIGNALS} GROUP BY user_id, movie_id
        """,
        patches=patches,
    )


def clean_feed_events(feed: DataFrame) -> DataFrame:
    """Replace non-finite ratings in live events with null. Either value retracts the rating."""
    return feed.selectExpr(
        "user_id",
        "movie_id",
        f"{finite_or_null('rating')} AS rating",
        "rated_at",
        "event_id",
    )


def latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest event per user and movie by event time, then event id, regardless of arrival order."""
    return latest_per_key(
        clean_feed_events(feed), PAIR_KEY, "struct(rated_at, event_id)"
    )


def new_user_ratings(feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the current ratings of feed users who have no rating history."""
    new_user_events = sql(
        "SELECT * FROM $feed LEFT ANTI JOIN (SELECT DISTINCT user_id FROM $ratings) USING (user_id)",
        feed=feed,
        ratings=ratings,
    )
    return filter_rated_rows(latest_events(new_user_events))


def find_repeat_raters(
    ratings: DataFrame, min_lines: int = REPEAT_RATER_MIN_LINES
) -> DataFrame:
    """Find users with at least ``min_lines`` records for one movie, a sign of vote manipulation or a shared account."""
    pair_counts_df = ratings.filter("user_id IS NOT NULL").groupBy(*PAIR_KEY).count()
    return pair_counts_df.filter(f"count >= {min_lines}").select("user_id").distinct()


def mark_last_held_out(ratings: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that is true for the last record of each user with at least two records."""
    return sql(
        """
        SELECT r.*, last.user_id IS NOT NULL AS held_out
        FROM $ratings r
        LEFT JOIN (SELECT user_id, max(line_no) AS line_no FROM $ratings GROUP BY user_id HAVING count(*) >= 2) last
            ON r.user_id = last.user_id AND r.line_no = last.line_no
        """,
        ratings=ratings,
    )
