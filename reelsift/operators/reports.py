"""Counts, bucket aggregations and summaries of the catalogue, the rating history and the ratings index."""

from pyspark.sql import DataFrame

from reelsift.functions.text import MISSING_BUCKET, genre_buckets
from reelsift.functions.values import finite_or_null, floor_at_zero
from reelsift.operators.ordering import with_row_number, with_running_total
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.skew import tiled_join
from reelsift.session import sql

# Minimum and maximum valid rating.
RATING_SCALE = (0.5, 5.0)


def run_data_quality_checks(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per data quality check, with its failed and total row counts."""
    min_rating, max_rating = RATING_SCALE
    return sql(
        f"""
        WITH pairs AS (
            SELECT user_id, movie_id, count(*) AS lines,
                   count_if({finite_or_null("rating")} IS NULL) AS rating_missing,
                   count_if({finite_or_null("rating")} NOT BETWEEN {min_rating}D AND {max_rating}D) AS rating_off_scale,
                   count_if(rated_at IS NULL) AS time_missing
            FROM $ratings GROUP BY user_id, movie_id
        ), rated AS (
            SELECT movie_id, sum(lines) AS lines, sum(lines - 1) AS line_replaced,
                   sum(if(user_id IS NULL, lines, 0)) AS user_missing, sum(rating_missing) AS rating_missing,
                   sum(rating_off_scale) AS rating_off_scale, sum(time_missing) AS time_missing
            FROM pairs GROUP BY movie_id
        ), totals AS (
            SELECT count(m.movie_id) AS movies, sum(lines) AS lines,
                   count_if(m.movie_id IS NOT NULL AND coalesce(title, '') = '') AS title_missing,
                   count_if(m.movie_id IS NOT NULL AND coalesce(genres, array('')) = array('')) AS genres_missing,
                   count_if(r.movie_id IS NULL) AS movie_unrated,
                   sum(if(m.movie_id IS NULL, lines, 0)) AS movie_unknown, sum(user_missing) AS user_missing,
                   sum(rating_missing) AS rating_missing, sum(rating_off_scale) AS rating_off_scale,
                   sum(time_missing) AS time_missing, sum(line_replaced) AS line_replaced
            FROM $catalog m FULL JOIN rated r ON m.movie_id = r.movie_id
        ), checks AS (
            SELECT stack(9,
                'title_missing', title_missing, movies, 'genres_missing', genres_missing, movies,
                'movie_unrated', movie_unrated, movies, 'user_missing', user_missing, lines,
                'movie_unknown', movie_unknown, lines, 'rating_missing', rating_missing, lines,
                'rating_off_scale', rating_off_scale, lines, 'time_missing', time_missing, lines,
                'line_replaced', line_replaced, lines) AS (check_name, failed, total)
            FROM totals
            UNION ALL
            SELECT 'title_shared', sum(if(title IS NOT NULL AND movies > 1, movies, 0)), sum(movies)
            FROM (SELECT title, count(*) AS movies FROM $catalog GROUP BY title)
        )
        SELECT check_name, coalesce(failed, 0) AS failed, coalesce(total, 0) AS total FROM checks
        """,
        catalog=catalog,
        ratings=ratings,
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``, without duplicating them. Null ids never match."""
    return sql(
        "SELECT r.* FROM $rows r LEFT SEMI JOIN (SELECT DISTINCT user_id FROM $users) USING (user_id)",
        rows=df,
        users=users,
    )


def deduplicate_rating_facts(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate history and feed on user, movie, rating and time, recording first occurrences and counts."""
    return sql(
        """
        SELECT user_id, movie_id, nanvl(rating, NULL) AS rating, rated_at,
               min(line_no) AS first_line_no, min(event_id) AS first_event_id, count(*) AS copies
        FROM $both GROUP BY ALL
        """,
        both=ratings.unionByName(feed, allowMissingColumns=True),
    )


def ratings_by_title(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rating record to every movie with exactly the same title as the rated movie."""
    titled_ratings = sql(
        f"""
        SELECT line_no, movie_id AS rated_movie_id, title, user_id, {finite_or_null("rating")} AS rating
        FROM $ratings JOIN $catalog USING (movie_id)
        """,
        catalog=catalog,
        ratings=ratings,
    )
    joined_df = tiled_join(
        titled_ratings,
        catalog.selectExpr("movie_id", "title"),
        "title",
        "line_no",
        "movie_id",
    )
    return joined_df.selectExpr(
        "line_no", "movie_id", "rated_movie_id", "title", "user_id", "rating"
    )


def _movie_totals(ratings: DataFrame) -> DataFrame:
    return sql(
        "SELECT movie_id, count(*) AS ratings, sum(rating) AS total FROM $ratings GROUP BY movie_id",
        ratings=ratings,
    )


def shared_titles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles shared by multiple movies, with their movie ids and the range of their mean ratings."""
    return sql(
        """
        SELECT title, sort_array(collect_list(movie_id)) AS movie_ids, coalesce(sum(ratings), 0) AS rating_count,
               sum(total) / sum(ratings) AS mean_rating,
               min(total / ratings) AS lowest_mean, max(total / ratings) AS highest_mean
        FROM $catalog
        LEFT SEMI JOIN (SELECT title FROM $catalog GROUP BY title HAVING count(*) > 1) USING (title)
        LEFT JOIN $totals USING (movie_id)
        GROUP BY title
        """,
        catalog=catalog,
        totals=_movie_totals(ratings),
    )


def top_buckets(index: DataFrame, buckets_expr: str, limit: int = 10) -> DataFrame:
    """Return the top buckets by row count, with mean ratings. ``buckets_expr`` gives each row's array of buckets."""
    return sql(
        f"""
        SELECT place + 1 AS rank, top.bucket, top.doc_count, top.mean_rating
        FROM (
            SELECT sort_array(collect_list(struct(-doc_count, bucket, doc_count, mean_rating))) AS chart
            FROM (
                SELECT bucket, count(*) AS doc_count, avg(rating) AS mean_rating
                FROM $index LATERAL VIEW explode({buckets_expr}) AS bucket
                GROUP BY bucket ORDER BY doc_count DESC, bucket LIMIT {limit}
            )
        )
        LATERAL VIEW posexplode(chart) AS place, top
        """,
        index=index,
    )


def top_titles_per_genre(
    catalog: DataFrame, ratings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most rated titles in each genre. Movies that share a title are aggregated together."""
    title_stats_df = sql(
        f"""
        SELECT genre, coalesce(title, '{MISSING_BUCKET}') AS title, sum(ratings) AS rating_count,
               sum(total) / sum(ratings) AS mean_rating
        FROM $totals JOIN $catalog USING (movie_id) LATERAL VIEW explode(array_distinct(genres)) AS genre
        GROUP BY ALL
        """,
        catalog=catalog,
        totals=_movie_totals(ratings),
    )
    top_titles_df = top_n_per_group(
        title_stats_df, "genre", "rating_count DESC, title", limit
    )
    return top_titles_df.selectExpr(
        "genre", "rank", "title", "rating_count", "mean_rating"
    )


def summarize_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of each movie's ratings.

    The median is derived from cumulative counts per rating value, so no task has to hold all of a movie's ratings.
    """
    counts_df = sql(
        "SELECT movie_id, rating, count(*) AS n FROM $ratings GROUP BY movie_id, rating",
        ratings=ratings,
    )
    return sql(
        """
        WITH movies AS (
            SELECT movie_id, sum(n) AS ratings, sum(n * rating) / sum(n) AS mean_rating,
                   min(through - n) + (sum(n) + 1) DIV 2 AS lower_middle,
                   min(through - n) + sum(n) DIV 2 + 1 AS upper_middle
            FROM $running GROUP BY movie_id
        ), medians AS (
            SELECT movie_id, first(ratings) AS ratings, first(mean_rating) AS mean_rating, avg(rating) AS median_rating
            FROM $running JOIN movies USING (movie_id)
            WHERE through >= lower_middle AND through - n < upper_middle
            GROUP BY movie_id
        )
        SELECT movie_id, coalesce(ratings, 0) AS rating_count, mean_rating, median_rating
        FROM $catalog LEFT JOIN medians USING (movie_id)
        """,
        catalog=catalog,
        running=with_running_total(counts_df, ["movie_id", "rating"], "n", "through"),
    )


def rank_predictions(catalog: DataFrame, patches: DataFrame) -> DataFrame:
    """Rank the latest prediction per user and catalogue movie in descending order, then floor the values at zero."""
    latest_predictions = sql(
        f"""
        SELECT user_id, movie_id, title, value
        FROM (
            SELECT user_id, movie_id, max_by({finite_or_null("field_value")}, patch_id) AS value
            FROM $patches WHERE field_name = 'predicted_rating' GROUP BY user_id, movie_id
        ) JOIN $catalog USING (movie_id)
        """,
        catalog=catalog,
        patches=patches,
    )
    ranked_df = with_row_number(
        latest_predictions, ["value DESC NULLS LAST", "user_id", "movie_id"], "rank"
    )
    return ranked_df.selectExpr(
        "user_id",
        "movie_id",
        "rank",
        "title",
        f"{floor_at_zero('value')} AS predicted_rating",
    )


def signal_coverage(index: DataFrame) -> DataFrame:
    """Report, per genre, the number of index rows with each signal and the mean absolute error of cluster means."""
    return sql(
        f"""
        SELECT genre, count(*) AS doc_count, count(rating) AS with_rating, count(cluster_mean) AS with_cluster_mean,
               count(predicted_rating) AS with_prediction,
               count_if(coalesce(rating, cluster_mean, predicted_rating) IS NULL) AS with_none,
               avg(abs(rating - cluster_mean)) AS mean_gap
        FROM $index LATERAL VIEW explode({genre_buckets("genres")}) AS genre
        GROUP BY genre
        """,
        index=index,
    )
