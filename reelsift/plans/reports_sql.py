"""DuckDB reference SQL for the exact reports, run against views named after the input tables."""

from reelsift.plans.loading_sql import (
    CATALOG,
    CURRENT_RATINGS,
    PATCHED_INDEX,
    RATINGS_INDEX,
)

_QUALITY_CHECKS = [
    ("title_missing", "movies", "title IS NULL OR title = ''"),
    ("genres_missing", "movies", "genres IS NULL OR genres = ''"),
    (
        "title_shared",
        "movies",
        "title IN (SELECT title FROM movies GROUP BY title HAVING count(*) > 1)",
    ),
    ("movie_unrated", "movies", "movie_id NOT IN (SELECT movie_id FROM ratings)"),
    ("user_missing", "ratings", "user_id IS NULL"),
    ("movie_unknown", "ratings", "movie_id NOT IN (SELECT movie_id FROM movies)"),
    ("rating_missing", "ratings", "rating IS NULL OR NOT isfinite(rating)"),
    (
        "rating_off_scale",
        "ratings",
        "isfinite(rating) AND (rating < 0.5 OR rating > 5)",
    ),
    ("time_missing", "ratings", "rated_at IS NULL"),
    (
        "line_replaced",
        "ratings",
        "line_no NOT IN (SELECT max(line_no) FROM ratings GROUP BY user_id, movie_id)",
    ),
]

INPUT_QUALITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) FILTER ({failure_condition}) AS failed, count(*) AS total FROM {table}"
    for name, table, failure_condition in _QUALITY_CHECKS
)

SEARCH_USER_ROWS = f"""
SELECT user_id, movie_id, title, rating, rated_at FROM ({RATINGS_INDEX})
WHERE user_id IN (SELECT user_id FROM search_requests)
"""

FORWARD_FILLED_RATINGS = """
SELECT movie_id, line_no, last_value(title IGNORE NULLS) OVER w AS title,
       last_value(user_id IGNORE NULLS) OVER w AS user_id,
       last_value(CASE WHEN NOT isnan(rating) THEN rating END IGNORE NULLS) OVER w AS rating,
       last_value(rated_at IGNORE NULLS) OVER w AS rated_at
FROM ratings FULL JOIN movies USING (movie_id)
WINDOW w AS (ORDER BY movie_id, line_no ROWS UNBOUNDED PRECEDING)
"""

DISTINCT_RATING_FACTS = """
SELECT user_id, movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, rated_at,
       min(line_no) AS first_line_no, min(event_id) AS first_event_id, count(*) AS copies
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
GROUP BY 1, 2, 3, 4
"""

RATINGS_BY_TITLE = """
SELECT line_no, b.movie_id, a.movie_id AS rated_movie_id, a.title, user_id,
       CASE WHEN isfinite(rating) THEN rating END AS rating
FROM ratings r JOIN movies a ON r.movie_id = a.movie_id JOIN movies b ON a.title = b.title
"""

RATING_SUMMARY = f"""
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS mean_rating, median(rating) AS median_rating
FROM movies LEFT JOIN ({CURRENT_RATINGS}) USING (movie_id) GROUP BY movie_id
"""

DUPLICATE_TITLES = f"""
SELECT title, list(movie_id ORDER BY movie_id) AS movie_ids, sum(s.rating_count)::BIGINT AS rating_count,
       sum(s.rating_count * s.mean_rating) / sum(s.rating_count) AS mean_rating,
       min(s.mean_rating) AS lowest_mean, max(s.mean_rating) AS highest_mean
FROM movies JOIN ({RATING_SUMMARY}) s USING (movie_id) WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""

GENRE_BUCKET = "unnest(coalesce(list_distinct(genres), ['No group']))"

TOP_GENRES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS doc_count,
       avg(rating) AS mean_rating
FROM (SELECT rating, {GENRE_BUCKET} AS genre FROM ({RATINGS_INDEX})) GROUP BY genre QUALIFY rank <= 10
"""

TOP_TITLES_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, title)::INT AS rank, title,
       count(*) AS rating_count, avg(rating) AS mean_rating
FROM (
    SELECT coalesce(title, 'No group') AS title, rating, unnest(list_distinct(genres)) AS genre
    FROM ({CURRENT_RATINGS}) JOIN ({CATALOG}) USING (movie_id)
)
GROUP BY genre, title QUALIFY rank <= 10
"""

RANKED_PREDICTIONS = """
SELECT user_id, movie_id, row_number() OVER (ORDER BY value DESC NULLS LAST, user_id, movie_id) AS rank, title,
       CASE WHEN value < 0 THEN 0 ELSE value END AS predicted_rating
FROM (
    SELECT user_id, movie_id, CASE WHEN isfinite(field_value) THEN field_value END AS value
    FROM signal_patches WHERE field_name = 'predicted_rating'
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY patch_id DESC) = 1
) JOIN movies USING (movie_id)
"""

SIGNAL_COVERAGE = f"""
SELECT genre, count(*) AS doc_count, count(rating) AS with_rating, count(cluster_mean) AS with_cluster_mean,
       count(predicted_rating) AS with_prediction,
       count(*) FILTER (rating IS NULL AND cluster_mean IS NULL AND predicted_rating IS NULL) AS with_none,
       avg(abs(rating - cluster_mean)) AS mean_gap
FROM (SELECT *, {GENRE_BUCKET} AS genre FROM ({PATCHED_INDEX})) GROUP BY genre
"""
