"""Expected final results of the streaming queries, expressed as DuckDB SQL batch queries over the input tables."""

from reelsift.plans import search_sql
from reelsift.plans.loading_sql import (
    CURRENT_RATINGS,
    DELIVERED_MOVIES,
    MOVIE_LINES,
    PATCHED_INDEX,
    POSITIVES,
    RATING_LINES,
    RATINGS_INDEX,
)
from reelsift.plans.taste_sql import genre_means_sql

_FINAL_TITLES = f"""
SELECT movie_id, title FROM ({DELIVERED_MOVIES})
UNION ALL SELECT movie_id, title FROM movies ANTI JOIN ({DELIVERED_MOVIES}) USING (movie_id)
"""

RATING_LOG = f"""
SELECT line_no, file_name, user_id, r.movie_id, rating, rated_at, title, m.movie_id IS NOT NULL AS known_movie
FROM ({RATING_LINES}) r JOIN rating_lines USING (line_no) LEFT JOIN ({_FINAL_TITLES}) m ON r.movie_id = m.movie_id
WHERE status = 'ok'
"""

FINAL_VOCABULARY = search_sql.term_statistics_sql(_FINAL_TITLES)

SAVED_SEARCH_ALERTS = f"""
WITH terms AS MATERIALIZED (
    SELECT line_no, movie_id, title, unnest({search_sql.tokenize_sql("title")}) AS term
    FROM ({MOVIE_LINES}) ANTI JOIN movies USING (movie_id) WHERE status = 'ok'
), words AS ({search_sql.query_terms_sql(search_sql.SAVED_SEARCHES)})
SELECT query_id AS search_id, movie_id, min(line_no) AS line_no, arg_min(title, line_no) AS title
FROM words JOIN ({search_sql.fuzzy_matches_sql("FROM words", "FROM terms")}) USING (query_term) JOIN terms USING (term)
GROUP BY query_id, movie_id
"""

TITLE_RESPONSES = f"""
SELECT query_id, coalesce(hits, 0) AS total_hits, coalesce(ids[:10], []) AS movie_ids,
       coalesce(points[:10], []) AS scores
FROM search_requests
LEFT JOIN (
    SELECT query_id, count(*) AS hits, list(movie_id ORDER BY rank) AS ids, list(score ORDER BY rank) AS points
    FROM ({search_sql.WHOLE_TEXT_MATCHES}) GROUP BY query_id
) USING (query_id)
WHERE user_id IS NULL
"""

_UNENRICHED_INDEX = f"SELECT *, NULL::DOUBLE AS cluster_mean, NULL::DOUBLE AS predicted_rating FROM ({RATINGS_INDEX})"

PERSONALIZED_RESPONSES = f"""
SELECT query_id, user_id, coalesce(best, []) AS titles, coalesce(points, []) AS scores
FROM search_requests
LEFT JOIN (
    SELECT query_id, list(title ORDER BY rank) AS best, list(score ORDER BY rank) AS points
    FROM ({search_sql.personalized_titles_sql(_UNENRICHED_INDEX)}) GROUP BY query_id
) USING (query_id)
WHERE user_id IS NOT NULL
"""

LATEST_RATING_EVENTS = """
SELECT user_id, movie_id, CASE WHEN isfinite(rating) THEN rating END AS rating, rated_at
FROM (
    SELECT user_id, movie_id, last(rating ORDER BY rated_at, event_id) AS rating, max(rated_at) AS rated_at
    FROM rating_feed GROUP BY user_id, movie_id
)
"""

INDEX_AFTER_FEED = f"""
SELECT * EXCLUDE (genres) FROM ({PATCHED_INDEX}) ANTI JOIN rating_feed USING (user_id, movie_id)
UNION ALL
SELECT user_id, movie_id, m.title, w.rating, w.rated_at, cluster_mean, predicted_rating
FROM ({LATEST_RATING_EVENTS}) w LEFT JOIN ({PATCHED_INDEX}) USING (user_id, movie_id) LEFT JOIN movies m USING (movie_id)
"""

_INDEX_AFTER_ALL_STREAMS = f"""
FROM (
    SELECT * EXCLUDE (title) FROM ({INDEX_AFTER_FEED})
    UNION ALL BY NAME
    SELECT movie_id FROM ({DELIVERED_MOVIES}) ANTI JOIN movies USING (movie_id) ANTI JOIN ratings USING (movie_id)
) LEFT JOIN ({_FINAL_TITLES}) USING (movie_id)
"""

PAGES_AFTER_ALL_STREAMS = search_sql.result_pages(
    "FROM search_requests", _FINAL_TITLES, _INDEX_AFTER_ALL_STREAMS
)

RATINGS_AFTER_FEED = f"""
SELECT user_id, movie_id, rating FROM ({CURRENT_RATINGS}) ANTI JOIN rating_feed USING (user_id, movie_id)
UNION ALL SELECT user_id, movie_id, rating FROM ({LATEST_RATING_EVENTS}) WHERE rating IS NOT NULL
"""

GENRE_MEANS_AFTER_FEED = genre_means_sql(RATINGS_AFTER_FEED)

DAILY_TOP_MOVIES = """
SELECT day_start, row_number() OVER (PARTITION BY day_start ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, title, count(*) AS event_count, avg(rating) AS mean_rating
FROM (
    SELECT DISTINCT event_id, movie_id, rating, floor(rated_at / 86400)::BIGINT * 86400 AS day_start
    FROM rating_feed WHERE isfinite(rating)
) LEFT JOIN movies USING (movie_id)
GROUP BY day_start, movie_id, title QUALIFY rank <= 10
"""

SEARCH_OUTCOMES = """
SELECT r.query_id, user_id, count(click_id) AS click_count, count(*) FILTER (action = 'play') AS play_count,
       first(movie_id ORDER BY clicked_at, click_id) AS first_movie_id
FROM search_requests r
LEFT JOIN (SELECT DISTINCT * FROM search_clicks) c
    ON r.query_id = c.query_id AND epoch_us(clicked_at) - epoch_us(asked_at) BETWEEN 0 AND 30 * 60e6
GROUP BY r.query_id, user_id
"""

RATED_PAIRS_AFTER_FEED = f"SELECT user_id, movie_id FROM ({INDEX_AFTER_FEED}) WHERE user_id NOTNULL AND rating NOTNULL"

NEW_USERS_AFTER_FEED = f"""
WITH trained AS ({POSITIVES})
SELECT user_id, count(*) AS positives FROM ({RATED_PAIRS_AFTER_FEED})
WHERE user_id NOT IN (SELECT user_id FROM trained) AND movie_id IN (SELECT movie_id FROM trained) GROUP BY user_id
"""
