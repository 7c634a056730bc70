"""DuckDB reference SQL for the exact recommendation queries, run against views named after the input tables.

These queries evaluate every user-movie pair, so they are only suitable for small datasets.
"""

from reelsift.plans.features_sql import GENRE_COUNTS
from reelsift.plans.loading_sql import CURRENT_RATINGS, INDEX_AFTER_DELIVERY, POSITIVES
from reelsift.plans.taste_sql import PROFILE_VECTORS

POPULAR_UNSEEN_MOVIES = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rater_count DESC, movie_id)::INT AS rank,
       movie_id, rater_count
FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL)
LEFT JOIN (SELECT user_id, list(movie_id) AS own FROM ({POSITIVES}) GROUP BY user_id) USING (user_id)
JOIN (SELECT movie_id, count(*) AS rater_count FROM ({POSITIVES}) GROUP BY movie_id)
    ON NOT list_contains(coalesce(own, []), movie_id)
QUALIFY rank <= 10
"""

COLD_START_RECOMMENDATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 6) DESC, movie_id)::INT AS rank,
       movie_id, similarity
FROM (
    SELECT user_id, movie_id, list_cosine_similarity(profile, genre_counts) AS similarity
    FROM ({PROFILE_VECTORS})
    JOIN (FROM ({GENRE_COUNTS}) ANTI JOIN ({CURRENT_RATINGS}) USING (movie_id))
        ON list_dot_product(profile, genre_counts) > 0
)
WHERE round(similarity, 6) > 0 QUALIFY rank <= 10
"""

RELATED_MOVIES = f"""
WITH counted AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS raters FROM ({POSITIVES}))
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, related_id)::INT AS rank,
       related_id, common_raters, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS related_id, count(*) AS common_raters,
           count(*) / sqrt(any_value(a.raters * b.raters)) AS similarity
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
QUALIFY rank <= 10
"""

POSITIVES_AFTER_DELIVERY = f"""
SELECT user_id, movie_id FROM ({INDEX_AFTER_DELIVERY}) WHERE in_catalog AND user_id IS NOT NULL AND rating IS NOT NULL
"""

ENTITIES_AFTER_DELIVERY = f"""
WITH pairs AS ({POSITIVES_AFTER_DELIVERY})
SELECT 'user' AS kind, user_id AS entity_id, count(*) AS positives FROM pairs GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*) FROM pairs GROUP BY movie_id
"""
