"""DuckDB SQL reference implementations of the exact taste queries, over views named after the input tables."""

from reelsift.plans.features_sql import LABELS
from reelsift.plans.loading_sql import CATALOG, CURRENT_RATINGS, RATINGS_INDEX


def genre_means_sql(ratings: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS rank,
               count(*) AS rating_count, avg(rating) AS mean_rating
        FROM (
            SELECT user_id, rating, unnest(list_distinct(genres)) AS genre
            FROM ({ratings}) JOIN ({CATALOG}) USING (movie_id)
        )
        GROUP BY user_id, genre
    ) WHERE rank <= 10
    """


def profile_vectors_sql(ratings: str) -> str:
    return f"""
    SELECT user_id, [coalesce(means[list_position(genres, label)], 0) FOR label IN labels] AS profile, genre_count
    FROM (
        SELECT user_id, list(genre ORDER BY rank) AS genres, list(mean_rating ORDER BY rank) AS means,
               count(*)::INT AS genre_count, ({LABELS}) AS labels
        FROM ({genre_means_sql(ratings)}) GROUP BY user_id
    )
    """


GENRE_MEANS = genre_means_sql(CURRENT_RATINGS)

PROFILE_VECTORS = profile_vectors_sql(CURRENT_RATINGS)

COHORTS = f"SELECT user_id, genre AS cohort FROM ({GENRE_MEANS}) WHERE rank = 1"

COHORT_PAGES = f"""
SELECT cohort, page_no, list(user_id ORDER BY user_id) AS user_ids, cohort_size
FROM (
    SELECT *, (row_number() OVER (PARTITION BY cohort ORDER BY user_id) + 999) // 1000 AS page_no,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM ({COHORTS})
)
GROUP BY cohort, page_no, cohort_size
"""

COHORT_MOVIE_MEANS = f"""
SELECT * FROM (
    SELECT cohort, movie_id, row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, movie_id)::INT AS rank,
           count(*) AS rating_count, avg(rating) AS cluster_mean
    FROM ({CURRENT_RATINGS}) JOIN ({COHORTS}) USING (user_id) GROUP BY cohort, movie_id
) WHERE rank <= 1000
"""

_MEMBER_MOVIES = f"""
SELECT user_id, movie_id, title, cluster_mean, rating_count
FROM ({COHORTS}) JOIN ({COHORT_MOVIE_MEANS}) USING (cohort) JOIN movies USING (movie_id)
"""

INDEX_WITH_COHORT_MEANS = f"""
SELECT user_id, movie_id, coalesce(i.title, p.title) AS title, rating, cluster_mean,
       CASE WHEN cluster_mean IS NULL THEN 'kept' WHEN indexed THEN 'updated' ELSE 'added' END AS outcome
FROM (SELECT *, true AS indexed FROM ({RATINGS_INDEX})) i FULL JOIN ({_MEMBER_MOVIES}) p USING (user_id, movie_id)
"""

COHORT_RECOMMENDATIONS = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(cluster_mean, 6) DESC, rating_count DESC, movie_id)::INT
       AS rank, movie_id, cluster_mean, rating_count
FROM ({_MEMBER_MOVIES}) ANTI JOIN ({CURRENT_RATINGS}) USING (user_id, movie_id) QUALIFY rank <= 10
"""
