"""DuckDB reference SQL for the loading queries, run against views named after the input tables."""

LATEST_RATINGS = """
SELECT user_id, movie_id, CASE WHEN isfinite(rating) THEN rating END AS rating, rated_at, line_no
FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
"""

CURRENT_RATINGS = (
    f"SELECT * FROM ({LATEST_RATINGS}) WHERE user_id IS NOT NULL AND rating IS NOT NULL"
)

POSITIVES = (
    f"SELECT * FROM ({CURRENT_RATINGS}) WHERE movie_id IN (SELECT movie_id FROM movies)"
)

CATALOG = "SELECT movie_id, title, string_split(genres, '|') AS genres FROM movies"

RATINGS_INDEX = f"""
SELECT user_id, movie_id, title, genres, rating, rated_at
FROM ({LATEST_RATINGS}) FULL JOIN ({CATALOG}) USING (movie_id)
"""


def _fields(table: str, header: str) -> str:
    """Build SQL that splits CSV lines into unquoted fields ``f1``, ``f2``, etc. ``shaped`` flags well-formed lines."""
    positions = range(1, header.count(",") + 2)
    pattern = "^" + ",".join('("(?:[^"]|"")*"|[^",]*)' for _ in positions) + "$"
    raw_fields = ", ".join(
        f"regexp_extract(raw_line, '{pattern}', {n}) AS q{n}" for n in positions
    )
    unquoted_fields = ", ".join(
        f"""if(q{n} LIKE '"%', replace(q{n}[2:-2], '""', '"'), q{n}) AS f{n}"""
        for n in positions
    )
    return f"""
    SELECT line_no, file_name, regexp_matches(raw_line, '{pattern}') AS shaped, {unquoted_fields}
    FROM (SELECT *, {raw_fields} FROM {table} WHERE raw_line <> '' AND raw_line <> '{header}')
    """


def _parse_integer(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, ' *-?[0-9]+(\.0)? *')
        THEN try_cast(split_part(trim({field}, ' '), '.', 1) AS BIGINT) END"""


MOVIE_LINES = f"""
SELECT line_no, status, CASE WHEN status = 'ok' THEN id END AS movie_id,
       CASE WHEN status = 'ok' THEN nullif(f2, '') END AS title,
       CASE WHEN status = 'ok' THEN string_split(nullif(f3, ''), '|') END AS genres
FROM (
    SELECT *, {_parse_integer("f1")} AS id,
           CASE WHEN NOT shaped THEN 'bad_shape' WHEN id IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM ({_fields("movie_lines", "movieId,title,genres")})
)
"""

RATING_LINES = rf"""
SELECT line_no, status, CASE WHEN status = 'ok' THEN u END AS user_id, CASE WHEN status = 'ok' THEN m END AS movie_id,
       CASE WHEN status = 'ok' THEN try_cast(nullif(trim(f3, ' '), 'NaN') AS DOUBLE) END AS rating,
       CASE WHEN status = 'ok' THEN t END AS rated_at
FROM (
    SELECT *, {_parse_integer("f1")} AS u, {_parse_integer("f2")} AS m, {_parse_integer("f4")} AS t,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN m IS NULL OR (u IS NULL AND trim(f1, ' ') <> '') OR (t IS NULL AND trim(f4, ' ') <> '')
                  OR NOT regexp_full_match(f3, ' *(NaN|-?[0-9]+(\.[0-9]+)?)? *') THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM ({_fields("rating_lines", "userId,movieId,rating,timestamp")})
)
"""

DELIVERED_MOVIES = f"""
SELECT movie_id, title, genres FROM ({MOVIE_LINES}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
"""

DELIVERED_INDEX = f"""
SELECT user_id, movie_id, title, genres, rating, rated_at
FROM (
    SELECT * FROM ({RATING_LINES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC) = 1
) FULL JOIN ({DELIVERED_MOVIES}) USING (movie_id)
"""

MOVIE_LOG = f"""
SELECT *, 'initial' AS batch FROM ({CATALOG})
UNION ALL SELECT movie_id, title, genres, 'delivery' FROM ({MOVIE_LINES}) WHERE status = 'ok'
"""

_LATEST_PATCHES = """
SELECT user_id, movie_id, max(value) FILTER (field_name = 'cluster_mean') AS cluster_mean,
       max(CASE WHEN value < 0 THEN 0 ELSE value END) FILTER (field_name = 'predicted_rating') AS predicted_rating
FROM (
    SELECT *, CASE WHEN isfinite(field_value) THEN field_value END AS value
    FROM signal_patches WHERE field_name IN ('cluster_mean', 'predicted_rating')
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, field_name ORDER BY patch_id DESC) = 1
)
GROUP BY user_id, movie_id
"""

UPDATED_INDEX = f"""
SELECT i.user_id, i.movie_id, rating, rated_at, cluster_mean, predicted_rating, p.movie_id IS NOT NULL AS patched
FROM ({RATINGS_INDEX}) i LEFT JOIN ({_LATEST_PATCHES}) p ON i.user_id = p.user_id AND i.movie_id = p.movie_id
"""

PATCHED_INDEX = f"""
SELECT user_id, movie_id, title, genres, rating, rated_at, cluster_mean, predicted_rating
FROM (
    SELECT * EXCLUDE (patched) FROM ({UPDATED_INDEX})
    UNION ALL BY NAME SELECT * FROM ({_LATEST_PATCHES}) ANTI JOIN ratings USING (user_id, movie_id)
) LEFT JOIN ({CATALOG}) USING (movie_id)
"""

_PAIR_JOIN_CONDITION = (
    "s.user_id IS NOT DISTINCT FROM d.user_id AND s.movie_id = d.movie_id"
)

RELOADED_INDEX = f"""
WITH stored AS ({PATCHED_INDEX}), delivered AS ({DELIVERED_INDEX})
SELECT *, 'kept' AS outcome FROM stored s WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE {_PAIR_JOIN_CONDITION})
UNION ALL
SELECT *, NULL, NULL, if(EXISTS (SELECT 1 FROM stored s WHERE {_PAIR_JOIN_CONDITION}), 'replaced', 'added') FROM delivered d
"""

INDEX_WITH_FEED_PAIRS = f"""
SELECT user_id, movie_id, title, rating, rated_at, false AS inserted FROM ({RATINGS_INDEX})
UNION ALL
SELECT user_id, movie_id, title, CASE WHEN isfinite(rating) THEN rating END, rated_at, true
FROM (SELECT * FROM rating_feed ANTI JOIN ratings USING (user_id, movie_id)) LEFT JOIN movies USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_id) = 1
"""

CATALOG_CHANGES = f"""
SELECT i.user_id, d.movie_id, d.title, d.genres, i.rating, if(i.movie_id IS NULL, 'added', 'updated') AS outcome
FROM ({DELIVERED_MOVIES}) d LEFT JOIN ({RATINGS_INDEX}) i ON d.movie_id = i.movie_id
WHERE i.movie_id IS NULL OR i.title IS DISTINCT FROM d.title OR i.genres IS DISTINCT FROM d.genres
"""

CATALOG_AFTER_DELIVERY = f"""
FROM ({DELIVERED_MOVIES}) UNION ALL FROM ({CATALOG}) ANTI JOIN ({DELIVERED_MOVIES}) USING (movie_id)
"""

INDEX_AFTER_DELIVERY = f"""
SELECT user_id, movie_id, title, genres, rating, rated_at, cluster_mean, predicted_rating,
       c.movie_id IS NOT NULL AS in_catalog
FROM (
    SELECT user_id, movie_id, rating, rated_at, cluster_mean, predicted_rating
    FROM (FROM ({PATCHED_INDEX}) UNION ALL BY NAME FROM ({RATING_LINES}) WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_no DESC NULLS LAST) = 1
) FULL JOIN ({CATALOG_AFTER_DELIVERY}) c USING (movie_id)
"""
