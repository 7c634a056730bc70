"""DuckDB reference SQL for the exact feature queries, run against views named after the input tables."""

from reelsift.plans.loading_sql import CATALOG, CATALOG_AFTER_DELIVERY

LABELS = f"SELECT list(label ORDER BY label) FROM (SELECT DISTINCT unnest(genres) AS label FROM ({CATALOG}))"

GENRE_COUNTS = f"""
SELECT movie_id, [coalesce(len([g FOR g IN genres IF g = label]), 0)::DOUBLE FOR label IN labels] AS genre_counts
FROM (SELECT *, coalesce(({LABELS}), []) AS labels FROM ({CATALOG}))
"""

WORD_COUNTS = """
SELECT word, count(*) AS occurrences, count(DISTINCT movie_id) AS movie_count
FROM (SELECT movie_id, unnest(string_split(title, ' ')) AS word FROM movies) GROUP BY word
"""

EXTENDED_VOCABULARY = f"""
WITH known AS ({WORD_COUNTS}), placed AS (
    SELECT movie_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT movie_id, string_split(title, ' ') AS words FROM ({CATALOG_AFTER_DELIVERY}))
), beside_known AS (
    SELECT a.word FROM placed a JOIN placed b ON a.movie_id = b.movie_id AND abs(a.place - b.place) <= 5
    WHERE b.word IN (SELECT word FROM known)
)
SELECT word, occurrences, false AS induced FROM known
UNION ALL
SELECT word, count(*), true FROM placed SEMI JOIN beside_known USING (word) ANTI JOIN known USING (word) GROUP BY word
"""
