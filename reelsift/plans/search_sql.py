"""DuckDB SQL reference implementations of the search queries, over views named after the input tables.

These compare all pairs of terms and score every row, so they are only suitable for small tables.
"""

from reelsift.plans.loading_sql import CATALOG, PATCHED_INDEX, RATINGS_INDEX
from reelsift.plans.reports_sql import GENRE_BUCKET


def tokenize_sql(text: str) -> str:
    pattern = r"(?:\p{L}+(?:[''.:]\p{L}+)*|\p{N}+(?:[''.,]\p{N}+)*|_)+"
    return f"coalesce(regexp_extract_all(lower({text}), '{pattern}'), [])"


def title_terms_sql(documents: str) -> str:
    """Return SQL for ``tf``, ``dl`` and the title's document count, per distinct title and term."""
    return f"""
    SELECT title, copies, term, count(*) AS tf, dl
    FROM (
        SELECT title, copies, unnest({tokenize_sql("title")}) AS term, len({tokenize_sql("title")}) AS dl
        FROM (SELECT title, count(*) AS copies FROM ({documents}) GROUP BY title)
    ) GROUP BY ALL
    """


def term_statistics_sql(documents: str) -> str:
    doc_lengths = (
        f"(SELECT len({tokenize_sql('title')}) AS dl FROM ({documents})) WHERE dl > 0"
    )
    return f"""
    SELECT term, sum(copies)::BIGINT AS df, sum(copies * tf)::BIGINT AS total_tf,
           (SELECT count(*) FROM {doc_lengths}) AS doc_count, (SELECT avg(dl) FROM {doc_lengths}) AS avgdl
    FROM ({title_terms_sql(documents)}) GROUP BY term
    """


def fuzzy_matches_sql(query_terms: str, index_terms: str) -> str:
    """Return SQL for the (query term, index term) pairs within the maximum edit distance.

    DuckDB computes edit distance on bytes, so each pair is first remapped to a single-byte alphabet. Its
    Damerau-Levenshtein also allows an insertion between transposed characters, which the last predicate excludes.
    """

    def to_single_byte_sql(column: str) -> str:
        remapped_chars = f"[chr(list_position(letters, c)) FOR c IN regexp_extract_all({column}, '(?s).')]"
        return f"if(strlen(spelling) = length(spelling), {column}, array_to_string({remapped_chars}, ''))"

    return f"""
    SELECT query_term, term, distance::INT AS distance,
           1 - distance / least(length(query_term), length(term)) AS similarity
    FROM (
        SELECT *, query_term || term AS spelling, list_distinct(query_letters || term_letters) AS letters,
               {to_single_byte_sql("query_term")} AS a, {to_single_byte_sql("term")} AS b, damerau_levenshtein(a, b) AS distance,
               if(length(a) > length(b), a, b) AS longer, if(length(a) > length(b), b, a) AS shorter
        FROM (
            SELECT DISTINCT query_term, regexp_extract_all(query_term, '(?s).') AS query_letters,
                   CASE WHEN length(query_term) < 3 THEN 0 WHEN length(query_term) < 6 THEN 1 ELSE 2 END AS allowed
            FROM ({query_terms})
        )
        JOIN (SELECT DISTINCT term, regexp_extract_all(term, '(?s).') AS term_letters FROM ({index_terms}))
            ON length(term) BETWEEN length(query_term) - allowed AND length(query_term) + allowed
    )
    WHERE distance <= allowed AND CASE WHEN distance = 2 AND length(a) <> length(b) AND levenshtein(a, b) = 3
        THEN 1 IN [
            levenshtein(longer[:i - 1] || longer[i + 1] || longer[i] || longer[i + 2:], shorter)
            FOR i IN range(1, length(longer))
        ] ELSE true END
    """


def _term_expansions_sql(query_terms: str, index_terms: str) -> str:
    return f"""
    SELECT query_term, term, row_number() OVER (PARTITION BY query_term ORDER BY similarity DESC, term)::INT AS rank,
           distance, similarity
    FROM ({fuzzy_matches_sql(query_terms, index_terms)}) QUALIFY rank <= 50
    """


def query_terms_sql(requests: str) -> str:
    return f"SELECT query_id, unnest({tokenize_sql('query_text')}) AS query_term FROM ({requests})"


def _text_scores_sql(query_terms: str, documents: str) -> str:
    """Return SQL for the ``query_id``, ``title`` and BM25 ``text_score`` of every match."""
    return f"""
    WITH statistics AS MATERIALIZED ({term_statistics_sql(documents)})
    SELECT query_id, title, sum(
        similarity * ln(1 + (doc_count - top_df + 0.5) / (top_df + 0.5))
        * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS text_score
    FROM ({query_terms})
    JOIN (
        SELECT *, max(df) OVER (PARTITION BY query_term) AS top_df
        FROM ({_term_expansions_sql(query_terms, "FROM statistics")}) JOIN statistics USING (term)
    ) USING (query_term)
    JOIN ({title_terms_sql(documents)}) USING (term)
    GROUP BY query_id, title
    """


def _ranked_movies_sql(query_terms: str, catalog: str = CATALOG) -> str:
    return f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(text_score, 6) DESC, movie_id)::INT
           AS rank, movie_id, title, text_score AS score
    FROM ({_text_scores_sql(query_terms, catalog)}) JOIN ({catalog}) USING (title)
    """


def _matching_rows_sql(requests: str, index: str) -> str:
    """Return SQL for each matching index row, with its three weighted signals and a flag for the user's own rows."""
    return f"""
    WITH indexed AS MATERIALIZED ({index})
    SELECT query_id, title, text_score, coalesce(i.user_id = r.user_id, false) AS own,
           30 * coalesce(rating, 1) AS s1, 20 * coalesce(cluster_mean, 1) AS s2,
           25 * coalesce(predicted_rating, 1) AS s3, s1 + s2 + s3 AS s
    FROM ({_text_scores_sql(query_terms_sql(requests), "FROM indexed")})
    JOIN ({requests}) r USING (query_id) JOIN indexed i USING (title)
    """


def _ranked_titles_sql(index: str, requests: str = "search_requests") -> str:
    """Return SQL that scores and ranks matching titles in both average and sum mode, for requests with a user ID."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(averaged, 6) DESC, title)::INT AS averaged_rank,
           row_number() OVER (PARTITION BY query_id ORDER BY round(summed, 6) DESC, title)::INT AS summed_rank
    FROM (
        SELECT query_id, title, avg(5 * text_score * if(own, (50 + s) / 53, s / 3)) AS averaged,
               avg(5 * text_score * if(own, 50 + s, s)) AS summed, count(*) AS index_rows
        FROM ({_matching_rows_sql(f"FROM {requests} WHERE user_id IS NOT NULL", index)}) GROUP BY query_id, title
    )
    """


def personalized_titles_sql(index: str) -> str:
    return f"""
    SELECT query_id, averaged_rank AS rank, title, averaged AS score
    FROM ({_ranked_titles_sql(index)}) WHERE averaged_rank <= 20
    """


def score_breakdown_sql(index: str) -> str:
    return f"""
    SELECT *, 5 * text_score * (user_share + rating_share + cluster_share + prediction_share) AS score
    FROM (
        SELECT query_id AS search_id, title, count(*) AS doc_count, count(*) FILTER (own) AS own_count,
               any_value(text_score) AS text_score, avg(if(own, 50, 0) / divisor) AS user_share,
               avg(s1 / divisor) AS rating_share, avg(s2 / divisor) AS cluster_share,
               avg(s3 / divisor) AS prediction_share
        FROM (SELECT *, if(own, 53, 3) AS divisor FROM ({_matching_rows_sql(SAVED_SEARCHES, index)}))
        GROUP BY query_id, title
    )
    """


def result_pages(requests: str, catalog: str, index: str) -> str:
    whole_text_terms = "SELECT query_id, lower(query_text) AS query_term FROM asked WHERE user_id IS NULL"
    return f"""
    WITH asked AS MATERIALIZED ({requests}), catalogued AS MATERIALIZED ({catalog})
    SELECT query_id, coalesce(rank, 0) AS rank, if(user_id IS NULL, 'plain', 'personalized') AS search_mode,
           movie_id, title, score, coalesce(hits, 0)::BIGINT AS total_hits
    FROM asked LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY query_id) AS hits
        FROM ({_ranked_movies_sql(whole_text_terms, "FROM catalogued")}) QUALIFY rank <= 10
        UNION ALL
        SELECT query_id, averaged_rank, NULL, title, averaged, sum(index_rows) OVER (PARTITION BY query_id)
        FROM ({_ranked_titles_sql(index, "asked")}) QUALIFY averaged_rank <= 20
    ) USING (query_id)
    """


SAVED_SEARCHES = "SELECT search_id AS query_id, query_text, user_id FROM saved_searches"

TITLE_TOKENS = f"SELECT movie_id, {tokenize_sql('title')} AS tokens, len(tokens) AS token_count FROM movies"

TITLE_POSTINGS = f"""
SELECT term, movie_id, tf, dl, count(*) OVER (PARTITION BY term) AS df
FROM movies JOIN ({title_terms_sql(CATALOG)}) USING (title)
"""

CORPUS_STATISTICS = f"""
SELECT *, ln(1 + (doc_count - df + 0.5) / (df + 0.5)) AS idf
FROM (
    SELECT 'movies' AS corpus, * FROM ({term_statistics_sql(CATALOG)})
    UNION ALL SELECT 'ratings', * FROM ({term_statistics_sql(RATINGS_INDEX)})
)
"""

TERM_EXPANSIONS = _term_expansions_sql(
    query_terms_sql("FROM search_requests"), title_terms_sql(CATALOG)
)

WHOLE_TEXT_MATCHES = _ranked_movies_sql(
    "SELECT query_id, lower(query_text) AS query_term FROM search_requests"
)

TOP_WHOLE_TEXT_MATCHES = f"SELECT * FROM ({WHOLE_TEXT_MATCHES}) WHERE rank <= 10"

TOP_WORD_MATCHES = f"SELECT * FROM ({_ranked_movies_sql(query_terms_sql('FROM search_requests'))}) WHERE rank <= 10"

SAVED_SEARCH_MATCHES = f"""
SELECT query_id AS search_id, movie_id, score AS text_score FROM ({_ranked_movies_sql(query_terms_sql(SAVED_SEARCHES))})
"""

GENRE_FACETS = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, genre)::INT AS rank, genre,
       count(*) AS doc_count, total_hits
FROM (
    SELECT search_id, total_hits, {GENRE_BUCKET} AS genre
    FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS total_hits FROM ({SAVED_SEARCH_MATCHES}))
    JOIN ({CATALOG}) USING (movie_id)
)
GROUP BY search_id, genre, total_hits QUALIFY rank <= 10
"""

SPELLING_SUGGESTIONS = f"""
SELECT query_id, string_agg(coalesce(term, query_term), ' ' ORDER BY place) AS suggestion,
       count(*) FILTER (term <> query_term) AS corrected,
       count(*) FILTER (query_term IS NOT NULL AND term IS NULL) AS unmatched
FROM search_requests
LEFT JOIN (
    SELECT query_id, unnest(words) AS query_term, generate_subscripts(words, 1) AS place
    FROM (SELECT query_id, {tokenize_sql("query_text")} AS words FROM search_requests)
) USING (query_id)
LEFT JOIN (
    SELECT query_term, term FROM ({TERM_EXPANSIONS}) JOIN ({term_statistics_sql(CATALOG)}) USING (term)
    QUALIFY row_number() OVER (PARTITION BY query_term ORDER BY similarity DESC, df DESC, term) = 1
) USING (query_term)
GROUP BY query_id
"""

ZERO_HIT_SEARCHES = f"""
SELECT lower(query_text) AS search_text, count(*) AS request_count, count(DISTINCT user_id) AS user_count,
       bool_or(query_id IN (SELECT query_id FROM ({TOP_WORD_MATCHES}))) AS word_search_finds
FROM search_requests
WHERE query_text IS NOT NULL AND query_id NOT IN (SELECT query_id FROM ({WHOLE_TEXT_MATCHES}))
GROUP BY 1
"""

PERSONALIZED_TITLES = personalized_titles_sql(PATCHED_INDEX)

SUMMED_PERSONALIZED_TITLES = f"""
SELECT query_id, summed_rank AS rank, title, summed AS score,
       CASE WHEN averaged_rank <= 20 THEN averaged_rank END AS default_rank
FROM ({_ranked_titles_sql(PATCHED_INDEX)}) WHERE summed_rank <= 20
"""

SCORE_BREAKDOWN = score_breakdown_sql(PATCHED_INDEX)

_COMBINED_REQUESTS = f"""
SELECT {{batch: 'requests', id: query_id}} AS query_id, query_text, user_id FROM search_requests
UNION ALL SELECT {{batch: 'saved', id: query_id}}, query_text, user_id FROM ({SAVED_SEARCHES})
"""

RESULT_PAGES = f"""
SELECT query_id.batch AS batch, query_id.id AS request_id, * EXCLUDE (query_id)
FROM ({result_pages(_COMBINED_REQUESTS, CATALOG, PATCHED_INDEX)})
"""

_INDEX_WITHOUT_REPEAT_RATERS = f"""
SELECT * FROM ({PATCHED_INDEX})
ANTI JOIN (SELECT user_id FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 10) USING (user_id)
"""

PAGES_WITHOUT_REPEAT_RATERS = result_pages(
    "FROM search_requests", CATALOG, _INDEX_WITHOUT_REPEAT_RATERS
)

SEARCH_QUALITY = f"""
WITH wanted AS (
    SELECT query_id, title, max(if(action = 'play', 2, 1)) AS gain,
           row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS place
    FROM search_clicks JOIN movies USING (movie_id) WHERE title IS NOT NULL GROUP BY query_id, title
), answers AS (
    SELECT query_id, 'plain' AS search_mode, title, rank FROM ({TOP_WHOLE_TEXT_MATCHES})
    UNION ALL SELECT query_id, 'words', title, rank FROM ({TOP_WORD_MATCHES})
    UNION ALL SELECT query_id, 'personalized', title, rank FROM ({PERSONALIZED_TITLES}) WHERE rank <= 10
)
SELECT query_id, search_mode, count(*) AS relevant, count(rank) AS found, coalesce(1 / min(rank), 0) AS reciprocal_rank,
       coalesce(sum(gain / log2(rank + 1)), 0) / sum(gain / log2(place + 1)) FILTER (place <= 10) AS ndcg
FROM (SELECT query_id, user_id, unnest(['plain', 'words', 'personalized']) AS search_mode FROM search_requests)
JOIN wanted USING (query_id)
LEFT JOIN (SELECT * REPLACE (min(rank) AS rank) FROM answers GROUP BY ALL) USING (query_id, search_mode, title)
WHERE user_id IS NOT NULL OR search_mode <> 'personalized'
GROUP BY query_id, search_mode
"""
