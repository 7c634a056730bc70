"""Fuzzy catalogue search for a batch of requests (``query_id``, ``query_text``).

Requests with the same terms are deduplicated under a shared ``text_id``, searched once, and joined back to the results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelsift.functions.relevance import inverse_document_frequency
from reelsift.functions.text import genre_buckets, join_words, lower_case, tokenize
from reelsift.operators.fuzzy import expand_terms, find_fuzzy_matches
from reelsift.operators.hit_counts import count_hits
from reelsift.operators.postings import TextIndex, build_movie_documents
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.retrieval import TermWeights, score_all_matches, top_k_matches
from reelsift.session import materialize, sql

PAGE_SIZE = 10

# SQL expressions for the two ways to derive a request's terms from its query text.
WHOLE_QUERY_TERMS = f"array_compact(array({lower_case('query_text')}))"
TOKENIZED_QUERY_TERMS = f"sort_array({tokenize('query_text')})"


@dataclass(frozen=True)
class Queries:
    """Requests keyed by ``text_id``, and the title term weights for each distinct query."""

    requests: DataFrame
    weights: TermWeights

    @classmethod
    def whole_texts(cls, index: TextIndex, requests: DataFrame) -> "Queries":
        """Treat each lower-cased query as one term, without splitting or trimming. Multi-word queries rarely match."""
        return cls.of_terms(index, requests, WHOLE_QUERY_TERMS)

    @classmethod
    def word_by_word(cls, index: TextIndex, requests: DataFrame) -> "Queries":
        """Tokenize each query, so that tokens match independently and their scores are summed."""
        return cls.of_terms(index, requests, TOKENIZED_QUERY_TERMS)

    @classmethod
    def of_terms(
        cls, index: TextIndex, requests: DataFrame, terms_expr: str
    ) -> "Queries":
        """Build queries from the terms that ``terms_expr`` produces. Reads only the index's vocabulary."""
        with_terms = requests.selectExpr("*", f"{terms_expr} AS terms")
        texts = materialize(
            sql(
                "SELECT terms, min(query_id) AS text_id FROM $termed GROUP BY terms",
                termed=with_terms,
            )
        )
        query_terms = texts.selectExpr("text_id", "explode(terms) AS query_term")
        # All expansions of a term share the highest document frequency, so a rare typo can't outrank the usual spelling.
        weights = sql(
            f"""
            SELECT text_id, term, sum(similarity * {inverse_document_frequency("shared_df", index.doc_count)}) AS weight,
                   first(list_length) AS list_length
            FROM $words
            JOIN (SELECT *, max(df) OVER (PARTITION BY query_term) AS shared_df FROM $expansions) USING (query_term)
            GROUP BY text_id, term
            """,
            words=query_terms,
            expansions=expand_terms(query_terms, index.vocabulary),
        )
        keyed_requests = sql(
            "SELECT * EXCEPT (terms) FROM $termed JOIN $texts USING (terms)",
            termed=with_terms,
            texts=texts,
        )
        return cls(keyed_requests, TermWeights.of(weights))

    def per_request(self, results: DataFrame) -> DataFrame:
        """Join ``results`` back to the requests on ``text_id``."""
        return self.requests.join(results, "text_id")


def search_top_movies(
    index: TextIndex, queries: Queries, catalog: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``k`` most relevant movies for each request."""
    return to_movie_results(
        queries,
        top_k_matches(queries.weights, index.impacts(), k),
        build_movie_documents(catalog),
    )


def to_movie_results(
    queries: Queries, top_matches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Convert each query's ``top_matches`` to per-request results, with titles from ``documents``."""
    with_titles = top_matches.join(documents.select("doc_id", "title"), "doc_id")
    return queries.per_request(with_titles).selectExpr(
        "query_id", "rank", "doc_id AS movie_id", "title", "score"
    )


def find_matching_movies(index: TextIndex, queries: Queries) -> DataFrame:
    """Return every movie that matches each request, with its ``text_score``."""
    hits = queries.per_request(score_all_matches(queries.weights, index.impacts()))
    return hits.selectExpr("query_id", "doc_id AS movie_id", "score AS text_score")


def replies(index: TextIndex, queries: Queries, k: int = PAGE_SIZE) -> DataFrame:
    """Return exactly one row per request, with its hit count and arrays of the top ``k`` movie ids and scores."""
    impacts = index.impacts()
    return sql(
        """
        SELECT query_id, coalesce(total_hits, 0) AS total_hits,
               coalesce(page.doc_id, array()) AS movie_ids, coalesce(page.score, array()) AS scores
        FROM $requests
        LEFT JOIN (
            SELECT *
            FROM (SELECT text_id, hits AS total_hits FROM $hits)
            JOIN (
                SELECT text_id, sort_array(collect_list(struct(rank, doc_id, score))) AS page
                FROM $best GROUP BY text_id
            ) USING (text_id)
        ) USING (text_id)
        """,
        requests=queries.requests,
        hits=count_hits(queries.weights, impacts),
        best=top_k_matches(queries.weights, impacts, k),
    )


def genre_facets(
    index: TextIndex, queries: Queries, catalog: DataFrame, size: int = 10
) -> DataFrame:
    """Return each request's top ``size`` genres by hit count, along with its ``total_hits``."""
    genre_counts = sql(
        f"""
        SELECT text_id, genre, count(*) AS doc_count,
               sum(count_if(place = 0)) OVER (PARTITION BY text_id) AS total_hits
        FROM $hits JOIN $catalog ON doc_id = movie_id
        LATERAL VIEW posexplode({genre_buckets("genres")}) AS place, genre
        GROUP BY text_id, genre
        """,
        hits=score_all_matches(queries.weights, index.impacts()),
        catalog=catalog,
    )
    facets = queries.per_request(
        top_n_per_group(genre_counts, "text_id", "doc_count DESC, genre", size)
    )
    return facets.selectExpr("query_id", "rank", "genre", "doc_count", "total_hits")


def suggest_spellings(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace each query token with the most similar title term, breaking ties by document frequency."""
    query_terms = requests.selectExpr(
        "query_id", f"posexplode_outer({tokenize('query_text')}) AS (place, query_term)"
    )
    expansions = expand_terms(query_terms, vocabulary)
    ordered_words_expr = "sort_array(collect_list(struct(place, coalesce(term, query_term) AS word))).word"
    return sql(
        f"""
        SELECT query_id, nullif({join_words(ordered_words_expr)}, '') AS suggestion,
               count_if(term != query_term) AS corrected, count(query_term) - count(term) AS unmatched
        FROM $words LEFT JOIN $best USING (query_term)
        GROUP BY query_id
        """,
        words=query_terms,
        best=top_n_per_group(
            expansions.drop("rank"), "query_term", "similarity DESC, df DESC, term", 1
        ),
    )


def find_zero_hit_queries(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the queries that have no hits as a single term, flagging those that would match if tokenized."""
    texts = sql(
        f"""
        SELECT {lower_case("query_text")} AS search_text, min(query_id) AS text_id, count(*) AS request_count,
               count(DISTINCT user_id) AS user_count
        FROM $requests WHERE query_text IS NOT NULL GROUP BY 1
        """,
        requests=requests,
    )
    texts = materialize(texts)
    query_terms = texts.selectExpr(
        "text_id",
        f"posexplode(array_prepend({tokenize('search_text')}, search_text)) AS (place, query_term)",
    )
    return sql(
        """
        SELECT search_text, request_count, user_count, first_match IS NOT NULL AS word_search_finds
        FROM $texts
        LEFT JOIN (
            SELECT text_id, min(place) AS first_match
            FROM $terms LEFT SEMI JOIN (SELECT DISTINCT query_term FROM $near) USING (query_term)
            GROUP BY text_id
        ) USING (text_id)
        WHERE first_match IS DISTINCT FROM 0
        """,
        texts=texts,
        terms=query_terms,
        near=find_fuzzy_matches(query_terms, vocabulary.selectExpr("term")),
    )


def match_saved_searches(searches: DataFrame, title_postings: DataFrame) -> DataFrame:
    """Reverse search: return the ``search_id``, ``doc_id`` pairs where a query token fuzzy-matches a title term."""
    query_terms = searches.selectExpr(
        "search_id", f"explode(array_distinct({tokenize('query_text')})) AS query_term"
    )
    return sql(
        """
        SELECT DISTINCT search_id, doc_id
        FROM $postings JOIN (SELECT DISTINCT search_id, term FROM $words JOIN $near USING (query_term)) USING (term)
        """,
        words=query_terms,
        near=find_fuzzy_matches(
            query_terms, title_postings.selectExpr("term").distinct()
        ),
        postings=title_postings,
    )
