"""Queries that index titles and serve search requests."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.relevance import SIGNALS, Blend
from reelsift.functions.text import tokenize
from reelsift.jobs import indexing, searching
from reelsift.operators import postings, search
from reelsift.operators.fuzzy import expand_terms
from reelsift.operators.personalized import PersonalizedSearch, TitleCorpus
from reelsift.operators.postings import TextIndex, build_movie_documents
from reelsift.operators.ratings import find_repeat_raters
from reelsift.plans import datasets
from reelsift.session import materialize, sql
from reelsift.sources.inputs import read_catalog, read_input
from reelsift.sources.store import Store


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_requests")


def _build_indexed_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    signals = datasets.patched_index(spark, data_dir).select(
        "user_id", "movie_id", *SIGNALS
    )
    indexing.build_indexes(store, read_catalog(spark, data_dir), materialize(signals))
    return store


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_searches").withColumnRenamed(
        "search_id", "query_id"
    )


def _build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        postings.vocabulary(
            postings.postings(build_movie_documents(read_catalog(spark, data_dir)))
        )
    )


def _build_searchable_index(spark: SparkSession, data_dir: str) -> DataFrame:
    index_df = datasets.patched_index(spark, data_dir).selectExpr(
        "user_id", "title", *SIGNALS
    )
    return Store.scratch(spark)["ratings_index"].replace(index_df)


def analyze_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into the lowercase tokens used by all search modes."""
    tokenized = read_catalog(spark, data_dir).selectExpr(
        "movie_id", f"{tokenize('title')} AS tokens"
    )
    return tokenized.selectExpr("*", "bigint(size(tokens)) AS token_count")


def build_title_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted title index, and return each posting with its term's document frequency."""
    store = Store.scratch(spark)
    indexing.build_indexes(store, read_catalog(spark, data_dir))
    postings_df = store["postings"].read().join(store["vocabulary"].read(), "term")
    return postings_df.selectExpr("term", "doc_id AS movie_id", "tf", "dl", "df")


def corpus_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term statistics for the catalog and for the ratings index, where a title counts once per row."""
    documents = sql(
        """
        SELECT movie_id AS doc_id, title, coalesce(raters, 1) AS index_rows
        FROM $catalog
        LEFT JOIN (
            SELECT movie_id, count(*) AS raters FROM (SELECT DISTINCT user_id, movie_id FROM $ratings) GROUP BY movie_id
        ) USING (movie_id)
        """,
        catalog=read_catalog(spark, data_dir),
        ratings=read_input(spark, data_dir, "ratings"),
    )
    postings_df = materialize(postings.postings(documents))
    movie_stats, rating_stats = (
        TextIndex.of_postings(postings_df, weight_expr)
        .statistics()
        .selectExpr(f"'{corpus}' AS corpus", "*")
        for corpus, weight_expr in [("movies", "1"), ("ratings", "index_rows")]
    )
    return movie_stats.unionByName(rating_stats)


def expand_fuzzy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each query term to the 50 most similar title terms within its maximum edit distance."""
    query_terms = _read_requests(spark, data_dir).selectExpr(
        f"explode({tokenize('query_text')}) AS query_term"
    )
    expansions = expand_terms(
        query_terms, _build_vocabulary(spark, data_dir).selectExpr("term")
    )
    return expansions.selectExpr("query_term", "term", "rank", "distance", "similarity")


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for each request, treating the whole query text as a single term."""
    return searching.search_titles(
        read_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for each request, matching each query token separately."""
    return searching.search_words(
        read_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def score_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie that matches a saved search, with its text relevance score."""
    index = TextIndex.build(build_movie_documents(read_catalog(spark, data_dir)))
    queries = search.Queries.word_by_word(index, _read_saved_searches(spark, data_dir))
    return search.find_matching_movies(index, queries).withColumnRenamed(
        "query_id", "search_id"
    )


def search_genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits of each saved search by genre, for faceted filtering."""
    catalog = read_catalog(spark, data_dir)
    index = TextIndex.build(build_movie_documents(catalog))
    queries = search.Queries.word_by_word(index, _read_saved_searches(spark, data_dir))
    return search.genre_facets(index, queries, catalog).withColumnRenamed(
        "query_id", "search_id"
    )


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each request, based on the title vocabulary."""
    return search.suggest_spellings(
        _build_vocabulary(spark, data_dir), _read_requests(spark, data_dir)
    )


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries with no hits in plain search, flagging those that tokenized search would match."""
    return search.find_zero_hit_queries(
        _build_vocabulary(spark, data_dir), _read_requests(spark, data_dir)
    )


def personalized_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 titles for each request with a user ID, blending text relevance with enriched index signals."""
    return searching.search_personalized(
        _build_searchable_index(spark, data_dir), _read_requests(spark, data_dir)
    )


def personalized_search_sum_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized search in sum mode, which boosts the user's own titles, and include the default-mode rank."""
    requests = _read_requests(spark, data_dir).filter("user_id IS NOT NULL")
    searcher = PersonalizedSearch(
        TitleCorpus.build(_build_searchable_index(spark, data_dir)), requests
    )
    return sql(
        """
        SELECT query_id, summed.rank, title, summed.score, usual.rank AS default_rank
        FROM $summed summed LEFT JOIN $usual usual USING (query_id, title)
        """,
        summed=searcher.top_titles(Blend(mode="sum")),
        usual=searcher.top_titles(),
    )


def explain_personalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the personalized score of each title matching a saved search into text and signal components."""
    corpus = TitleCorpus.build(_build_searchable_index(spark, data_dir))
    score_breakdown = PersonalizedSearch(
        corpus, _read_saved_searches(spark, data_dir)
    ).explain()
    return score_breakdown.withColumnRenamed("query_id", "search_id")


def tune_search_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the four personalized search weights so that previously clicked titles rank highest."""
    clicks = read_input(spark, data_dir, "search_clicks")
    return searching.tune_search(
        datasets.create_patched_store(spark, data_dir),
        _read_requests(spark, data_dir),
        clicks,
    )


def search_stored_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result pages for the requests and the saved searches, reusing the same stored indexes for both."""
    store = _build_indexed_store(spark, data_dir)

    def run_batch(batch_name: str, requests: DataFrame) -> DataFrame:
        pages = searching.result_pages(store.folder, requests).withColumnRenamed(
            "query_id", "request_id"
        )
        return pages.selectExpr(f"'{batch_name}' AS batch", "*")

    return run_batch("requests", _read_requests(spark, data_dir)).union(
        run_batch("saved", _read_saved_searches(spark, data_dir))
    )


def search_without_repeat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result pages after removing users who repeatedly rate the same movie from the stored indexes."""
    store = _build_indexed_store(spark, data_dir)
    indexing.remove_users(
        store, find_repeat_raters(read_input(spark, data_dir, "ratings"))
    )
    return searching.result_pages(store.folder, _read_requests(spark, data_dir))


def evaluate_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for plain, tokenized and personalized search against clicked or played titles."""
    clicks = read_input(spark, data_dir, "search_clicks")
    return searching.evaluate_search(
        datasets.create_patched_store(spark, data_dir),
        _read_requests(spark, data_dir),
        clicks,
    )
