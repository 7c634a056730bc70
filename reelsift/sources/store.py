"""Schemas, keys and locations of the tables that the jobs maintain under one root directory."""

from pyspark.sql import SparkSession

from reelsift.session import new_scratch_path, tune
from reelsift.sources.bundles import MOVIE_BUNDLE_SPEC, USER_BUNDLE_SPEC
from reelsift.sources.inputs import INPUT_SCHEMAS, LINE_SCHEMA
from reelsift.sources.tables import Table

_MOVIE_SCHEMA = "movie_id bigint, title string, genres array<string>"
_USER_MOVIE_SCHEMA = "user_id bigint, movie_id bigint"
_RATING_SCHEMA = f"{_USER_MOVIE_SCHEMA}, rating double, rated_at bigint"
_SIGNAL_SUMS_TYPE = "struct<magnitude: int, doc_count: bigint, rating: double, cluster_mean: double, predicted_rating: double>"
_VERSIONED_VALUE_TYPE = "struct<time: bigint, id: bigint, value: double>"

SCHEMAS = {
    # Ingestion
    "movies": _MOVIE_SCHEMA,
    "movie_log": f"{_MOVIE_SCHEMA}, batch string",
    "ratings_index": (
        f"user_id bigint, {_MOVIE_SCHEMA}, rating double, rated_at bigint, cluster_mean double, predicted_rating double"
    ),
    "rejected_movie_lines": f"{LINE_SCHEMA}, status string",
    "rejected_rating_lines": f"{LINE_SCHEMA}, status string",
    # Search
    "documents": f"doc_id bigint, title string, line_no bigint, listed boolean, row_count bigint, sums array<{_SIGNAL_SUMS_TYPE}>",
    "postings": "term string, doc_id bigint, tf bigint, dl bigint",
    "vocabulary": "term string, df bigint, total_tf bigint, row_df bigint",
    "spellings": "key bigint, term string",
    "user_signals": f"{_USER_MOVIE_SCHEMA}, rating {_VERSIONED_VALUE_TYPE}, cluster_mean {_VERSIONED_VALUE_TYPE}, predicted_rating {_VERSIONED_VALUE_TYPE}",
    "corpus_totals": (
        "doc_count bigint, token_count bigint, row_count bigint, row_token_count bigint, versions map<string, int>,"
        " built_from string"
    ),
    "search_weights": "weight_name string, tuned_value double",
    "saved_search_scores": (
        "search_id bigint, title string, rank int, doc_count bigint, own_count bigint, text_score double,"
        " user_share double, rating_share double, cluster_share double, prediction_share double, score double"
    ),
    "saved_search_answers": "search_id bigint, rank int, title string, score double",
    "answers": "query_id bigint, rank int, search_mode string, title string, score double",
    # Taste clusters
    "genre_labels": "position int, label string",
    "profiles": "user_id bigint, profile array<double>, genre_count int",
    "centers": "cluster int, center array<double>, labels array<string>",
    "assignments": "user_id bigint, cluster int",
    "cluster_means": "cluster int, movie_id bigint, cluster_mean double",
    # Features and recommenders
    "word_vectors": "word string, occurrences bigint, vector array<double>",
    "item_features": (
        "movie_id bigint, title_vector array<double>, genre_counts array<double>, features array<double>,"
        " item_key string"
    ),
    "ranker_epochs": "side int, id bigint, vector array<float>",
    "user_factors": "user_id bigint, positives bigint, factors array<double>",
    "newcomer_factors": "user_id bigint, positives bigint, factors array<double>",
    "movie_factors": "movie_id bigint, positives bigint, factors array<double>",
    "content_model": "kind string, entity_id bigint, factors array<double>",
    "star_model": "kind string, entity_id bigint, factors array<double>, offset double",
    "recommendations": "user_id bigint, rank int, movie_id bigint, score double",
    "judged_lists": "recommender string, user_id bigint, rank int, movie_id bigint",
    "metrics": "job string, metric string, value double",
    # Streams
    "rating_log": f"line_no bigint, file_name string, {_RATING_SCHEMA}, title string, known_movie boolean",
    "rating_log_rejects": f"{LINE_SCHEMA}, status string",
    "index_events": f"{_RATING_SCHEMA}, event_id bigint",
    "profile_events": f"{_RATING_SCHEMA}, event_id bigint",
    "starting_ratings": f"{_USER_MOVIE_SCHEMA}, rating double",
    "genre_means": "user_id bigint, genre string, rank int, rating_count bigint, mean_rating double",
    "center_tallies": "cluster int, center array<double>, size bigint, cost double, fitted_cost double, changes bigint",
    "asked_requests": "query_id bigint, user_id bigint, asked_at timestamp",
    "received_clicks": INPUT_SCHEMAS["search_clicks"],
    "search_outcomes": "query_id bigint, user_id bigint, click_count bigint, play_count bigint, first_movie_id bigint",
    "title_replies": "query_id bigint, total_hits bigint, movie_ids array<bigint>, scores array<double>",
    "personalized_replies": "query_id bigint, user_id bigint, titles array<string>, scores array<double>",
    "alerts": "search_id bigint, movie_id bigint, line_no bigint, title string",
    "counted_events": "day_start bigint, event_id bigint, movie_id bigint, rating double",
    "daily_counts": "day_start bigint, movie_id bigint, event_count bigint, rating_sum double",
    "daily_top_movies": (
        "day_start bigint, rank int, movie_id bigint, title string, event_count bigint, mean_rating double"
    ),
}

# Upsert keys. A key is not necessarily unique: it may match several rows, such as all postings of one title.
PRIMARY_KEYS = {
    "movies": ("movie_id",),
    "ratings_index": ("user_id", "movie_id"),
    "documents": ("doc_id",),
    "postings": ("term", "doc_id"),
    "vocabulary": ("term",),
    "spellings": ("key", "term"),
    "user_signals": ("user_id", "movie_id"),
    "profiles": ("user_id",),
    "user_factors": ("user_id",),
    "newcomer_factors": ("user_id",),
    "recommendations": ("user_id",),
    "index_events": ("user_id", "movie_id"),
    "profile_events": ("user_id", "movie_id"),
    "genre_means": ("user_id",),
    "alerts": ("movie_id", "search_id"),
    "starting_ratings": ("user_id", "movie_id"),
    "asked_requests": ("query_id",),
    "received_clicks": ("query_id", "click_id"),
    "search_outcomes": ("query_id",),
    "daily_top_movies": ("day_start",),
}

# Bundle specs for the tables that enrichment populates with rows for unrated user-movie pairs.
BUNDLE_SPECS = {"ratings_index": MOVIE_BUNDLE_SPEC, "user_signals": USER_BUNDLE_SPEC}


class Store:
    """A directory of tables, accessed as ``store["ratings_index"].read()``. ``locations`` overrides table paths."""

    def __init__(
        self, spark: SparkSession, folder: str, locations: dict[str, str] | None = None
    ):
        tune(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.locations = locations or {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}")

    def __getitem__(self, name: str) -> Table:
        return Table(
            self.spark,
            self.path(name),
            SCHEMAS[name],
            PRIMARY_KEYS.get(name, ()),
            BUNDLE_SPECS.get(name),
        )
