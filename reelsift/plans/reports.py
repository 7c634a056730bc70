"""Data quality checks, summary reports and approximate statistics for the catalogue and ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.text import genre_buckets
from reelsift.operators import reports, sketches
from reelsift.operators.ordering import forward_fill
from reelsift.operators.ratings import (
    latest_ratings,
    outer_join_ratings,
    with_movie_metadata,
)
from reelsift.plans import datasets
from reelsift.sources.inputs import read_catalog, read_input


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue and history rows with each data quality issue that affects loading, training or search."""
    return reports.run_data_quality_checks(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )


def lookup_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index rows of users who sent a personalised search request."""
    ratings = read_input(spark, data_dir, "ratings")
    requests = read_input(spark, data_dir, "search_requests")
    rows = with_movie_metadata(
        latest_ratings(reports.filter_by_users(ratings, requests)),
        read_catalog(spark, data_dir),
    )
    return rows.selectExpr("user_id", "movie_id", "title", "rating", "rated_at")


def forward_fill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join movies with rating records and forward-fill missing values, matching legacy loader behaviour."""
    joined = outer_join_ratings(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )
    rows = joined.selectExpr(
        "movie_id",
        "line_no",
        "title",
        "user_id",
        "nanvl(rating, NULL) AS rating",
        "rated_at",
    )
    return forward_fill(
        rows, ["movie_id", "line_no"], ["title", "user_id", "rating", "rated_at"]
    )


def union_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate ratings from the history and the live feed, tracking each record's source."""
    ratings = read_input(spark, data_dir, "ratings")
    feed = read_input(spark, data_dir, "rating_feed")
    return reports.deduplicate_rating_facts(ratings, feed)


def join_ratings_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to movies on title, so that movies with the same title share their ratings."""
    return reports.ratings_by_title(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles, which personalised search collapses into one result, with their rating statistics."""
    return reports.shared_titles(
        read_catalog(spark, data_dir), datasets.current_ratings(spark, data_dir)
    )


def top_genre_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by index row count."""
    buckets = reports.top_buckets(
        datasets.initial_index(spark, data_dir), genre_buckets("genres")
    )
    return buckets.withColumnRenamed("bucket", "genre")


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-rated titles per genre, with their mean ratings."""
    return reports.top_titles_per_genre(
        read_catalog(spark, data_dir), datasets.current_ratings(spark, data_dir)
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, mean and exact median."""
    return reports.summarize_ratings(
        read_catalog(spark, data_dir), datasets.current_ratings(spark, data_dir)
    )


def rank_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictions in the signal patches in descending order, with movie titles."""
    return reports.rank_predictions(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "signal_patches")
    )


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each search signal in the enriched index, per genre."""
    return reports.signal_coverage(datasets.patched_index(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per genre, to size an enrichment job before running it."""
    return sketches.distinct_raters(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.1% of all rating records: popular movies, shared accounts and rating spam."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "ratings"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the three search signals, to help tune their weights."""
    return sketches.signal_quantiles(datasets.patched_index(spark, data_dir))
