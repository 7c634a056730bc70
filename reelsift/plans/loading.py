"""Queries that load, update and export the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.jobs import loading, maintenance
from reelsift.operators import records
from reelsift.plans import datasets
from reelsift.sources import csv_files, documents
from reelsift.sources.inputs import read_catalog, read_input
from reelsift.sources.store import Store


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered movie line into a typed record, or report why it was quarantined."""
    parsed = loading.validate_movie_lines(
        Store.scratch(spark), read_input(spark, data_dir, "movie_lines")
    )
    return parsed.drop("file_name", "raw_line")


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered rating line into a typed record, or report why it was quarantined."""
    parsed = loading.validate_rating_lines(
        Store.scratch(spark), read_input(spark, data_dir, "rating_lines")
    )
    return parsed.drop("file_name", "raw_line")


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's CSV files and return the ratings index, keeping the latest valid record per key."""
    store = Store.scratch(spark)
    delivery_dir = store.path("delivery")
    csv_files.write_numbered_lines(
        read_input(spark, data_dir, "movie_lines"), f"{delivery_dir}/movies.csv"
    )
    csv_files.write_numbered_lines(
        read_input(spark, data_dir, "rating_lines"), f"{delivery_dir}/ratings.csv"
    )
    return loading.load_csv_files(store, delivery_dir, csv_files.read_numbered_lines)


def build_ratings_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ratings index from the history, including unrated movies and ratings of unknown movies."""
    return loading.load_history(Store.scratch(spark), data_dir)


def append_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalogue and then all valid delivered records to the movie log, without deduplicating."""
    store = Store.scratch(spark)
    valid_movies = records.accepted(
        records.parse_movie_lines(read_input(spark, data_dir, "movie_lines"))
    )
    loading.append_movies(store, read_catalog(spark, data_dir), "initial")
    loading.append_movies(store, valid_movies, "delivery")
    return store["movie_log"].read()


def reload_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the enriched index as whole rows, marking each row as replaced, added or kept."""
    return maintenance.reload(
        datasets.create_patched_store(spark, data_dir),
        *datasets.read_delivery(spark, data_dir),
    )


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery to both the catalogue and the enriched index, and return the index."""
    store = datasets.create_patched_store(spark, data_dir)
    index = maintenance.apply_delivery(store, *datasets.read_delivery(spark, data_dir))
    catalog_ids = store["movies"].read().selectExpr("movie_id", "true AS known")
    return index.join(catalog_ids, "movie_id", "left").selectExpr(
        *index.columns, "known IS NOT NULL AS in_catalog"
    )


def update_existing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply signal patches to existing index rows only, and return the index."""
    store = datasets.create_loaded_store(spark, data_dir)
    index = maintenance.update_signals(
        store, read_input(spark, data_dir, "signal_patches")
    )
    return index.selectExpr(
        "* EXCEPT (title, genres, outcome)", "outcome = 'updated' AS patched"
    )


def insert_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new user-movie pairs from the live feed into the index, and return the index."""
    store = datasets.create_loaded_store(spark, data_dir)
    index = maintenance.insert_pairs(store, read_input(spark, data_dir, "rating_feed"))
    return index.selectExpr(
        "user_id",
        "movie_id",
        "title",
        "rating",
        "rated_at",
        "outcome = 'added' AS inserted",
    )


def upsert_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert signal patches into the index field by field, leaving ratings unchanged."""
    store = datasets.create_loaded_store(spark, data_dir)
    return maintenance.upsert_signals(
        store, read_input(spark, data_dir, "signal_patches")
    ).drop("outcome")


def propagate_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery's corrected and new movies, and return the updated or inserted index rows."""
    store = datasets.create_loaded_store(spark, data_dir)
    changes = maintenance.apply_catalog_changes(
        store, datasets.delivered_movies(spark, data_dir)
    )
    return changes.selectExpr(
        "user_id", "movie_id", "title", "genres", "rating", "outcome"
    )


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched index as keyed JSON documents and read them back."""
    output_dir = Store.scratch(spark).path("documents")
    documents.write_documents(datasets.patched_index(spark, data_dir), output_dir)
    return documents.read_documents(spark, output_dir)
