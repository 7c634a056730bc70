"""Base datasets shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.jobs.loading import load_tables
from reelsift.operators import profiles, ratings, records
from reelsift.session import materialize
from reelsift.sources.inputs import read_catalog, read_input
from reelsift.sources.store import Store


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating for each user-movie pair."""
    return ratings.current_ratings(read_input(spark, data_dir, "ratings"))


def positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current ratings of catalogue movies. Any rating, however low, counts as positive implicit feedback."""
    return ratings.filter_in_catalog(
        current_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )


def user_profiles(
    spark: SparkSession, data_dir: str, labels: list[str] | None = None
) -> DataFrame:
    """Build and materialise each user's genre profile. ``labels`` defaults to all genres in the catalogue."""
    catalog = read_catalog(spark, data_dir)
    genre_means = profiles.compute_genre_means(
        current_ratings(spark, data_dir), catalog
    )
    return materialize(
        profiles.build_profile_vectors(
            genre_means, labels or profiles.collect_genre_labels(catalog)
        )
    )


def newcomer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings of new users, who appear only in the live feed."""
    return ratings.new_user_ratings(
        read_input(spark, data_dir, "rating_feed"),
        read_input(spark, data_dir, "ratings"),
    )


def read_delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the delivery's raw movie and rating CSV lines."""
    return read_input(spark, data_dir, "movie_lines"), read_input(
        spark, data_dir, "rating_lines"
    )


def delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each movie in the delivery."""
    return records.latest_movies(
        records.parse_movie_lines(read_input(spark, data_dir, "movie_lines"))
    )


def initial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings index as of the initial load."""
    return ratings.ratings_index(
        read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )


def patched_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings index with all signal patches merged in.

    Titles and genres are joined last so that the merge shuffles only numeric columns.
    """
    catalog = read_catalog(spark, data_dir)
    index = initial_index(spark, data_dir).drop("title", "genres")
    patches = ratings.latest_patches(read_input(spark, data_dir, "signal_patches"))
    merged = index.join(
        patches.selectExpr(*ratings.PAIR_KEY, *ratings.DERIVED_SIGNALS),
        list(ratings.PAIR_KEY),
        "full",
    )
    return ratings.with_movie_metadata(merged, catalog)


def create_loaded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store containing the catalogue and the initial ratings index."""
    store = Store.scratch(spark)
    load_tables(
        store, read_catalog(spark, data_dir), read_input(spark, data_dir, "ratings")
    )
    return store


def create_patched_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store containing the catalogue and the ratings index with all signal patches applied."""
    store = Store.scratch(spark)
    store["movies"].replace(read_catalog(spark, data_dir))
    store["ratings_index"].replace(patched_index(spark, data_dir))
    return store
