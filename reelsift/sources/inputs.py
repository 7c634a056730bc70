"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.text import split_genres
from reelsift.session import tune

LINE_SCHEMA = "line_no bigint, file_name string, raw_line string"

INPUT_SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_lines": LINE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, received_at timestamp"
    ),
    "signal_patches": "patch_id bigint, user_id bigint, movie_id bigint, field_name string, field_value double",
    "search_requests": "query_id bigint, query_text string, user_id bigint, asked_at timestamp",
    "search_clicks": "click_id bigint, query_id bigint, movie_id bigint, action string, clicked_at timestamp",
    "saved_searches": "search_id bigint, query_text string, user_id bigint",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its schema from ``INPUT_SCHEMAS``."""
    tune(spark)
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``movies`` table with ``genres`` split into an array, as all operators expect."""
    movies = read_input(spark, data_dir, "movies")
    return movies.selectExpr("movie_id", "title", f"{split_genres('genres')} AS genres")


def check_input(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Validate an input table's schema, raising ``ValueError`` if a column is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{table_name}.parquet").dtypes)
    expected_fields = (
        column.split() for column in INPUT_SCHEMAS[table_name].split(", ")
    )
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_fields
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise ValueError(f"Table {table_name}: " + "; ".join(errors))
