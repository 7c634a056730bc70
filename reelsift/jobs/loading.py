"""Jobs that load the catalogue and the ratings index from historical Parquet data or CSV deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import records
from reelsift.operators.ratings import ratings_index
from reelsift.session import materialize
from reelsift.sources.csv_files import read_plain_lines
from reelsift.sources.inputs import check_input, read_catalog, read_input
from reelsift.sources.paths import glob_paths
from reelsift.sources.store import Store

LineReader = Callable[[SparkSession, list[str]], DataFrame]


def validate_movie_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Parse catalogue lines and overwrite ``rejected_movie_lines`` with this delivery's invalid records."""
    parsed = materialize(records.parse_movie_lines(lines))
    store["rejected_movie_lines"].replace(records.rejected(parsed))
    return parsed


def validate_rating_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Parse rating lines and overwrite ``rejected_rating_lines`` with this delivery's invalid records."""
    parsed = materialize(records.parse_rating_lines(lines))
    store["rejected_rating_lines"].replace(records.rejected(parsed))
    return parsed


def parse_and_validate_delivery(
    store: Store, movie_lines: DataFrame, rating_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Quarantine a delivery's invalid lines and return its catalogue and valid rating records."""
    catalog = records.latest_movies(validate_movie_lines(store, movie_lines)).drop(
        "line_no"
    )
    return catalog, records.accepted(validate_rating_lines(store, rating_lines))


def load_tables(
    store: Store, catalog: DataFrame, ratings: DataFrame, tag: str = ""
) -> DataFrame:
    """Overwrite ``movies`` and ``ratings_index``, and return the stored index."""
    stored_catalog = store["movies"].replace(catalog, tag)
    return store["ratings_index"].replace(ratings_index(stored_catalog, ratings), tag)


def load_history(store: Store, data_dir: str, tag: str = "") -> DataFrame:
    """Rebuild both tables from ``movies.parquet`` and ``ratings.parquet``, after checking their columns."""
    spark = store.spark
    check_input(spark, data_dir, "movies")
    check_input(spark, data_dir, "ratings")
    return load_tables(
        store,
        read_catalog(spark, data_dir),
        read_input(spark, data_dir, "ratings"),
        tag,
    )


def read_delivery_lines(
    spark: SparkSession, input_dir: str, read_lines: LineReader = read_plain_lines
) -> tuple[DataFrame, DataFrame]:
    """Read the lines of the files or directories matching ``movies*.csv`` and ``ratings*.csv`` in ``input_dir``."""

    def read_matching_files(prefix: str) -> DataFrame:
        paths = glob_paths(spark, f"{input_dir}/{prefix}*.{{csv,csv.gz}}")
        if not paths:
            raise FileNotFoundError(f"There is no {prefix}*.csv in {input_dir}")
        return read_lines(spark, paths)

    return read_matching_files("movies"), read_matching_files("ratings")


def load_csv_files(
    store: Store, input_dir: str, read_lines: LineReader = read_plain_lines
) -> DataFrame:
    """Rebuild ``movies`` and ``ratings_index`` from the CSV files that ``read_delivery_lines`` finds in ``input_dir``."""
    movie_lines, rating_lines = read_delivery_lines(store.spark, input_dir, read_lines)
    store["movies"].create_if_absent()
    store["ratings_index"].create_if_absent()
    return load_tables(
        store, *parse_and_validate_delivery(store, movie_lines, rating_lines)
    )


def append_movies(store: Store, movies: DataFrame, batch_name: str) -> None:
    """Append movies to ``movie_log``, tagged with their batch name. The table has no key, so duplicates are kept."""
    movie_log = store["movie_log"]
    movie_log.create_if_absent()
    movie_log.append(
        movies.selectExpr("movie_id", "title", "genres").withColumn(
            "batch", F.lit(batch_name)
        )
    )
