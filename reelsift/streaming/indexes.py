"""Incremental search index updates from streams of catalog lines, rating events and signal patches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsift.jobs.indexing import change_indexes
from reelsift.operators import records
from reelsift.operators.index_changes import winning_writes
from reelsift.sources.inputs import INPUT_SCHEMAS
from reelsift.sources.store import Store
from reelsift.streaming.runner import BatchHandler, start

SOURCES = ("movie_lines", "rating_feed", "signal_patches")


def union_streams(
    movie_lines: DataFrame, rating_feed: DataFrame, signal_patches: DataFrame
) -> DataFrame:
    """Union the streams with a ``source`` column so the indexes have a single writer. Each tracks its own offsets."""
    lines, feed, patches = (
        stream.selectExpr("*", f"'{name}' AS source")
        for name, stream in zip(SOURCES, (movie_lines, rating_feed, signal_patches))
    )
    return lines.unionByName(feed, allowMissingColumns=True).unionByName(
        patches, allowMissingColumns=True
    )


def make_index_update_handler(store: Store) -> BatchHandler:
    """Build a handler that indexes each ``union_streams`` micro-batch, ignoring duplicates and stale updates."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        lines, feed, patches = (batch.filter(f"source = '{name}'") for name in SOURCES)
        movies = records.latest_movies(
            records.parse_movie_lines(lines.select("line_no", "file_name", "raw_line"))
        )
        change_indexes(store, tag, movies, winning_writes(feed, patches))

    return process_batch


def start_indexing_stream(
    store: Store, input_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start indexing Parquet files from ``input_dir``, which has one subdirectory per entry in ``SOURCES``."""
    streams = (
        store.spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
            f"{input_dir}/{name}"
        )
        for name in SOURCES
    )
    return start(
        store,
        "indexes",
        union_streams(*streams),
        make_index_update_handler(store),
        trigger_interval,
    )
