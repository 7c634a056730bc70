"""Micro-batch handlers for streams of incoming CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsift.jobs.indexing import change_indexes
from reelsift.operators import postings, records
from reelsift.operators.ranking import earliest_per_key
from reelsift.operators.search import match_saved_searches
from reelsift.session import materialize, sql
from reelsift.sources.csv_files import number_lines, watch_plain_files
from reelsift.sources.store import Store
from reelsift.streaming.runner import BatchHandler, start


def make_rating_line_handler(store: Store, catalog: DataFrame) -> BatchHandler:
    """Build a handler that appends valid ratings, with titles, to ``rating_log``.

    Invalid lines go to ``rating_log_rejects``.
    """
    store["rating_log"].create_if_absent()

    def process_batch(lines: DataFrame, tag: str) -> None:
        parsed_df = materialize(records.parse_rating_lines(lines))
        enriched_df = sql(
            """
            SELECT r.*, title, m.movie_id IS NOT NULL AS known_movie
            FROM $ratings r LEFT JOIN $catalog m ON r.movie_id = m.movie_id
            """,
            ratings=records.accepted(parsed_df),
            catalog=catalog,
        )
        store["rating_log_rejects"].append(records.rejected(parsed_df), tag)
        store["rating_log"].append(enriched_df, tag)

    return process_batch


def watch_rating_files(
    store: Store,
    input_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest rating CSV files from ``input_dir``, joined to the stored titles. ``line_no`` restarts in each batch."""
    handler = make_rating_line_handler(store, store["movies"].read())
    stream = watch_plain_files(store.spark, input_dir, files_per_batch)
    return start(
        store,
        "rating_files",
        stream,
        lambda lines, tag: handler(number_lines(lines), tag),
        trigger_interval,
    )


def make_title_index_handler(store: Store) -> BatchHandler:
    """Build a handler that updates the search indexes from catalog lines.

    Lines may arrive out of order; the one with the highest ``line_no`` for each movie takes precedence.
    """
    return lambda lines, tag: change_indexes(
        store, tag, movies=records.latest_movies(records.parse_movie_lines(lines))
    )


def make_search_alert_handler(
    store: Store, searches: DataFrame, catalog: DataFrame
) -> BatchHandler:
    """Build a handler that upserts into ``alerts`` the earliest matching line per saved search and new movie.

    A movie is new if it is not in ``catalog``.
    """
    alerts = store["alerts"]
    alerts.create_if_absent()

    def process_batch(lines: DataFrame, tag: str) -> None:
        new_df = materialize(
            records.accepted(records.parse_movie_lines(lines)).join(
                catalog, "movie_id", "left_anti"
            )
        )
        matches_df = sql(
            "SELECT search_id, movie_id, line_no, title FROM $matches JOIN $new ON doc_id = line_no",
            matches=match_saved_searches(
                searches,
                postings.postings(new_df.selectExpr("line_no AS doc_id", "title")),
            ),
            new=new_df,
        )
        updates_df = sql(
            """
            SELECT * FROM $firsts f
            LEFT ANTI JOIN $alerts a ON f.search_id = a.search_id AND f.movie_id = a.movie_id AND f.line_no >= a.line_no
            """,
            firsts=earliest_per_key(matches_df, alerts.keys, "line_no"),
            alerts=alerts.read(new_df),
        )
        alerts.upsert(updates_df, tag)

    return process_batch
