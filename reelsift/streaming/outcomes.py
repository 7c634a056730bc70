"""Streaming attribution of clicks to search requests.

A click may arrive before its request or arbitrarily late, so a watermarked stream-stream join would drop some. Both
streams are persisted to tables instead, and each micro-batch recomputes the outcome of every affected request.
"""

from pyspark.sql import DataFrame

from reelsift.operators.merges import prefilter_by_keys
from reelsift.session import materialize, sql
from reelsift.sources.store import Store
from reelsift.sources.tables import Table
from reelsift.streaming.runner import BatchHandler

ATTRIBUTION_WINDOW_MINUTES = 30


def union_streams(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union requests and clicks; request rows have a null ``click_id``. Each source tracks its own offsets."""
    return requests.select("query_id", "user_id", "asked_at").unionByName(
        clicks, allowMissingColumns=True
    )


def compute_search_outcomes(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each request's click count, play count and first clicked movie within the attribution window.

    ``clicks`` must already be deduplicated.
    """
    return sql(
        f"""
        SELECT query_id, user_id, coalesce(clicks, 0) AS click_count, coalesce(plays, 0) AS play_count, first_movie_id
        FROM $requests
        LEFT JOIN (
            SELECT query_id, count(*) AS clicks, count_if(action = 'play') AS plays,
                   min_by(movie_id, struct(clicked_at, click_id)) AS first_movie_id
            FROM $clicks JOIN $requests USING (query_id)
            WHERE clicked_at BETWEEN asked_at AND asked_at + INTERVAL {ATTRIBUTION_WINDOW_MINUTES} MINUTES
            GROUP BY query_id
        ) USING (query_id)
        """,
        requests=requests,
        clicks=clicks,
    )


def make_outcome_handler(store: Store) -> BatchHandler:
    """Build a handler that updates ``search_outcomes`` from ``union_streams`` micro-batches."""
    requests = store["asked_requests"]
    clicks = store["received_clicks"]
    outcomes = store["search_outcomes"]
    outcomes.create_if_absent()

    def process_batch(events: DataFrame, tag: str) -> None:
        affected_ids = materialize(events.select("query_id").distinct())

        def upsert_and_read(table: Table, condition: str) -> DataFrame:
            columns = [column.split()[0] for column in table.schema.split(", ")]
            table.upsert(events.filter(condition).select(columns).distinct(), tag)
            return prefilter_by_keys(
                table.read(affected_ids), affected_ids, ["query_id"]
            )

        requests_df = upsert_and_read(requests, "click_id IS NULL").join(
            affected_ids, "query_id", "left_semi"
        )
        outcomes.upsert(
            compute_search_outcomes(
                requests_df, upsert_and_read(clicks, "click_id IS NOT NULL")
            ),
            tag,
        )

    return process_batch
