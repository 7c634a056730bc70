"""Micro-batch handlers that write exactly one reply per incoming search request."""

from pyspark.sql import DataFrame

from reelsift.jobs.indexing import update_search_indexes
from reelsift.jobs.lookup import StoredIndex
from reelsift.operators import search
from reelsift.sources.store import Store
from reelsift.streaming.runner import BatchHandler


def make_plain_search_handler(store: Store) -> BatchHandler:
    """Build a handler that serves anonymous requests from the stored indexes and appends to ``title_replies``."""
    store["title_replies"].create_if_absent()

    def process_batch(requests: DataFrame, tag: str) -> None:
        matches = StoredIndex(store).match_titles(requests.filter("user_id IS NULL"))
        store["title_replies"].append(search.replies(*matches), tag)

    return process_batch


def make_personalized_search_handler(store: Store) -> BatchHandler:
    """Update the search indexes, then build a handler that serves requests with a ``user_id``.

    Replies are appended to ``personalized_replies``.
    """
    update_search_indexes(store)
    store["personalized_replies"].create_if_absent()
    index = StoredIndex(store)

    def process_batch(requests: DataFrame, tag: str) -> None:
        nonlocal index
        index = index.refreshed()
        replies = index.match_rows(requests.filter("user_id IS NOT NULL")).replies()
        store["personalized_replies"].append(replies, tag)

    return process_batch
