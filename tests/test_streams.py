"""Tests for restarting streaming queries after a mid-batch failure, with out-of-order input."""

import functools
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from reelsift.session import create_small_df
from reelsift.sources import tables
from reelsift.streaming import deliveries, requests
from tests.helpers import assert_same_rows, query_duckdb, collect_tuples


def test_csv_files_are_ingested_exactly_once_across_restarts(
    store, tmp_path, fail_once
):
    store["movies"].replace_with([(1, "Storm", None)])
    (input_dir := tmp_path / "arriving").mkdir()
    (input_dir / "monday.csv").write_text(
        "userId,movieId,rating,timestamp\n5,1,4.5,100\nnot a rating\n"
    )
    (input_dir / "notes.txt").write_text("7,1,1.0,100\n")
    deliveries.watch_rating_files(store, str(input_dir)).awaitTermination()
    (input_dir / "tuesday.csv").write_text("6,2,3.0,200\n")
    fail_once("rating_log", "rating_files-1")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        deliveries.watch_rating_files(store, str(input_dir)).awaitTermination()
    deliveries.watch_rating_files(store, str(input_dir)).awaitTermination()
    expected = [
        (2, "monday.csv", 5, 1, 4.5, 100, "Storm", True),
        (1, "tuesday.csv", 6, 2, 3.0, 200, None, False),
    ]
    assert_same_rows(collect_tuples(store["rating_log"].read()), expected)
    assert collect_tuples(store["rating_log_rejects"].read()) == [
        (3, "monday.csv", "not a rating", "bad_shape")
    ]
