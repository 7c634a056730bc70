"""Shared pytest fixtures, including the Spark session and test data directories."""

import os
from collections import Counter, defaultdict

import pytest

from reelsift import session
from reelsift.operators import factorization
from reelsift.sources import tables
from reelsift.sources.store import Store
from reelsift.sources.tables import Table
from tests import odd_rows, six_movies
from tests.helpers import collect_tuples, write_tables

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    spark_session = session.build_session("reelsift-tests", "local[*]", SPARK_SETTINGS)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


def _get_data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Dataset of about 1,200 movies and users, plus edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        odd_rows.ROWS,
        on_top_of=_get_data_dir("sf0.01"),
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    """Dataset of about 120 movies and users, plus edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        odd_rows.ROWS,
        on_top_of=_get_data_dir("sf0.001"),
    )


@pytest.fixture(scope="session")
def large_dir():
    """Dataset of about 12,000 movies and users."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def six_dir(tmp_path_factory):
    """Dataset of six movies and four users, small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("tables"), six_movies.ROWS)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that injects a mid-write failure into a table's next write with a given tag suffix."""
    original_store, pending_faults = Table._store, []

    def store_or_fail(table, rows, commit):
        matching_faults = [
            f
            for f in pending_faults
            if table.path.endswith(f"/{f[0]}") and commit.tag.endswith(f[1])
        ]
        if matching_faults:
            pending_faults.remove(matching_faults[0])
            failing_df = table.spark.range(1).selectExpr(
                "string(raise_error('stopped for the test')) AS broken"
            )
            rows = rows.unionByName(failing_df, allowMissingColumns=True)
        original_store(table, rows, commit)

    monkeypatch.setattr(Table, "_store", store_or_fail)
    yield lambda table_name, tag_suffix="": pending_faults.append(
        (table_name, tag_suffix)
    )
    assert not pending_faults


@pytest.fixture
def reads(monkeypatch):
    """Return a function that runs a callable and counts the rows it reads, by table and file."""
    scan, scans = Table._scan, []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, *args: scans.append((table, scan(table, *args))) or scans[-1][1],
    )

    def count_rows_read(action):
        scans.clear()
        action()
        source_dfs = (
            df.selectExpr(f"'{os.path.basename(table.path)}'", "input_file_name()")
            for table, df in scans
        )
        row_counts = defaultdict(Counter)
        for df in source_dfs:
            for table_name, file in collect_tuples(df):
                row_counts[table_name][file] += 1
        return row_counts

    return count_rows_read


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def query_store(store, monkeypatch):
    """Patch ``Store.scratch`` so that named queries write their tables to the test's store."""
    monkeypatch.setattr(Store, "scratch", lambda _: store)
    return store


@pytest.fixture
def settings(spark):
    """Return a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cut_into(monkeypatch):
    """Return a function that forces the trainer to use a given number of column blocks and at least as many cells."""
    original_init = factorization.Factorization.__init__

    def force_block_count(num_blocks):
        def patched_init(matrix, *args, **kwargs):
            original_init(matrix, *args, **kwargs)
            matrix.cell_pairs = (
                matrix.cell_pairs * matrix.cells // max(num_blocks, matrix.cells)
            )
            matrix.column_blocks, matrix.cells = num_blocks, max(
                num_blocks, matrix.cells
            )

        monkeypatch.setattr(factorization.Factorization, "__init__", patched_init)

    return force_block_count
