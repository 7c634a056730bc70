"""Helpers for building small test tables and comparing results."""

import contextlib
import io
import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reelsift.sources.inputs import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir, rows, on_top_of=None):
    """Write all input tables to ``output_dir``, appending ``rows`` to the data in directory ``on_top_of`` if given."""
    for name, ddl in INPUT_SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(", "))
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])],
            schema,
        )
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet").cast(schema), table]
            )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def to_ids_and_matrix(rows):
    """Convert (id, vector, ...) rows to a sorted id array and the corresponding matrix of vectors."""
    sorted_rows = sorted(rows, key=lambda row: row[0])
    return np.array([row[0] for row in sorted_rows]), np.array(
        [row[1] for row in sorted_rows]
    )


def collect_tuples(df):
    """Collect the rows of a DataFrame as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_shuffle_metrics(df):
    """Execute ``df`` and return the column names, row count and size in bytes of each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            metrics = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
            shuffles.append((set(node.schema().fieldNames()), *metrics))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""
    return sum(
        row_count
        for columns, row_count, _ in collect_shuffle_metrics(df)
        if column in columns
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def duckdb_relation(data_dir, query):
    """Return the DuckDB relation for a query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the input tables in ``data_dir`` and return its rows."""
    return duckdb_relation(data_dir, query).fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _count_rows(rows):
    return Counter(
        tuple([tuple(value) if type(value) is list else value for value in row])
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _count_rows(actual), _count_rows(expected)
    for left, right in zip(
        *(
            sorted(diff.elements(), key=_sort_key)
            for diff in (actual - expected, expected - actual)
        )
    ):
        assert _values_match(left, right), f"{left} != {right}"


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = duckdb_relation(data_dir, query)
    types = [str(dtype) for dtype in expected.types]
    types = [
        (
            f"array<{_SPARK_TYPES[dtype[:-2]]}>"
            if dtype.endswith("[]")
            else _SPARK_TYPES[dtype]
        )
        for dtype in types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {list(zip(expected.columns, types))}"
    assert_same_rows(collect_tuples(df), expected.fetchall())
