"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

import duckdb

from reelsift.llm.corpus import SCHEMAS
from reelsift.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count length score size block row start end offset sequence_id seed item kept secrets licenses".split()


def get_data_dir(scale):
    """Return the shared test data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()


def with_conflicting_columns(df):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows):
    """Build a multi-partition corpus DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(
        create_small_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    )


def words(count, seed):
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_text(count, seed):
    return " ".join(words(count, seed))
