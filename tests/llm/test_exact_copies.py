import hashlib

from reelsift.llm import queries, queries_sql
from reelsift.llm.exact_copies import find_exact_duplicates
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
)

LONG_TEXT = generate_text(30_000, 1)


def test_exact_copy_groups_match_reference_sql(spark):
    result_df = queries.exact_copy_groups(spark, get_data_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert_same_rows(
        collect_tuples(result_df),
        query_duckdb(get_data_dir("sf0.01"), queries_sql.EXACT_COPY_GROUPS),
    )


def test_normalizes_only_ascii_whitespace_and_hashes_only_duplicate_candidates(spark):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a  b",
        "A b",
        None,
        "",
        LONG_TEXT + "x",
        LONG_TEXT + "y",
        LONG_TEXT + "x",
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, "a b"), (None, "")])
    rows = {row.doc_id: row for row in find_exact_duplicates(docs_df).collect()}
    assert [rows[doc_id].keep_id for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
        8,
    ]
    assert [rows[doc_id].group_size for doc_id in range(len(texts))] == [
        3,
        3,
        3,
        1,
        1,
        1,
        2,
        2,
        2,
        1,
        2,
    ]
    assert sorted(
        doc_id for doc_id, row in rows.items() if row.text_sha256 is None
    ) == [3, 4, 5]
    assert (
        rows[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()
        and rows[0].kept
        and not rows[1].kept
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
