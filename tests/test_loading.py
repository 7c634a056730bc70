import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelsift.jobs import loading
from reelsift.plans import loading as plans
from reelsift.plans import loading_sql
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, query_duckdb, collect_tuples

BAD_MOVIE, BAD_RATING = (None,) * 3, (None,) * 4

# All of these lines, including the malformed ones, are synthetic test data.
MOVIE_LINES = {
    '1,"Life, A ""Bug\'s""",Comedy|| Drama': (
        "ok",
        1,
        'Life, A "Bug\'s"',
        ["Comedy", "", " Drama"],
    ),
    " 12.0 , back\\slash ,": ("ok", 12, " back\\slash ", None),
    '-3,"",""': ("ok", -3, None, None),
    '4,"Never closed,Drama': ("bad_shape", *BAD_MOVIE),
    '5,Inner "quote",Drama': ("bad_shape", *BAD_MOVIE),
    "6,Two fields": ("bad_shape", *BAD_MOVIE),
    "x,Four,fields,": ("bad_shape", *BAD_MOVIE),
    ",No id,Drama": ("bad_value", *BAD_MOVIE),
    "9223372036854775808,Too large,Drama": ("bad_value", *BAD_MOVIE),
}
RATING_LINES = {
    '7.0,"9007199254740993.0", 4.5 ,100': ("ok", 7, 9007199254740993, 4.5, 100),
    ",1,NaN,": ("ok", None, 1, None, None),
    "0,1,-10,-5": ("ok", 0, 1, -10.0, -5),
    "1,,4,100": ("bad_value", *BAD_RATING),
    '1,2,"3,5",100': ("bad_value", *BAD_RATING),
    "1,2,3,2025-01-09": ("bad_value", *BAD_RATING),
    "1,2,3,5,100": ("bad_shape", *BAD_RATING),
}


def test_csv_load_follows_file_order_and_is_idempotent(store, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'movieId,title,genres\r\n1,"One, The",A|B\r\n2,Two,C\r\nbroken\r\n'
    )
    (tmp_path / "ratings_1.csv").write_text(
        "userId,movieId,rating,timestamp\n5,1,1.0,10\n5,9,2.0,11\n"
    )
    (tmp_path / "ratings_2.csv").write_text(
        "userId,movieId,rating,timestamp\n5,1,4.0,9\n5,1,five,12\n"
    )
    for _ in range(2):
        loading.load_csv_files(store, str(tmp_path))
        assert_same_rows(
            collect_tuples(store["ratings_index"].read()),
            [
                (5, 1, "One, The", ["A", "B"], 4.0, 9, None, None),
                (5, 9, None, None, 2.0, 11, None, None),
                (None, 2, "Two", ["C"], None, None, None, None),
            ],
        )
        assert store["movies"].read().count() == 2
        assert collect_tuples(store["rejected_movie_lines"].read()) == [
            (4, "movies.csv", "broken", "bad_shape")
        ]
        assert collect_tuples(store["rejected_rating_lines"].read()) == [
            (6, "ratings_2.csv", "5,1,five,12", "bad_value")
        ]


def test_schema_mismatch_fails_load_before_writing(store, tmp_path):
    pq.write_table(
        pa.table({"movie_id": ["1"], "title": ["One"]}), tmp_path / "movies.parquet"
    )
    with pytest.raises(
        ValueError,
        match="movie_id should be bigint but is string; genres .* is missing",
    ):
        loading.load_history(store, str(tmp_path))
    assert not store["movies"].exists()


def test_exported_index_documents_round_trip(spark, data_dir):
    fields = [
        "userId",
        "movieId",
        "title",
        "genres",
        "rating",
        "timestamp",
        "median",
        "predicted_rating",
    ]
    expected = {
        (f"nan{row[1]}" if row[0] is None else f"{row[0]}.0{row[1]}", *row[:2]): {
            field: value for field, value in zip(fields, row) if value is not None
        }
        for row in query_duckdb(data_dir, loading_sql.PATCHED_INDEX)
    }
    exported = collect_tuples(plans.export_index_documents(spark, data_dir))
    assert len({row[0] for row in exported}) == len(exported)
    assert {row[:3]: json.loads(row[3]) for row in exported} == expected
