import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelsift.cli import main
from tests import six_movies


def write_csv(path, header, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header.split(","), *rows])


def test_csv_files_can_be_loaded_enriched_searched_and_exported(
    spark, tmp_path, capsys
):
    write_csv(tmp_path / "movies.csv", "movieId,title,genres", six_movies.MOVIES)
    write_csv(
        tmp_path / "ratings.csv",
        "userId,movieId,rating,timestamp",
        [(*row, 0) for row in six_movies.RATINGS],
    )
    store_dir = str(tmp_path / "store")
    main(["load-csv", store_dir, str(tmp_path)])
    main(["add-cluster-means", store_dir, "--clusters", "2"])
    main(["search", store_dir, "Blow-Up", "--user", "0"])
    assert "Blow-Up (1966)" in capsys.readouterr().out
    main(["export", store_dir, str(tmp_path / "documents")])
    assert spark.read.text(str(tmp_path / "documents")).count() == 14


def test_publishes_standalone_indexes_and_ingests_new_files(
    spark, six_dir, tmp_path, capsys
):
    store_dir, index_dir, landing_dir = (
        str(tmp_path / name) for name in ("store", "indexes", "arriving")
    )
    main(["load", store_dir, six_dir])
    main(["index", store_dir, index_dir])
    for source in ("movie_lines", "rating_feed", "signal_patches"):
        (tmp_path / "arriving" / source).mkdir(parents=True)
    movie_lines = pa.table(
        {
            "line_no": [1],
            "file_name": ["movies.csv"],
            "raw_line": ["9,Storm Front (2020),Drama"],
        }
    )
    pq.write_table(movie_lines, f"{landing_dir}/movie_lines/monday.parquet")
    main(["follow", index_dir, landing_dir])
    main(["search", index_dir, "fornt"])
    assert "Storm Front (2020)" in capsys.readouterr().out


def test_missing_files_and_tables_exit_with_descriptive_errors(spark, tmp_path):
    with pytest.raises(SystemExit, match=r"no movies\*.csv"):
        main(["load-csv", str(tmp_path / "store"), str(tmp_path)])
    with pytest.raises(SystemExit, match="No table has been written"):
        main(["search", str(tmp_path / "store"), "story"])


def test_lists_named_queries_and_writes_query_output(spark, six_dir, tmp_path, capsys):
    main(["list"])
    assert "\nshared_titles: " in capsys.readouterr().out
    main(["query", "shared_titles", six_dir, "--output", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["movie_ids"].to_pylist() == [[3, 4]]
