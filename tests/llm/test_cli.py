import numpy as np

from reelsift.llm import cli
from tests.helpers import collect_tuples
from tests.llm.helpers import make_documents_df


def test_operator_writes_full_result(spark, tmp_path):
    make_documents_df(spark, [(1, "a b"), (2, "a\nb"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(["exact-copies", str(tmp_path), "--output", f"{tmp_path}/copies"])
    output_df = spark.read.parquet(f"{tmp_path}/copies").select("doc_id", "keep_id")
    assert sorted(collect_tuples(output_df)) == [(1, 1), (2, 1), (3, 3)]


def test_count_tokens_uses_separator_and_id_type_options(spark, tmp_path, capsys):
    np.array([5, 2, 70_000, 8, 70_000], "<u4").tofile(tmp_path / "tokens.bin")
    cli.main(
        ["count-tokens", str(tmp_path), "--separator", "70000", "--id-type", "<u4"]
    )
    rows = [
        line.replace(" ", "").split("|")[2:-1]
        for line in capsys.readouterr().out.splitlines()
        if "file:" in line
    ]
    assert sorted(rows) == [["0", "0", "2", "true"], ["1", "3", "1", "true"]]
