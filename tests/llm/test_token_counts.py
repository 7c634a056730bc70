import numpy as np
import pytest

from reelsift.llm import token_counts
from tests.helpers import assert_same_rows, collect_tuples

SEPARATOR_TOKEN_ID = 258

# File name -> (document lengths, number of tokens after the last separator).
FILES = {
    "short ones.bin": ([0, 0, 3, 1, 0, 7, 8, 2] * 5, 0),
    "spanning.bin": ([100, 5, 61, 7], 0),
    "open-100%.bin": ([7], 40),
    "no-separator.bin": ([], 8),
    "empty.bin": ([], 0),
}


@pytest.mark.parametrize(
    ("id_type", "block_tokens", "mount"),
    [
        ("<u2", 8, None),
        (">u4", 3, None),
        ("<u2", 1 << 20, None),
        ("<u2", 5, "viewfs://only-spark/tokens"),
    ],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, settings, id_type, block_tokens, mount
):
    settings({"fs.viewfs.mounttable.only-spark.link./tokens": tmp_path.as_uri()})
    monkeypatch.setattr(token_counts, "STRETCH_BLOCKS", 3)
    if mount:
        monkeypatch.setattr(token_counts, "SEEKABLE_SCHEMES", ("hdfs", "s3"))
    expected = []
    for name, (lengths, trailing_tokens) in FILES.items():
        ids = []
        for ordinal, length in enumerate([*lengths, trailing_tokens]):
            terminated = ordinal < len(lengths)
            if terminated or length:
                expected.append((name, ordinal, len(ids), length, terminated))
            # A read misaligned by one byte would decode these IDs as the separator.
            ids += [513] * length + [SEPARATOR_TOKEN_ID] * terminated
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x02" * bool(trailing_tokens)
        )
    counts_df = token_counts.count_tokens(
        spark, mount or str(tmp_path), SEPARATOR_TOKEN_ID, id_type, block_tokens
    )
    assert_same_rows(
        collect_tuples(
            counts_df.selectExpr("substring_index(path, '/', -1)", "* EXCEPT (path)")
        ),
        expected,
    )


@pytest.mark.parametrize("name", ["", "/one.bin", "/*.bin"])
def test_single_viewfs_file_is_split_across_partitions(spark, tmp_path, settings, name):
    settings({f"fs.viewfs.mounttable.m{len(name)}.link./tokens": tmp_path.as_uri()})
    (tmp_path / "one.bin").write_bytes(
        np.array([7, 8, SEPARATOR_TOKEN_ID] * 200, "<u2").tobytes()
    )
    path = f"viewfs://m{len(name)}/tokens{name}"
    blocks_df = token_counts._blocks(spark, path, 2, 10).selectExpr(
        "spark_partition_id()", "data"
    )
    partition_ids, data = map(set, zip(*collect_tuples(blocks_df)))
    assert len(partition_ids) > 1 and data == {None}
    assert (
        collect_tuples(
            token_counts.count_tokens(
                spark, path, SEPARATOR_TOKEN_ID, block_tokens=10
            ).select("n_tokens")
        )
        == [(2,)] * 200
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        token_counts.count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect()
        == []
    )
