import numpy as np
import pyarrow as pa
import pytest

from reelsift.llm import batches, corpus
from reelsift.llm.words import hash_ngrams, split_on_punctuation
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples
from tests.llm.helpers import make_documents_df


def test_deduplicate_by_id_drops_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, "b"),
        (2, "a"),
        (3, None),
        (3, None),
        (None, "c"),
        (4, "d"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = corpus.deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df.select("doc_id", "text")),
        [(1, "a"), (2, "b"), (3, None), (4, "d")],
    )


def test_undersized_id_filter_has_no_false_negatives_and_uses_broadcast_join(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MOST_ID_FILTER_BYTES", 4096)
    docs_df = spark.range(-160_000, 160_000).selectExpr(
        "id * 1000003 AS doc_id", "string(id) AS text"
    )
    target_df = docs_df.filter("doc_id % 97 = 0")
    filtered_df = corpus.prefilter_by_ids(docs_df, target_df)
    assert (
        target_df.exceptAll(filtered_df).isEmpty()
        and 0.05 < filtered_df.count() / docs_df.count() < 0.2
    )
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)


@pytest.mark.parametrize("count", [0, 1000, 300_000])
def test_id_filter_false_positive_rate_stays_bounded_as_id_count_grows(spark, count):
    docs_df = spark.range(count + 20_000).selectExpr(
        "if(id = 7, NULL, id * -977) AS doc_id", "string(id) AS text"
    )
    target_df = docs_df.filter(f"bigint(text) < {count}")
    counts_df = corpus.prefilter_by_ids(docs_df, target_df).selectExpr(
        f"count_if(bigint(text) < {count})", "count(*)"
    )
    true_positives, total = counts_df.first()
    assert (
        true_positives == max(count - 1, 0)
        and total - true_positives < 1.25 * 20_000 / corpus.FILTER_BITS_PER_ID
    )


def test_slices_cover_all_texts_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    slices = [
        texts.to_pylist()
        for _, texts in batches.iter_text_slices(
            pa.array(["ab", None, "é", "too long", "", "c"])
        )
    ]
    assert slices == [["ab", "", "é"], ["too long"], ["", "c"]]


def test_words_and_ngrams_respect_text_boundaries_and_spans_use_code_points():
    texts = ["skipped", "“Él” dijo—𝒜 b", "", "c", "d e, f"]
    words = split_on_punctuation(batches.to_large_string_array(texts)[1:])
    indices = np.arange(len(words.codes))
    actual = [
        texts[row + 1][start:end]
        for row, start, end in zip(*words.spans(indices, indices + 1))
    ]
    assert actual == ["Él", "dijo", "𝒜", "b", "c", "d", "e", "f"]
    assert hash_ngrams(words.hashes("utf8_lower"), words.bounds, 3)[1].tolist() == [
        0,
        1,
        5,
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61E2') AS text")
    assert collect_tuples(
        batches.map_texts(docs_df, lambda texts: [texts], "seen string")
    ) == [(0, "a\ufffd")]
