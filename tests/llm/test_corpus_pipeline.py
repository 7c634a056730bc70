import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelsift.llm.corpus import SCHEMAS
from reelsift.session import create_small_df
from tests.llm.helpers import generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(30, "item")

# Synthetic data: clean texts, followed by the texts each stage should filter out.
CLEAN_TEXTS = {doc_id: generate_text(120, doc_id) for doc_id in range(20)} | {
    20: generate_text(20_000, 20)
}
REMOVED_TEXTS_BY_STAGE = {
    "quality_classifier": {
        doc_id: generate_text(120, doc_id).replace(" ", "### ")
        for doc_id in range(100, 110)
    }
    | {110: None, 111: ""},
    "exact_dedup": {200: CLEAN_TEXTS[1], 201: CLEAN_TEXTS[1].replace(" ", "\n")},
    "ngram_jaccard_join": {
        300: CLEAN_TEXTS[2] + " more",
        301: "first " + CLEAN_TEXTS[2],
    },
    "benchmark_decontamination": {400: f"{generate_text(90, 400)} {BENCHMARK_ITEM}"},
}
TEXTS = CLEAN_TEXTS | {
    doc_id: text
    for texts in REMOVED_TEXTS_BY_STAGE.values()
    for doc_id, text in texts.items()
}
ROWS = [
    (doc_id, text, None, "web" if doc_id % 2 else None, None)
    for doc_id, text in TEXTS.items()
]


def write_corpus(spark, corpus_dir, documents):
    labels = [
        (doc_id, int(doc_id < 100), None) for doc_id in [*range(15), *range(100, 108)]
    ]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        create_small_df(spark, SCHEMAS[name], rows).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    inputs_by_stage = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            inputs_by_stage[name] = [tuple(row) for row in docs_df.collect()]
            return stage(spark, with_conflicting_columns(docs_df), sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    null_id_row = (None, generate_text(120, "nameless"), None, None, None)
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*ROWS, ROWS[0], null_id_row])
    ).collect()
    inputs = list(inputs_by_stage.values())
    for name, before, after in zip(REMOVED_TEXTS_BY_STAGE, inputs, inputs[1:]):
        assert set(after) <= set(before) and {
            row[0] for row in set(before) - set(after)
        } - {None} == set(REMOVED_TEXTS_BY_STAGE[name])
    assert sorted(inputs[-1]) == ROWS[: len(CLEAN_TEXTS)]
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == list(
        CLEAN_TEXTS
    )
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 1024
        for piece in pieces
    )


def test_resumes_after_last_completed_stage_on_write_failure(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def inject_failure_once(name, stage):
        def run(spark, docs_df, sf_dir):
            started_stages.append(name)
            if len(started_stages) == 2:
                return docs_df.withColumn(
                    "text", F.expr("string(raise_error('stopped for the test'))")
                )
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [inject_failure_once(*stage) for stage in corpus_pipeline.STAGES],
    )
    argv = [
        write_corpus(spark, tmp_path, ROWS),
        f"{tmp_path}/sequences",
        "--stages",
        f"{tmp_path}/stages",
    ]
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert started_stages == stage_names[:2] + stage_names[1:]
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        CLEAN_TEXTS
    )
