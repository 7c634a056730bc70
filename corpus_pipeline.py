"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last is a filter: it returns the retained documents unchanged, with the ``documents`` schema, and
drops any extra columns regardless of name. Empty input produces empty output, and ``lang``, ``source`` and
``n_chars`` are nullable. From the second stage on, rows with a null id are dropped and the rest are deduplicated by id.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import packing, quality
from reelsift.llm.corpus import SCHEMAS, deduplicate_by_id, read_table, exclude_ids
from reelsift.llm.decontamination import find_contamination
from reelsift.llm.exact_copies import find_exact_duplicates
from reelsift.llm.near_copies import find_near_duplicates
from reelsift.llm.queries import (
    EOS_TOKEN_ID,
    QUALITY_SCORE_THRESHOLD,
    MAX_SEQUENCE_TOKENS,
)
from reelsift.session import build_session, new_scratch_path
from reelsift.sources.tables import Table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint,"
    " ids binary"
)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return exclude_ids(deduplicate_by_id(docs.select(DOCUMENT_COLUMNS)), excluded_docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring, null and blank texts."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(docs, model, keep=DOCUMENT_COLUMNS)
        .filter(F.col("score") >= QUALITY_SCORE_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text is treated as empty."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Null and blank texts never match."""
    return _exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts never match."""
    return _exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids`` and sequence position. Null text yields only the EOS token."""
    pieces = packing.tokenize_and_split(docs, MAX_SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return packing.pack_pieces(pieces, MAX_SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, checkpointing each stage's output to Parquet.

    Checkpoints are written under ``folder``, which defaults to a new shared scratch directory. Completed stages are
    skipped, so pass the same folder to resume an interrupted run and a different one for different inputs.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or new_scratch_path(spark)
    schemas = [SCHEMAS["documents"]] * (len(STAGES) - 1) + [PIECES_SCHEMA]
    for (name, stage), schema in zip(STAGES, schemas):
        checkpoint = Table(spark, f"{folder}/{name}", schema)
        if not checkpoint.exists():
            checkpoint.replace(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--stages",
        help="keep the result of each stage in this folder, and resume from there",
    )
    args = parser.parse_args(argv)
    pieces = run(build_session("corpus-pipeline"), args.data_dir, args.stages)
    packing.assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
