"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)`` over whole tables.

Queries that take a ``model_dir`` load their model from it, and fit and save one only if none exists there yet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import (
    language,
    packing,
    personal_data,
    personal_examples,
    quality,
    secret_scan,
)
from reelsift.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from reelsift.llm.corpus import read_table
from reelsift.llm.decontamination import find_contamination
from reelsift.llm.exact_copies import find_exact_duplicates
from reelsift.llm.license_scan import find_licenses
from reelsift.llm.main_text import extract_main_text
from reelsift.llm.near_copies import find_near_duplicates
from reelsift.llm.prefix_trie import build_trie, build_trie_report
from reelsift.llm.pseudonyms import pseudonymize
from reelsift.llm.saved_models import load_or_fit_model
from reelsift.llm.shared_turns import SharedTurns, restore_turns

MAX_SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
QUALITY_SCORE_THRESHOLD = 0.3


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), MAX_SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep, and the hash of its normalised text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), hash_all=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and class. One fifth (``held_out``) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language. One third (``held_out``) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _build_span_report(
    detections: DataFrame, spans_col: str, pattern_kinds: tuple[str, ...]
) -> DataFrame:
    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({spans_col}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in pattern_kinds
        ),
        f"sha2({format_spans(f'filter({spans_col}, s -> s.kind IN {pattern_kinds})')}, 256) AS base_sha256",
        f"{format_spans(spans_col)} AS spans",
    )


def secret_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report per-document pattern match counts by kind, a hash of their spans, and all spans including the tagger's."""
    docs = read_table(spark, data_dir, "documents")
    tagger = load_or_fit_model(
        spark,
        model_dir,
        "secrets",
        lambda: secret_scan.fit_secret_tagger(secret_scan.planted_examples(docs)),
    )
    detections = secret_scan.find_secrets(docs, tagger, whole_matches=True)
    return _build_span_report(
        detections, "secrets", tuple(kind for kind, _, _ in secret_scan.PATTERNS)
    )


def _load_or_fit_personal_data_model(
    docs: DataFrame, model_dir: str | None
) -> personal_data.PersonalDataModel:
    def fit() -> personal_data.PersonalDataModel:
        return personal_data.fit_personal_data_model(
            personal_examples.generate_synthetic_examples(docs)
        )

    return load_or_fit_model(docs.sparkSession, model_dir, "personal_data", fit)


def personal_data_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report per-document e-mail, IP address, card and phone counts, a hash of their spans, and all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(
        docs, _load_or_fit_personal_data_model(docs, model_dir)
    )
    return _build_span_report(detections, "personal", personal_data.STRICT_KINDS)


def masked_documents(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Replace all personal data with placeholders. If ``key`` is given, each distinct value gets its own pseudonym."""
    docs = read_table(spark, data_dir, "documents")
    model = _load_or_fit_personal_data_model(docs, model_dir)
    if key is None:
        masked = personal_data.mask_personal_data(docs, model, docs.columns)
    else:
        masked = pseudonymize(docs, model, key, docs.columns)
    return masked.drop("personal").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the best match with its score and span."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.expr(
        "min_by(struct(item_id, score, matched_words, start, end), struct(-score, item_id)) AS best"
    )
    per_document = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(per_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(best.score, 0) AS score",
            *(f"best.{name}" for name in ("item_id", "matched_words", "start", "end")),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license texts and notices with coverage and span, or one row of nulls if it has none."""
    return find_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "inline_outer(licenses)"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults, with the cost and edits of its minimum-cost repair."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations after applying their minimum-cost repairs."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the bytes saved in its subtree by deduplicating shared turns."""
    return build_trie_report(build_trie(read_table(spark, data_dir, "conversations")))


def restored_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the full conversations from a directory of deduplicated turns."""
    return restore_turns(SharedTurns.read(spark, data_dir))
