"""Exact deduplication by progressive refinement.

Documents are grouped by length, and groups with more than one member are split by prefix hash. Only documents that
still collide are re-read and hashed in full. Texts are never shuffled, and every grouping uses partial aggregation, so
a text can have any number of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import prepare_join_side, deduplicate_by_id, prefilter_by_ids
from reelsift.session import materialize

PREFIX_CHARACTERS = 256

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def _compute_dedup_keys(docs: DataFrame, full_hash: bool) -> DataFrame:
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return docs.select("doc_id", normalized.alias("text")).selectExpr(
        "doc_id",
        "octet_length(text) AS length",
        f"xxhash64(left(text, {PREFIX_CHARACTERS})) AS prefix_hash",
        f"{'sha2(text, 256)' if full_hash else 'string(NULL)'} AS text_sha256",
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return prepare_join_side(df.groupBy(keys).count().filter("count > 1").select(keys))


def find_exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Group exact duplicates and return one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. They are not trimmed, and null
    is treated as empty. The smallest ``doc_id`` in each group is kept. ``text_sha256`` is the hash of the normalized
    text. It is null for texts that are already unique by length or prefix, unless ``hash_all`` is set to report it for
    every row. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    prefix_keys = ["length", "prefix_hash"]
    keys_df = materialize(_compute_dedup_keys(docs, hash_all))
    same_length_df = keys_df.join(
        _find_duplicate_keys(keys_df, ["length"]), "length", "left_semi"
    )
    candidate_keys_df = _find_duplicate_keys(same_length_df, prefix_keys)

    candidate_docs = prefilter_by_ids(
        docs, keys_df.join(candidate_keys_df, prefix_keys, "left_semi")
    )
    hashed_df = materialize(_compute_dedup_keys(candidate_docs, True)).join(
        candidate_keys_df, prefix_keys, "left_semi"
    )
    groups_df = hashed_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )

    unique_df = keys_df.join(candidate_keys_df, prefix_keys, "left_anti")
    unique_df = unique_df.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return unique_df.unionByName(
        hashed_df.join(prepare_join_side(groups_df), "text_sha256")
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )
