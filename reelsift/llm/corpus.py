"""Utilities for reading corpus tables and filtering documents by id without shuffling their text."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.arrays import to_values
from reelsift.session import broadcast_if_small, materialize, tune

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Hash filter size in 64-bit words. It is fixed regardless of input size, so the filter is always safe to broadcast.
HASH_FILTER_WORDS = 1 << 20

# The id filter grows with the id count, is capped at a broadcast-safe size, and is stored as Spark bitmap pages.
FILTER_BITS_PER_ID = 64
MOST_ID_FILTER_BYTES = 256 << 20
_PAGE_BYTES = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` using its schema from ``SCHEMAS``."""
    tune(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark clean up the shuffle files immediately instead of lazily."""
    conf = rows.sparkSession.conf
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(key)
    conf.set(key, "true")
    try:
        return materialize(rows.select("*"))
    finally:
        conf.set(key, previous_value)


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame for use in a join.

    Small inputs are broadcast. Large ones are shuffled so that skewed join keys can be split.
    """
    materialized_df = materialize(rows)
    return broadcast_if_small(materialized_df, materialized_df.count())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the row with the lexicographically greatest text is
    kept. Only rows with duplicate ids are shuffled.
    """
    valid_df = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = prepare_join_side(duplicate_ids)
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduped_df = (
        valid_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return valid_df.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduped_df)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return docs.join(prepare_join_side(ids.select("doc_id")), "doc_id", "left_anti")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all documents whose ``doc_id`` is in ``ids``, plus some false positives with non-null ids.

    A bitmap filter is applied at the scan, so expensive processing and the subsequent exact join see few irrelevant
    texts. It is sized by counting the ids, for a false positive rate of about 1 in ``FILTER_BITS_PER_ID``. Once it
    reaches its size cap, the rate rises: 13% for 300 million ids, and 37% for a billion.
    """
    num_pages = max(
        1,
        math.ceil(
            min(ids.count() * FILTER_BITS_PER_ID / 8, MOST_ID_FILTER_BYTES)
            / _PAGE_BYTES
        ),
    )
    page = f"pmod(xxhash64(bigint(doc_id)), {num_pages})"
    bit = f"pmod(hash(bigint(doc_id)), {8 * _PAGE_BYTES})"
    # Repartition by page before aggregating; otherwise every task would shuffle a partial copy of every page.
    positions_df = (
        ids.selectExpr(f"{page} AS _page", f"{bit} AS _bit")
        .distinct()
        .repartition("_page")
    )
    bitmap = positions_df.groupBy("_page").agg(
        F.expr("bitmap_construct_agg(_bit) AS _bits")
    )
    byte = f"int(conv(hex(substring(_bits, shiftright({bit}, 3) + 1, 1)), 16, 10))"
    is_bit_set = F.expr(f"_page = {page} AND getbit({byte}, {bit} & 7) = 1")
    return (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .join(F.broadcast(bitmap), is_bit_set, "left_semi")
    )


def build_hash_filter(
    rows: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side membership test for the 64-bit hashes in ``column``.

    The test may return false positives, but never false negatives.
    """
    num_words = HASH_FILTER_WORDS
    by_word = rows.groupBy(
        F.expr(f"shiftrightunsigned({column}, 6) % {num_words} AS _word")
    )
    nonzero_words = by_word.agg(
        F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits")
    ).toArrow()
    bitmap = np.zeros(num_words, np.uint64)
    bitmap[to_values(nonzero_words["_word"])] = to_values(nonzero_words["_bits"]).view(
        np.uint64
    )
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)
    return lambda hashes: (
        broadcast_bitmap.value[(hashes >> 6) % num_words] >> (hashes & 63) & 1
    ).astype(bool)


def sample_excerpt(length: int, seed: int) -> str:
    """Return a SQL expression for ``length`` characters of ``text``, at an offset chosen by hashing ``doc_id``."""
    return f"substring(text, 1 + int(pmod(xxhash64(doc_id, {seed}), greatest(length(text) - {length}, 1))), {length})"
