"""Exact per-query hit counts, computed without materialising the matches.

In each tile, the posting lists that would produce the most pairs are encoded as bitmasks on documents and queries.
Documents with the same mask are counted together, once per distinct query mask. The remaining posting lists contribute
the documents that the masks did not match.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from reelsift.operators.arrays import run_start_mask
from reelsift.operators.list_tiles import ListTile, on_tiles, shards_for
from reelsift.operators.retrieval import TermWeights
from reelsift.session import sql

_WORD_BITS = 64


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def _count_tile_hits(tile: ListTile) -> Iterator[tuple]:
    doc_weights = np.zeros(tile.width, np.int64)
    list_bits = np.zeros(len(tile.lengths), np.uint64)
    doc_weights[tile.docs] = tile.of_postings("copies")
    frequent_lists = np.argsort(tile.lengths * np.bincount(tile.lists))[-_WORD_BITS:]
    list_bits[frequent_lists] = 1 << np.arange(len(frequent_lists), dtype=np.uint64)
    doc_masks = _sum_by_group(tile.docs, np.repeat(list_bits, tile.lengths), tile.width)
    query_masks = _sum_by_group(tile.texts, list_bits[tile.lists], len(tile.text_ids))
    unique_doc_masks, doc_inverse = np.unique(doc_masks, return_inverse=True)
    unique_query_masks, query_inverse = np.unique(query_masks, return_inverse=True)
    docs_per_mask = _sum_by_group(doc_inverse, doc_weights, len(unique_doc_masks))
    hits = np.array(
        [
            docs_per_mask[(unique_doc_masks & mask) != 0].sum()
            for mask in unique_query_masks
        ]
    )[query_inverse]
    for query_term_indices, posting_indices in tile.pairs(list_bits[tile.lists] == 0):
        queries = tile.texts[query_term_indices]
        docs = tile.docs[posting_indices]
        keys = np.sort(
            (queries * tile.width + docs)[(query_masks[queries] & doc_masks[docs]) == 0]
        )
        queries, docs = np.divmod(keys[run_start_mask(keys)], tile.width)
        np.add.at(hits, queries, doc_weights[docs])
    yield np.arange(len(hits)), hits


def count_hits(
    weights: TermWeights, postings: DataFrame, doc_weight_expr: str = "1"
) -> DataFrame:
    """Count the documents (``hits``) that contain any query term, per ``text_id``.

    Each document counts ``doc_weight_expr`` times. Queries with no matches are omitted.
    """
    query_terms = weights.rows.select("text_id", "term")
    posting_lists = postings.selectExpr(
        "term", "doc_id", f"{doc_weight_expr} AS copies"
    )
    tile_counts = on_tiles(
        query_terms,
        posting_lists,
        ["term"],
        shards_for(postings),
        _count_tile_hits,
        "hits bigint",
    )
    return sql(
        "SELECT text_id, sum(hits) AS hits FROM $counts GROUP BY text_id",
        counts=tile_counts,
    )
