"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts (Krell et al., 2021; Ding
et al., 2024). The plan assigns slots to each length, and its size depends only on the sequence length. Each piece
is then mapped to a slot by its rank among pieces of the same length.
"""

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.batches import (
    to_large_binary_array,
    lengths_to_bounds,
    flat_map_texts,
    bounds_to_row_indices,
)
from reelsift.llm.corpus import deduplicate_by_id
from reelsift.llm.tokenizing import broadcast_encoder
from reelsift.session import materialize, create_small_df

# Pieces are ranked in this many evenly sized buckets, plus one per length, regardless of skew in the lengths.
RANK_SLICES = 32_768


class SlotRange(NamedTuple):
    """Slots for ``pieces`` pieces of the same length, starting at rank ``first_rank``.

    The pieces fill consecutive sequences from ``first_sequence``, with ``per_sequence`` in each, starting at ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit-decreasing on a length histogram, processing ranges of equally full sequences in bulk."""
    plan, total_sequences = [], 0
    free_spaces: list[int] = []
    ranges_by_free_space: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add_open_range(
        free_space: int, first_sequence: int, num_sequences: int
    ) -> None:
        if free_space and num_sequences:
            bisect.insort(free_spaces, free_space)
            ranges_by_free_space[free_space].append((first_sequence, num_sequences))

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect.bisect_left(free_spaces, length)
            if best_fit_index < len(free_spaces):
                free_space = free_spaces.pop(best_fit_index)
                first_sequence, num_sequences = ranges_by_free_space[free_space].pop()
            else:
                free_space, first_sequence, num_sequences = (
                    capacity,
                    total_sequences,
                    -((rank - count) // (capacity // length)),
                )
                total_sequences += num_sequences
            per_sequence = free_space // length
            num_placed = min(count - rank, num_sequences * per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_placed,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_placed
            num_filled, remainder = divmod(num_placed, per_sequence)
            num_used = num_filled + bool(remainder)
            add_open_range(
                free_space - per_sequence * length, first_sequence, num_filled
            )
            add_open_range(
                free_space - remainder * length,
                first_sequence + num_filled,
                num_used - num_filled,
            )
            add_open_range(
                free_space, first_sequence + num_used, num_sequences - num_used
            )
    return plan


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity``, returning ``doc_id, piece, start, length, ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1. Only a document's
    first piece can be shorter than ``capacity``. ``ids`` holds little-endian uint32 token ids, and ``start`` is the
    piece's token offset within the document. Null and duplicate document ids are handled by ``deduplicate_by_id``.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def split_into_pieces(texts: pa.LargeStringArray) -> tuple:
        token_ids, doc_bounds = encoder.value.encode(texts, end_id)
        piece_bounds = lengths_to_bounds(-(-np.diff(doc_bounds) // capacity))
        doc_idx = bounds_to_row_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx))
        splits = np.append(
            0,
            doc_bounds[doc_idx + 1]
            - (piece_bounds[doc_idx + 1] - 1 - piece_idx) * capacity,
        )
        return (
            doc_idx,
            piece_idx - piece_bounds[doc_idx],
            splits[:-1] - doc_bounds[doc_idx],
            np.diff(splits),
            to_large_binary_array(token_ids, splits),
        )

    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return flat_map_texts(
        docs, split_into_pieces, "piece int, start bigint, length bigint, ids binary"
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the rows of each length from 0. Each length is hashed into buckets in proportion to its share of rows."""
    spark = df.sparkSession
    total = sum(histogram.values())
    buckets_per_length = [
        (length, 1 + count * RANK_SLICES // total)
        for length, count in histogram.items()
    ]
    bucketed_df = df.join(
        F.broadcast(
            create_small_df(spark, "length bigint, slices int", buckets_per_length)
        ),
        "length",
    ).select(
        "row",
        "length",
        F.expr("pmod(xxhash64(row.doc_id, row.piece), slices) AS slice"),
    )
    bucket_offsets = []
    running_counts = defaultdict(int)
    for length, bucket, count in sorted(
        bucketed_df.groupBy("length", "slice").count().collect()
    ):
        bucket_offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    offsets_df = F.broadcast(
        create_small_df(
            spark, "length bigint, slice bigint, before bigint", bucket_offsets
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece")
    )
    ranked_df = bucketed_df.withColumn("place", rank_in_bucket).join(
        offsets_df, ["length", "slice"]
    )
    return ranked_df.selectExpr("row", "length", "before + place - 1 AS rank")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, overwriting existing columns with those names.

    ``pieces`` must be unique on ``doc_id, piece`` and have a ``length`` between 1 and ``capacity``. Other columns are
    passed through and shuffled once. Sequences are numbered from 0 and have no gaps. Ties between pieces of equal
    length are broken by id, so the result does not depend on partitioning. Empty input returns no rows.
    """
    row_struct = F.struct(
        *(name for name in pieces.columns if name not in ("sequence_id", "offset"))
    )
    rows_df = materialize(
        pieces.select(row_struct.alias("row"), F.col("length").cast("bigint"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan_df = create_small_df(
        pieces.sparkSession, schema, plan_best_fit(histogram, capacity)
    )
    return (
        _rank_within_length(rows_df, histogram)
        .join(F.broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``doc_ids`` and their ``offsets``, and its token ``ids``."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
        )
    )
