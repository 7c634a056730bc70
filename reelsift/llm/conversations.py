"""Order conversation turns and split conversations of any length into segments of bounded size."""

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import make_record_batch_builder
from reelsift.llm.corpus import prepare_join_side
from reelsift.operators.ordering import with_row_number
from reelsift.session import materialize

SEGMENT_TURNS = 1024

_DIGESTS_PER_BATCH = 4096


class SegmentedTurns(NamedTuple):
    """The turns of single-segment conversations (``short``) and the materialized turns of all others (``long``).

    Each turn has a 1-based ``position``, a 0-based ``segment``, and its conversation's ``n_turns``. A window
    partitioned by ``conv_id`` is safe on ``short`` and needs no additional shuffle.
    """

    short: DataFrame
    long: DataFrame

    def all(self) -> DataFrame:
        return self.short.unionByName(self.long)


def segment_conversations(turns: DataFrame, order_by: Sequence[str]) -> SegmentedTurns:
    """Number the turns within each ``conv_id`` and assign them to segments.

    Rows with a null ``conv_id`` are dropped. Long conversations are sorted using range partitioning.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL")
    long_conv_lengths = (
        valid_turns.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"))
        .filter(f"n_turns > {SEGMENT_TURNS}")
    )
    segment_sql = f"(position - 1) DIV {SEGMENT_TURNS} AS segment"

    def segment_with_window(df: DataFrame) -> DataFrame:
        window = f"PARTITION BY conv_id ORDER BY {', '.join(order_by)}"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        numbered = df.selectExpr(
            "*",
            f"bigint(row_number() OVER ({window})) AS position",
            f"count(*) OVER ({window} {unbounded_frame}) AS n_turns",
        )
        return numbered.selectExpr("*", segment_sql)

    if long_conv_lengths.isEmpty():
        return SegmentedTurns(
            segment_with_window(valid_turns), segment_with_window(valid_turns).limit(0)
        )
    long_conv_lengths = prepare_join_side(long_conv_lengths)
    # Add a unique tiebreaker so duplicate rows can be spread across range partitions.
    turns_with_id = materialize(
        valid_turns.join(long_conv_lengths, "conv_id").withColumn(
            "_copy", F.monotonically_increasing_id()
        )
    )
    numbered = with_row_number(
        turns_with_id, ["conv_id", *order_by, "_copy"], "_number"
    )
    first_row_numbers = prepare_join_side(
        numbered.groupBy("conv_id").agg(F.min("_number").alias("_first"))
    )
    long_turns = numbered.join(first_row_numbers, "conv_id").selectExpr(
        *valid_turns.columns, "_number - _first + 1 AS position", "n_turns"
    )
    return SegmentedTurns(
        segment_with_window(
            valid_turns.join(long_conv_lengths, "conv_id", "left_anti")
        ),
        long_turns.selectExpr("*", segment_sql),
    )


def sha256_concat_by_key(parts: DataFrame, key: str, separator: str) -> DataFrame:
    """For each ``key``, return the hex ``sha256`` of its ``text`` values, joined by ``separator`` in ``part`` order.

    SHA-256 cannot be parallelized, so one task processes all parts of a key. It streams them and never holds the
    concatenated text in memory.
    """
    schema = f"{parts.select(key).schema.toNullable().toDDL()}, sha256 string"
    build_batch = make_record_batch_builder(schema)
    separator_bytes = separator.encode()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["text"].to_pylist())
        )
        for key_value, group in itertools.groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, text in group:
                digest.update(separator_bytes + text)
            yield key_value, digest.hexdigest()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield build_batch(map(list, zip(*rows)))

    sorted_parts = parts.repartition(key).sortWithinPartitions(key, "part")
    return sorted_parts.selectExpr(key, "binary(text) AS text").mapInArrow(
        process_partition, schema
    )
