"""Prefix sums over a distributed linked list (list ranking by contraction).

Elements are partitioned into blocks of bounded size. Each task ranks the contiguous sublists in its block by pointer
jumping (Wyllie, 1979), and each sublist is contracted to one element of a shorter list. From the second pass on, an
element is assigned to a block by the smaller hash of its two links, so each pass contracts a third of the links and
the total work is linear (Anderson and Miller, 1990). Sublist ranks are then propagated back to the original elements.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelsift.llm.corpus import materialize_and_release
from reelsift.operators.arrays import to_values
from reelsift.session import sql

BLOCK_ELEMENTS = 65_536


def compute_num_blocks(num_elements: int) -> int:
    return max(1, math.ceil(num_elements / BLOCK_ELEMENTS))


def _rank_sublists(
    links: DataFrame, weights: Sequence[str], num_blocks: int
) -> DataFrame:
    """Return each element with its sublist's ``head``, its exclusive prefix sums in the sublist, and a ``last`` flag."""
    passthrough_cols = ["id", "next", *weights]
    rank_exprs = [
        "id AS head",
        "true AS last",
        *(f"0L AS {name}_before" for name in weights),
    ]
    schema = links.selectExpr(*passthrough_cols, *rank_exprs).schema.toNullable()

    def rank_block(block: pa.Table) -> pa.Table:
        successors = to_values(
            pc.index_in(block["next"], block["id"].combine_chunks()).fill_null(-1)
        )
        linked_rows = np.flatnonzero(successors >= 0)
        weight_matrix = np.column_stack([to_values(block[name]) for name in weights])
        predecessors = np.arange(len(block))
        sums = np.zeros(weight_matrix.shape, np.int64)
        predecessors[successors[linked_rows]], sums[successors[linked_rows]] = (
            linked_rows,
            weight_matrix[linked_rows],
        )
        for _ in range(len(block).bit_length()):
            sums = sums + sums.take(predecessors, axis=0)
            predecessors = predecessors[predecessors]
        return pa.table(
            [
                *block.select(passthrough_cols).columns,
                block["id"].take(predecessors),
                successors < 0,
                *sums.T,
            ],
            schema.names,
        )

    return materialize_and_release(
        links.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(rank_block, schema)
    )


def prefix_sums(links: DataFrame, weights: Sequence[str], num_blocks: int) -> DataFrame:
    """Return each element's ``id`` and the exclusive prefix sum of each weight as ``<weight>_before``.

    ``links`` must have a unique ``id``, the ``next`` element's id (or null), integer ``weights`` columns, and a
    first-pass ``block`` less than ``num_blocks``. Co-locating adjacent elements in a block reduces the number of passes.
    """
    passes = [_rank_sublists(links, weights, num_blocks)]
    while num_blocks > 1:
        sublists_df = (
            passes[-1]
            .filter("last")
            .selectExpr("head", "next", *(f"{w}_before + {w} AS {w}" for w in weights))
        )
        num_sublists, num_remaining_links = sublists_df.selectExpr(
            "count(*)", "count(next)"
        ).first()
        if not num_remaining_links:
            break
        num_blocks = compute_num_blocks(num_sublists)
        salt = len(passes)
        block_expr = f"int(pmod(least(xxhash64({salt}, head), xxhash64({salt}, coalesce(next, head))), {num_blocks})) AS block"
        passes.append(
            _rank_sublists(
                sublists_df.selectExpr("head AS id", "next", *weights, block_expr),
                weights,
                num_blocks,
            )
        )

    sum_cols = [f"{name}_before" for name in weights]
    ranked_df = passes.pop()
    for members_df in reversed(passes):
        sum_exprs = ", ".join(f"m.{name} + r.{name} AS {name}" for name in sum_cols)
        ranked_df = sql(
            f"SELECT m.id, {sum_exprs} FROM $own m JOIN $runs r ON m.head = r.id",
            own=members_df,
            runs=ranked_df,
        )
    return ranked_df.select("id", *sum_cols)
