"""Globally ordered operations that avoid moving the whole table into a single partition.

Rows are range-partitioned on the sort key and each partition is processed by its own task. A one-row summary per
partition propagates state to the next one. The sort key must be unique, which also splits hot keys.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from reelsift.session import materialize, create_small_df, sql

_RANGE_RUNNING_WINDOW = (
    "OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
)


class _RangePartitions:
    """Range-partitioned rows with per-partition summary aggregates.

    ``_range`` is the partition id and ``_place`` increases by one per row within a partition. Spark samples the
    range boundaries, so the rows are materialised to ensure that every consumer sees the same partitioning.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], agg_exprs: Sequence[str]
    ):
        sorted_df = sql(
            f"SELECT * FROM $rows ORDER BY {', '.join(order_by)}", rows=rows
        )
        self._rows = materialize(
            sorted_df.selectExpr(
                "*",
                "spark_partition_id() AS _range",
                "monotonically_increasing_id() AS _place",
            )
        )
        summary_df = sql(
            f"SELECT _range, {', '.join(agg_exprs)} FROM $rows GROUP BY _range",
            rows=self._rows,
        )
        self._numbers, *agg_values = (
            column.to_pylist()
            for column in summary_df.toArrow().sort_by("_range").columns
        )
        self.summaries = list(zip(*agg_values))

    def starting_from(
        self, schema: str, initial_states: Sequence[tuple], windowed: bool = True
    ) -> DataFrame:
        """Join each row to its partition's initial state. If ``windowed``, repartition to one task per range."""
        state_rows = [
            (partition_id, *state)
            for partition_id, state in zip(self._numbers, initial_states)
        ]
        rows = (
            self._rows.repartitionById(max(self._numbers, default=0) + 1, "_range")
            if windowed
            else self._rows
        )
        return rows.join(
            create_small_df(
                rows.sparkSession, f"_range int, {schema}", state_rows
            ).hint("broadcast"),
            "_range",
        )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number as a ``bigint`` column, starting at 1."""
    partitions = _RangePartitions(rows, order_by, ["count(*)", "min(_place)"])
    first_row_numbers = accumulate(
        (row_count for row_count, _ in partitions.summaries), initial=1
    )
    offsets = [
        (row_number - min_id,)
        for row_number, (_, min_id) in zip(first_row_numbers, partitions.summaries)
    ]
    offset_df = partitions.starting_from("_shift bigint", offsets, windowed=False)
    return offset_df.selectExpr(*rows.columns, f"_place + _shift AS {output_col}")


def with_rank(rows: DataFrame, group_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Supports groups that are too large for a single task."""
    return sql(
        f"""
        SELECT r.* EXCEPT (_number), int(_number - _first + 1) AS rank
        FROM $rows r JOIN (SELECT {group_col} AS _group, min(_number) AS _first FROM $rows GROUP BY 1) ON {group_col} <=> _group
        """,
        rows=with_row_number(rows, [group_col, *order_by], "_number"),
    )


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``count_col``, including the current row."""
    partitions = _RangePartitions(rows, order_by, [f"sum({count_col})"])
    offsets = [
        (total,)
        for total in accumulate(
            (subtotal for (subtotal,) in partitions.summaries), initial=0
        )
    ]
    running_total_expr = (
        f"_before + sum({count_col}) {_RANGE_RUNNING_WINDOW} AS {output_col}"
    )
    return partitions.starting_from("_before bigint", offsets).selectExpr(
        *rows.columns, running_total_expr
    )


def forward_fill(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value, across partition boundaries."""

    def merge_last_values(previous: Sequence, current: Sequence) -> tuple:
        return tuple(old if new is None else new for old, new in zip(previous, current))

    partitions = _RangePartitions(
        rows,
        order_by,
        [
            f"max_by({name}, _place) FILTER (WHERE {name} IS NOT NULL)"
            for name in columns
        ],
    )
    initial_states = list(
        accumulate(
            partitions.summaries, merge_last_values, initial=(None,) * len(columns)
        )
    )
    dtypes = dict(rows.dtypes)
    fill_exprs = (
        (
            f"coalesce(last({name}, true) {_RANGE_RUNNING_WINDOW}, _carried_{name}) AS {name}"
            if name in columns
            else name
        )
        for name in rows.columns
    )
    schema = ", ".join(f"_carried_{name} {dtypes[name]}" for name in columns)
    return partitions.starting_from(schema, initial_states).selectExpr(*fill_exprs)
