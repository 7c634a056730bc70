"""Skew-resistant joins for keys that are hot on one side and duplicated, or also hot, on the other.

Spark's skew handling splits partitions by input size, so it misses joins whose output is far larger than their input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelsift.session import materialize, sql, estimate_num_partitions

ROWS_PER_SLICE = 4096
PAIRS_PER_TASK = 16_000_000


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join that salts the hot keys of ``skewed_df`` into slices of bounded size by hashing ``salt_by``.

    Matching rows of ``other_df`` are replicated to each slice. Keys that fit in one slice aren't salted or replicated.
    """
    key_columns = ", ".join(keys)
    hot_keys = sql(
        f"""
        SELECT {key_columns}, int(ceil(count(*) / {ROWS_PER_SLICE})) AS _slices
        FROM $many GROUP BY {key_columns} HAVING count(*) > {ROWS_PER_SLICE}
        """,
        many=skewed_df,
    )
    repartition_hint = (
        f"/*+ REPARTITION({num_partitions}, {key_columns}, _slice) */"
        if num_partitions
        else ""
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return sql(
            f"SELECT {repartition_hint} * EXCEPT (_slices), {salt_expr} AS _slice FROM $rows LEFT JOIN $hot USING ({key_columns})",
            rows=df,
            hot=hot_keys,
        )

    salted = add_salt(skewed_df, f"pmod(hash({salt_by}), coalesce(_slices, 1))")
    replicated = add_salt(other_df, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    return salted.join(replicated.hint("merge"), [*keys, "_slice"]).drop("_slice")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, spread_left: str, spread_right: str
) -> DataFrame:
    """Inner join that salts both sides of each key into slices and joins every pair of slices separately.

    The partition count is based on the join's output size. Both inputs are read twice, so they should be cheap to compute.
    """
    key_counts = materialize(
        sql(
            f"""
            SELECT * FROM (SELECT {key}, count(*) AS _left FROM $left GROUP BY {key})
            JOIN (SELECT {key}, count(*) AS _right FROM $right GROUP BY {key}) USING ({key})
            """,
            left=left,
            right=right,
        )
    )
    ((join_cost,),) = key_counts.selectExpr(
        "coalesce(sum(_left * _right + 4 * (_left + _right)), 0)"
    ).collect()
    num_partitions = estimate_num_partitions(
        left.sparkSession, join_cost, PAIRS_PER_TASK
    )
    join_keys = [key, "_left_slice", "_right_slice"]

    def partition_by_tile(
        df: DataFrame, salt_by: str, side: str, other_side: str
    ) -> DataFrame:
        salted = df.join(key_counts, key).selectExpr(
            "* EXCEPT (_left, _right)",
            f"pmod(xxhash64({salt_by}), ceil({side} / {ROWS_PER_SLICE})) AS {side}_slice",
            f"explode(sequence(0, ceil({other_side} / {ROWS_PER_SLICE}) - 1)) AS {other_side}_slice",
        )
        return salted.repartition(num_partitions, *join_keys)

    left = partition_by_tile(left, spread_left, "_left", "_right")
    right = partition_by_tile(right, spread_right, "_right", "_left")
    return left.join(right.hint("merge"), join_keys).drop(*join_keys[1:])
