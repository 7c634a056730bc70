"""Top-N selection and deduplication by key. Both reduce hot keys on the map side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelsift.session import sql


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int | None
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``, or all rows if ``n`` is ``None``.

    For ``n`` up to 1,000, Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank",
    )
    return ranked_df if n is None else ranked_df.filter(f"rank <= {n}")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the highest ``version`` per key. Rows with the same key and version must be identical."""
    return _pick_per_key(df, keys, version, "max_by")


def earliest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the lowest ``version`` per key. Rows with the same key and version must be identical."""
    return _pick_per_key(df, keys, version, "min_by")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], version: str, agg_func: str
) -> DataFrame:
    select_exprs = (
        name if name in keys else f"{agg_func}(r.{name}, {version}) AS {name}"
        for name in df.columns
    )
    return sql(
        f"SELECT {', '.join(select_exprs)} FROM $rows r GROUP BY {', '.join(keys)}",
        rows=df,
    )
