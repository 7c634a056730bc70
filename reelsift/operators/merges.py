"""Key-based merge operations: insert, update and upsert.

Each merge returns only the changed rows, with all columns plus an ``outcome``. ``Table.upsert`` writes just those
rows, and ``apply_changes`` returns the full merged table. Keys must be unique on each side and are compared null-safely.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelsift.session import is_broadcastable, sql

# Maximum size, in 64-bit words, of the hash filter broadcast for the keys of a large batch.
FILTER_WORDS = 1_000_000


def _null_safe_join_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"t.{key} <=> s.{key}" for key in keys)


def _insert_expressions(target: DataFrame, source: DataFrame) -> dict[str, str]:
    """Map each target column to its SQL insert expression: the source column if present, otherwise a typed null."""
    source_columns = set(source.columns)
    return {
        name: f"s.{name}" if name in source_columns else f"cast(NULL AS {dtype})"
        for name, dtype in target.dtypes
    }


def _select_list(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _patch_expression(
    name: str, patch: DataFrame, update_columns: Sequence[str]
) -> str:
    if name not in update_columns:
        return f"t.{name}"
    return (
        f"if(s.{name}_set, s.{name}, t.{name})"
        if f"{name}_set" in patch.columns
        else f"s.{name}"
    )


def prefilter_by_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``target`` rows whose key is in ``batch``, which should be cheap to count.

    The batch is the preserved side of a merge's join, so Spark cannot broadcast it and would shuffle the whole target.
    To avoid that, a small batch filters the target with a broadcast semi join on its keys. A large batch uses a hash
    filter with one bit per key, which allows false positives.
    """
    if not is_broadcastable(batch.count()):
        dtypes = dict(target.dtypes)
        hash_expr = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
        word_expr = f"shiftrightunsigned({hash_expr}, 6) % {FILTER_WORDS}"
        bit_expr = f"shiftleft(1L, int({hash_expr} & 63))"
        return sql(
            f"""
            SELECT /*+ BROADCAST(s) */ * FROM $target
            LEFT SEMI JOIN (SELECT {word_expr} AS _word, bit_or({bit_expr}) AS _bits FROM $batch GROUP BY 1) s
                ON _word = {word_expr} AND (_bits & {bit_expr}) != 0
            """,
            target=target,
            batch=batch,
        )
    return sql(
        f"SELECT /*+ BROADCAST(s) */ * FROM $target t LEFT SEMI JOIN $keys s ON {_null_safe_join_condition(keys)}",
        target=target,
        keys=batch.selectExpr(*keys),
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whole rows (``replaced`` or ``added``). Columns missing from ``source`` are set to null."""
    return sql(
        f"""
        SELECT {_select_list(_insert_expressions(target, source))}, if(t.found, 'replaced', 'added') AS outcome
        FROM $rows s LEFT JOIN (SELECT *, true AS found FROM $target) t ON {_null_safe_join_condition(keys)}
        """,
        target=target,
        rows=source,
    )


def update_existing(
    target: DataFrame,
    patch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_columns`` in matching rows (``updated``) and skip unmatched keys.

    A null in the patch clears the value. An optional boolean ``<column>_set`` limits the update to rows where it is true.
    """
    expressions = {
        name: _patch_expression(name, patch, update_columns) for name in target.columns
    }
    return sql(
        f"SELECT {_select_list(expressions)}, 'updated' AS outcome FROM $patch s JOIN $target t ON {_null_safe_join_condition(keys)}",
        target=target,
        patch=patch,
    )


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys (``added``) and skip existing keys."""
    return sql(
        f"""
        SELECT {_select_list(_insert_expressions(target, source))}, 'added' AS outcome
        FROM $rows s LEFT ANTI JOIN $target t ON {_null_safe_join_condition(keys)}
        """,
        target=target,
        rows=source,
    )


def upsert(
    target: DataFrame,
    patch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Combine ``update_existing`` and ``insert_missing`` in one join. Inserted rows use every column in the patch."""
    expressions = {
        name: f"if(t.found, {_patch_expression(name, patch, update_columns)}, {insert_expr})"
        for name, insert_expr in _insert_expressions(target, patch).items()
    }
    return sql(
        f"""
        SELECT {_select_list(expressions)}, if(t.found, 'updated', 'added') AS outcome
        FROM $patch s LEFT JOIN (SELECT *, true AS found FROM $target) t ON {_null_safe_join_condition(keys)}
        """,
        target=target,
        patch=patch,
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full merged table: the changed rows, plus all unchanged rows with the outcome ``kept``."""
    unchanged_df = sql(
        f"SELECT *, 'kept' AS outcome FROM $target t LEFT ANTI JOIN $changes s ON {_null_safe_join_condition(keys)}",
        target=target,
        changes=changes,
    )
    return unchanged_df.unionByName(changes)
