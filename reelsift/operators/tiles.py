"""Score query vectors against item vectors in tiles of bounded size.

Items (``item_id``, ``vector``) are split into parts, and the queries (``query_id``, ``vector``) routed to each part are
split into slices. A tile pairs one slice with one part. Query-item pairs exist only within a task, which emits just the
requested results. ``seen`` (``query_id``, ``item_id``) lists the pairs to flag or exclude.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.functions.values import TIE_MARGIN, rounded_sort_key
from reelsift.operators.arrays import to_entries, to_matrix, to_values
from reelsift.operators.group_counts import (
    SCORE_TOLERANCE,
    ScoreProbes,
    group_by_categorical_features,
)
from reelsift.operators.ranking import top_n_per_group
from reelsift.session import broadcast_if_small, parallelism, create_small_df, sql

ITEMS_PER_PART = 65_536
QUERIES_PER_SLICE = 32_768

# Used when every pair is emitted as a row: the number of queries and items per tile, and the maximum number of slices
# and parts in the block of tiles that one task processes.
PAIR_TILE_SIDE = 1024
PAIR_BLOCK_SIDE = 16

# Number of scores computed at once within a task, and number of stripes that each query's scores are split into.
_CHUNK_ENTRIES = 1 << 21
_NUM_STRIPES = 256


def num_query_slices(queries: int, min_slices: int = 1) -> int:
    return max(math.ceil(queries / QUERIES_PER_SLICE), min_slices)


@dataclass(frozen=True)
class Tiles:
    """Queries and items, each assigned a ``tile`` and partitioned by ``task``. Queries carry their ``seen`` items."""

    queries: DataFrame
    items: DataFrame

    @classmethod
    def of_parts(
        cls,
        visits: DataFrame,
        items: DataFrame,
        slices: Sequence[int],
        seen: DataFrame | None,
        tiles_per_task: int = 1,
    ) -> "Tiles":
        """Build tiles from queries, items and seen pairs that all have a ``part``, given each part's slice count.

        Each task handles adjacent tiles, so an item is shuffled once per task and replicated to its slices locally.
        Seen pairs are shuffled directly to their tile, unless queries have array columns: these can be split across
        several rows, each of which may land in any slice.
        """
        spark = items.sparkSession
        tile_offsets = np.cumsum([0, *slices]).tolist()
        layout = create_small_df(
            spark,
            "part int, slices int, first_tile int",
            zip(range(len(slices)), slices, tile_offsets),
        )
        layout = broadcast_if_small(layout, len(slices))
        num_tasks = min(
            tile_offsets[-1],
            max(parallelism(spark), math.ceil(tile_offsets[-1] / tiles_per_task)),
        )
        array_columns = [
            name
            for name, dtype in visits.dtypes
            if name != "vector" and dtype.startswith("array")
        ]
        hash_key = ", ".join(["bigint(query_id)", *array_columns])
        if seen is None:
            visits = visits.selectExpr("*", "cast(NULL AS array<bigint>) AS seen")
        elif array_columns:
            visits = sql(
                """
                SELECT * FROM $visits
                LEFT JOIN (
                    SELECT query_id, part, collect_list(item_id) AS seen FROM $seen GROUP BY query_id, part
                ) USING (query_id, part)
                """,
                visits=visits,
                seen=seen,
            )

        def task_for_tile(tile_expr: str) -> str:
            return f"int(({tile_expr}) * {num_tasks}L DIV {tile_offsets[-1]})"

        def first_tile_for_task(task_expr: str) -> str:
            return f"int((({task_expr}) * {tile_offsets[-1]}L + {num_tasks - 1}) DIV {num_tasks})"

        def assign_tiles(rows: DataFrame, task_expr: str, tile_expr: str) -> DataFrame:
            partitioned = (
                rows.join(layout, "part")
                .selectExpr("*", f"{task_expr} AS task")
                .repartitionById(num_tasks, "task")
            )
            return partitioned.selectExpr(
                f"{tile_expr} AS tile", "* EXCEPT (part, slices, first_tile)"
            )

        query_tile = f"first_tile + pmod(hash({hash_key}), slices)"
        last_tile = "first_tile + slices - 1"
        item_tasks = f"explode(sequence({task_for_tile('first_tile')}, {task_for_tile(last_tile)}))"
        tile_bounds = f"greatest(first_tile, {first_tile_for_task('task')}), least({last_tile}, {first_tile_for_task('task + 1')} - 1)"
        queries = _upcast_vectors(
            assign_tiles(
                _downcast_vectors(visits), task_for_tile(query_tile), query_tile
            ),
            "vector",
        )
        if seen is not None and not array_columns:
            seen_pairs = seen.select("query_id", "item_id", "part").join(layout, "part")
            seen_pairs = seen_pairs.selectExpr(
                f"{query_tile} AS tile",
                f"{task_for_tile(query_tile)} AS task",
                "query_id",
                "item_id",
            )
            queries = _with_seen_items(
                queries, seen_pairs.repartitionById(num_tasks, "task")
            )
        return cls(
            queries,
            _upcast_vectors(
                assign_tiles(
                    _downcast_vectors(items),
                    item_tasks,
                    f"explode(sequence({tile_bounds}))",
                ),
                "item_vector",
            ),
        )

    @classmethod
    def covering(
        cls,
        queries: DataFrame,
        items: DataFrame,
        seen: DataFrame | None,
        as_rows: bool = False,
        tiles_per_task: int = 1,
    ) -> "Tiles":
        """Build tiles that cover each query-item pair once. Both inputs are read twice, so materialize them first."""
        query_count = queries.count()
        item_count = items.count()
        num_parts = max(
            1, math.ceil(item_count / (PAIR_TILE_SIDE if as_rows else ITEMS_PER_PART))
        )
        min_slices = math.ceil(parallelism(items.sparkSession) / num_parts)
        if as_rows:
            return cls._in_blocks(
                queries,
                items,
                seen,
                max(min_slices, math.ceil(query_count / PAIR_TILE_SIDE)),
                num_parts,
            )
        part_expr = f"int(pmod(xxhash64(item_id), {num_parts})) AS part"
        return cls.of_parts(
            queries.selectExpr("*", f"explode(sequence(0, {num_parts - 1})) AS part"),
            items.selectExpr("*", part_expr),
            [num_query_slices(query_count, min_slices)] * num_parts,
            None if seen is None else seen.selectExpr("*", part_expr),
            tiles_per_task,
        )

    @classmethod
    def _in_blocks(
        cls,
        queries: DataFrame,
        items: DataFrame,
        seen: DataFrame | None,
        slices: int,
        num_parts: int,
    ) -> "Tiles":
        """Build a grid of small tiles. Each vector is shuffled once per block of tiles and replicated within it."""
        block_cols = math.ceil(num_parts / PAIR_BLOCK_SIDE)
        min_block_rows = math.ceil(4 * parallelism(items.sparkSession) / block_cols)
        block_rows = min(
            slices, max(min_block_rows, math.ceil(slices / PAIR_BLOCK_SIDE))
        )
        query_slice = f"pmod(xxhash64(query_id), {slices})"
        item_part = f"pmod(xxhash64(item_id), {num_parts})"

        def assign_tiles(
            rows: DataFrame, tasks_expr: str, tiles_expr: str
        ) -> DataFrame:
            with_task = rows.selectExpr(
                "*", f"explode(cast({tasks_expr} AS array<int>)) AS task"
            )
            return with_task.repartitionById(
                block_rows * block_cols, "task"
            ).selectExpr(f"explode({tiles_expr}) AS tile", "*")

        first_task = f"{query_slice} % {block_rows} * {block_cols}"
        first_tile = f"{query_slice} * {num_parts}"
        queries = assign_tiles(
            queries,
            f"sequence({first_task}, {first_task} + {block_cols - 1})",
            f"sequence({first_tile} + task % {block_cols}, {first_tile} + {num_parts - 1}, {block_cols}L)",
        )
        items = assign_tiles(
            items.withColumnRenamed("vector", "item_vector"),
            f"sequence({item_part} % {block_cols}, {block_rows * block_cols - 1}L, {block_cols}L)",
            f"sequence((task DIV {block_cols}) * {num_parts} + {item_part}, {slices * num_parts - 1}L, {block_rows * num_parts}L)",
        )
        if seen is None:
            return cls(
                queries.selectExpr("*", "cast(NULL AS array<bigint>) AS seen"), items
            )
        seen = assign_tiles(
            seen,
            f"array({first_task} + {item_part} % {block_cols})",
            f"array({first_tile} + {item_part})",
        )
        return cls(_with_seen_items(queries, seen), items)

    def scores(self, size: int) -> DataFrame:
        """Return one row per pair: ``query_id``, the item's columns, the dot product ``score`` and a ``seen`` flag."""
        # Unpack the arrays before the join, so it happens once per vector rather than once per pair.
        queries, items = (
            rows.selectExpr(
                "*",
                *(
                    f"coalesce({vector_col}[{i}], 0D) AS {vector_col}_{i}"
                    for i in range(size)
                ),
            ).drop(vector_col)
            for rows, vector_col in [
                (self.queries, "vector"),
                (self.items, "item_vector"),
            ]
        )
        item_columns = [
            name
            for name in self.items.columns
            if name not in ("tile", "task", "item_vector")
        ]
        return queries.join(items.hint("shuffle_hash"), ["tile", "task"]).selectExpr(
            "query_id",
            *item_columns,
            " + ".join(f"vector_{i} * item_vector_{i}" for i in range(size))
            + " AS score",
            "coalesce(array_contains(seen, item_id), false) AS seen",
        )

    def best(
        self, k: int, euclidean: bool = False, min_score: float = -np.inf
    ) -> DataFrame:
        """Return each query's top ``k`` unseen items, with ``score`` and ``rank``.

        The score is the negative Euclidean distance if ``euclidean`` is set. Otherwise it is the dot product, which
        must exceed ``min_score``. Ties at six decimal places are broken by the smaller id.
        """

        def top_k_in_tile(queries: pa.Table, items: pa.Table) -> Iterator[dict]:
            query_ids = to_values(queries["query_id"])
            item_ids = to_values(items["item_id"])
            query_matrix = to_matrix(queries["vector"])
            item_matrix = to_matrix(items["item_vector"])
            for start, scores in _score_chunks(queries, items, euclidean):
                row, column = _top_k_candidates(scores, k, min_score)
                score = scores[row, column]
                order = np.lexsort((column, -np.rint(score * 1e6), row))
                top_idx = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
                row = row[top_idx] + start
                column = column[top_idx]
                score = (
                    -np.linalg.norm(query_matrix[row] - item_matrix[column], axis=1)
                    if euclidean
                    else score[top_idx]
                )
                yield {
                    "query_id": query_ids[row],
                    "item_id": item_ids[column],
                    "score": score,
                }

        tile_top_k = self.apply(
            top_k_in_tile,
            {"query_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()},
        )
        return top_n_per_group(
            tile_top_k, "query_id", f"{rounded_sort_key('score')} DESC, item_id", k
        )

    def count_ahead(self) -> DataFrame:
        """Count the unseen items that outscore each probe. Queries need ``probe_ids`` and ``probe_scores`` arrays.

        Returns ``query_id``, ``probe_id`` and ``ahead``, where each tie counts as 0.5.
        """
        tile_counts = self.apply(
            _count_in_tile,
            {"query_id": pa.int64(), "probe_id": pa.int64(), "ahead": pa.float64()},
        )
        return sql(
            "SELECT query_id, probe_id, sum(ahead) AS ahead FROM $partial GROUP BY ALL",
            partial=tile_counts,
        )

    def apply(
        self, func: Callable[[pa.Table, pa.Table], Iterator[dict]], column_types: dict
    ) -> DataFrame:
        """Apply ``func`` to each tile that has both queries and items, passing the items sorted by id."""
        schema = pa.schema(column_types)

        def process_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
            results = (
                func(queries, items.sort_by("item_id"))
                if len(queries) and len(items)
                else []
            )
            batches = [pa.record_batch(result, schema=schema) for result in results]
            return pa.Table.from_batches(batches, schema).combine_chunks()

        tiles = self.queries.groupBy("tile", "task").cogroup(
            self.items.groupBy("tile", "task")
        )
        return tiles.applyInArrow(process_tile, from_arrow_schema(schema))


def _downcast_vectors(rows: DataFrame) -> DataFrame:
    """Cast each ``vector`` to single precision when lossless, as for trained vectors, to halve its shuffle size."""
    as_float = "cast(vector AS array<float>)"
    is_lossless = f"cast({as_float} AS array<double>) = vector"
    vector_exprs = (
        f"if({is_lossless}, {as_float}, NULL) AS _single",
        f"if({is_lossless}, NULL, vector) AS _double",
    )
    return rows.selectExpr("* EXCEPT (vector)", *vector_exprs)


def _upcast_vectors(rows: DataFrame, name: str) -> DataFrame:
    vector_expr = f"coalesce(cast(_single AS array<double>), _double) AS {name}"
    return rows.selectExpr("* EXCEPT (_single, _double)", vector_expr)


def _with_seen_items(queries: DataFrame, seen: DataFrame) -> DataFrame:
    """Add each query's array of seen items. Both inputs are already partitioned by task, so neither is reshuffled."""
    return sql(
        """
        SELECT * FROM $queries
        LEFT JOIN (
            SELECT tile, task, query_id, collect_list(item_id) AS seen FROM $seen GROUP BY ALL
        ) USING (tile, task, query_id)
        """,
        queries=queries,
        seen=seen,
    )


def _score_chunks(
    queries: pa.Table, items: pa.Table, euclidean: bool = False
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a tile's scores in chunks of queries, padded to whole stripes. Padding and seen pairs score ``-inf``."""
    query_matrix = to_matrix(queries["vector"])
    item_matrix = to_matrix(items["item_vector"])
    if euclidean:
        query_matrix = np.column_stack([query_matrix, np.ones(len(query_matrix))])
        item_matrix = np.column_stack(
            [item_matrix, -0.5 * np.square(item_matrix).sum(axis=1)]
        )
    item_ids, (seen_rows, seen_ids) = to_values(items["item_id"]), to_entries(
        queries["seen"]
    )
    in_tile = np.isin(seen_ids, item_ids)
    seen_rows = seen_rows[in_tile]
    seen_columns = np.searchsorted(item_ids, seen_ids[in_tile])
    padded = np.pad(
        item_matrix, [(0, -len(item_matrix) % _NUM_STRIPES), (0, 0)]
    ).T.copy()
    buffer = np.empty(
        (min(len(query_matrix), _CHUNK_ENTRIES // padded.shape[1] + 1), padded.shape[1])
    )
    for start in range(0, len(query_matrix), len(buffer)):
        chunk = query_matrix[start : start + len(buffer)]
        scores = np.matmul(chunk, padded, out=buffer[: len(chunk)])
        scores[:, len(item_matrix) :] = -np.inf
        seen_span = slice(*np.searchsorted(seen_rows, [start, start + len(chunk)]))
        scores[seen_rows[seen_span] - start, seen_columns[seen_span]] = -np.inf
        yield start, scores


def _top_k_candidates(
    scores: np.ndarray, k: int, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row (sorted) and column indices of all scores that may be in their row's top ``k`` at six decimals.

    The ``k``-th largest stripe maximum is a lower bound on the top ``k`` scores, so only stripes reaching it are scanned.
    """
    stripes = scores.reshape(len(scores), -1, _NUM_STRIPES)
    stripe_maxima = stripes.max(axis=1)
    lower_bound = (
        np.partition(stripe_maxima, -k, axis=1)[:, -k]
        if k <= _NUM_STRIPES
        else np.full(len(scores), -np.inf)
    )
    threshold = np.maximum(
        lower_bound - TIE_MARGIN - 1e-12 * np.abs(lower_bound), min_score
    )
    row, stripe = np.nonzero(stripe_maxima > threshold[:, None])
    hit, offset = np.nonzero(stripes[row, :, stripe] > threshold[row, None])
    return row[hit], offset * _NUM_STRIPES + stripe[hit]


def _count_in_tile(queries: pa.Table, items: pa.Table) -> Iterator[dict]:
    """Count the tile's unseen items that outscore each probe.

    Items that share categorical features are counted per group, minus their seen pairs. The rest are scored individually.
    """
    (probe_rows, probe_ids), (_, probe_scores) = to_entries(
        queries["probe_ids"]
    ), to_entries(queries["probe_scores"])
    query_matrix = to_matrix(queries["vector"])
    item_matrix = to_matrix(items["item_vector"])
    item_ids = to_values(items["item_id"])
    (groups, free_dims), ahead, is_ungrouped = (
        group_by_categorical_features(item_matrix),
        np.zeros(len(probe_rows)),
        np.ones(len(items), bool),
    )
    if groups and np.isfinite(query_matrix).all() and np.isfinite(probe_scores).all():
        probes = ScoreProbes(query_matrix, probe_rows, probe_scores, free_dims)
        for group in groups:
            ahead += probes.ahead_in_group(item_matrix[group])
            is_ungrouped[group] = False
        seen_rows, seen_ids = to_entries(queries["seen"])
        in_group = np.isin(seen_ids, item_ids[~is_ungrouped])
        ahead -= probes.ahead_in_pairs(
            item_matrix,
            seen_rows[in_group],
            np.searchsorted(item_ids, seen_ids[in_group]),
        )
    if is_ungrouped.any():
        offsets = np.searchsorted(probe_rows, np.arange(len(queries) + 1))
        thresholds = probe_scores[:, None] + [-SCORE_TOLERANCE, SCORE_TOLERANCE]
        counts_above = [
            _count_above(
                row, thresholds[offsets[query_idx] : offsets[query_idx + 1]].ravel()
            )
            for start, chunk in _score_chunks(queries, items.filter(is_ungrouped))
            for query_idx, row in enumerate(chunk, start)
        ]
        ahead += np.concatenate(counts_above).reshape(-1, 2).mean(axis=1)
    yield {
        "query_id": to_values(queries["query_id"])[probe_rows],
        "probe_id": probe_ids,
        "ahead": ahead,
    }


def _count_above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    if len(thresholds) <= 32:
        return np.array(
            [np.count_nonzero(scores > threshold) for threshold in thresholds]
        )
    return len(scores) - np.searchsorted(np.sort(scores), thresholds, side="right")
