"""Distributed sparse matrix factorization, with all row and column vectors kept in DataFrames.

Rows are hash-partitioned into cells of bounded size. In each round, a cell receives the vectors it references and
trains them for several epochs; the replicas of each column are then averaged, weighted by their pair counts (McDonald
et al., 2010). A row vector is shuffled once per round and has a single replica, unless the row is too large for a cell.

Negatives are sampled from one noise distribution over all columns, using the same method at every scale. Most of a
column's sampling weight goes to the cells that contain its pairs, so each cell is a representative sample of the
matrix. The rest is partitioned into blocks of bounded size, and each cell uses one block as a negative pool, rotating
every round (mixed negative sampling, Yang et al., 2020). Only the cells that contain a column's pairs update it, so
pool-only replicas never dilute the average. Cell assignment depends only on the data, so a given seed produces the
same model on any cluster.

Cells share most of their columns, so each task trains several cells sequentially. A column is shuffled once to each
task that needs it and replicated to the cells there, and its trained replicas are pre-aggregated within the task.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.functions.vectors import weighted_mean_vector
from reelsift.operators.arrays import from_matrix, to_entries, to_matrix, to_values
from reelsift.operators.gradients import NoiseDistribution, Objective, train_cell
from reelsift.session import materialize, sql, estimate_num_partitions

# Values of the ``side`` column in a vector table.
ROW, COLUMN = 0, 1

# Columns per block of the noise distribution. Frequent columns are replicated across blocks, at most doubling this.
COLUMNS_PER_BLOCK = 65_536
# Fraction of a column's sampling weight assigned to the negative pools. A column without pairs is fully pooled.
POOLED_FRACTION = 0.25

# Bounds on the pairs per cell: smaller cells produce noisier replicas, larger ones strain task memory.
MIN_PAIRS_PER_CELL = 5_000
MAX_PAIRS_PER_CELL = 500_000
# Target number of cells, subject to the bounds above.
DEFAULT_CELLS = 8
# A row that would exceed this fraction of a cell is split into slices by hashing its column IDs.
MAX_ROW_FRACTION = 0.25
# Maximum number of cells whose vectors one task sorts. The Python worker holds one cell at a time.
MAX_CELLS_PER_TASK = 6

# Maximum magnitude of the entries in an initial vector.
INIT_SCALE = 0.1

_REPLICAS_SCHEMA = pa.schema(
    {
        "side": pa.int32(),
        "id": pa.int64(),
        "weight": pa.float64(),
        "vector": pa.list_(pa.float32()),
    }
)


def random_vector(key: str, size: int, seed: int) -> str:
    """Return a SQL expression for a small initial vector that depends only on ``key`` and the seed."""
    entry_expr = f"float(xxhash64({key}, entry, {seed}L) * {INIT_SCALE / 2**63!r}D)"
    return f"transform(sequence(1, {size}), entry -> {entry_expr})"


def _load_cell_vectors(vectors: pa.ChunkedArray, row_indices: np.ndarray) -> np.ndarray:
    """Scatter the vectors into a matrix at ``row_indices``, one batch at a time to avoid an extra copy."""
    matrix = np.empty((row_indices.max() + 1, len(vectors[0])), np.float32)
    start = 0
    for batch in filter(len, vectors.chunks):
        matrix[row_indices[start : start + len(batch)]] = to_matrix(batch)
        start += len(batch)
    return matrix


def _load_cell_pairs(
    rows: pa.Table, unique_column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's row index, index into ``unique_column_ids`` and value, sorted by row and column."""
    row_indices, column_ids = to_entries(rows["column_ids"])
    order = np.lexsort((column_ids, row_indices))
    return (
        row_indices,
        np.searchsorted(unique_column_ids, column_ids[order]),
        to_entries(rows["column_values"])[1][order],
    )


def _cell_noise_distribution(
    columns: pa.Table, column_indices: np.ndarray, pair_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sampling probabilities and importance weights for a cell holding ``pair_fraction`` of all pairs."""
    local_weights, pooled_weights = (
        np.bincount(column_indices, to_values(columns[name]))
        for name in ("own_odds", "pooled_odds")
    )
    probabilities = (
        1 - POOLED_FRACTION
    ) * local_weights / pair_fraction + pooled_weights
    probabilities /= probabilities.sum()
    return probabilities, local_weights / local_weights.sum() / probabilities


class Factorization:
    """Factorizes a matrix given as a stored or materialized table of ``row_id``, ``column_id`` and ``value``.

    Vector tables have ``side``, ``id`` and ``vector``. If ``fixed`` column vectors (``id``, ``vector``) are given,
    only the rows are trained. They must cover every column in ``pairs`` and may include others.
    """

    def __init__(
        self,
        pairs: DataFrame,
        objective: Objective,
        rank: int,
        seed: int,
        fixed: DataFrame | None = None,
    ):
        self.pairs = pairs
        self.objective = objective
        self.rank = rank
        self.seed = seed
        self.fixed = fixed
        self._size, num_columns, content_hash = pairs.selectExpr(
            "count(*)",
            "approx_count_distinct(column_id)",
            f"hex(xxhash64(bit_xor(xxhash64(row_id, column_id, value)), {rank}, {seed}L))",
        ).first()
        self.column_blocks = max(
            1,
            math.ceil(
                (num_columns if fixed is None else fixed.count()) / COLUMNS_PER_BLOCK
            ),
        )
        self.cell_pairs = min(
            MAX_PAIRS_PER_CELL,
            max(MIN_PAIRS_PER_CELL, math.ceil(self._size / DEFAULT_CELLS)),
        )
        self.cells = max(1, math.ceil(self._size / self.cell_pairs))
        # Identifies the matrix, seed and partitioning, so that checkpoints are only resumed for the same problem.
        self.fingerprint = f"{content_hash}-{self.column_blocks}x{self.cells}"

    def _cell(self, row_expr: str, slice_expr: str) -> str:
        return f"int(pmod(hash(bigint({row_expr})) + {slice_expr}, {self.cells}))"

    @cached_property
    def lists(self) -> DataFrame:
        """The pairs grouped by row and ``cell``, with the number of ``slices`` that the row was split into."""
        max_row_pairs = math.ceil(MAX_ROW_FRACTION * self.cell_pairs)
        cell_expr = self._cell("row_id", "pmod(xxhash64(bigint(column_id)), slices)")
        lists = sql(
            f"""
            WITH sliced AS (
                SELECT p.*, coalesce(slices, 1) AS slices FROM $pairs p
                LEFT JOIN (
                    SELECT row_id, least(ceil(count(*) / {max_row_pairs}), {self.cells}) AS slices
                    FROM $pairs GROUP BY row_id HAVING count(*) > {max_row_pairs}
                ) hot ON p.row_id = hot.row_id
            )
            SELECT cell, id, slices, entries.column_id AS column_ids, entries.value AS column_values
            FROM (
                SELECT {cell_expr} AS cell, row_id AS id, slices,
                       collect_list(struct(column_id, float(value) AS value)) AS entries
                FROM sliced GROUP BY ALL
            )
            """,
            pairs=self.pairs,
        )
        return materialize(lists)

    @cached_property
    def _routes(self) -> DataFrame:
        """The routing table: each ``cell`` or ``block`` that needs a vector, with a column's sampling weights there."""
        column_values = self.pairs.selectExpr("column_id AS id", "value")
        if self.fixed is not None:
            column_values = column_values.unionByName(
                self.fixed.select("id"), allowMissingColumns=True
            )
        num_blocks = self.column_blocks
        num_replicas_expr = f"greatest(1, least(floor(odds / (SELECT avg(odds) FROM noise)), {num_blocks}))"
        routes = sql(
            f"""
            WITH noise AS (
                SELECT id, count(value) AS pairs,
                       power(coalesce(sum(abs(double(float(value)))), 0), {self.objective.draw_power}D) AS odds
                FROM $counted GROUP BY id
            ), held AS (
                SELECT cell, column_id AS id, count(*) AS pairs_here
                FROM $lists LATERAL VIEW explode(column_ids) AS column_id GROUP BY ALL
            )
            SELECT {ROW} AS side, id, cell, int(NULL) AS block, 0D AS own_odds, 0D AS pooled_odds FROM $lists
            UNION ALL
            SELECT {COLUMN}, id, cell, NULL, odds * pairs_here / pairs, 0D FROM held JOIN noise USING (id)
            UNION ALL
            SELECT {COLUMN}, id, NULL, int(pmod(hash(bigint(id)) + copy, {num_blocks})), 0D,
                   odds * if(pairs > 0, {POOLED_FRACTION}D, 1) * {num_blocks} / copies
            FROM (SELECT *, {num_replicas_expr} AS copies FROM noise) LATERAL VIEW explode(sequence(1, copies)) AS copy
            WHERE {self.objective.negatives} > 0
            """,
            lists=self.lists,
            counted=column_values,
        )
        return materialize(routes)

    def destinations(self, round_index: int) -> DataFrame:
        """Return each ``side`` and ``id`` once per ``destination`` cell that trains it or has it in its negative pool."""
        # With more blocks than cells, rotate by the number of cells so that all cells advance to unused blocks.
        rotation = round_index * (self.cells if self.cells < self.column_blocks else 1)
        first_cell = f"pmod(block - {rotation}, {self.column_blocks})"
        pool_cells = f"if({first_cell} < {self.cells}, sequence({first_cell}, {self.cells - 1}, {self.column_blocks}), array())"
        destination_expr = (
            f"explode(if(block IS NULL, array(cell), {pool_cells})) AS destination"
        )
        return self._routes.selectExpr("* EXCEPT (cell, block)", destination_expr)

    def fit(
        self,
        sync_epochs: Sequence[int],
        save: Callable[[DataFrame, int], DataFrame] | None = None,
        known: DataFrame | None = None,
        legs_before: int = 0,
    ) -> DataFrame:
        """Train up to the last epoch in ``sync_epochs``, averaging the replicas after each listed epoch.

        ``save`` receives the unevaluated vectors and the epoch after each round, and returns the persisted vectors; by
        default they are checkpointed. Rows and columns are warm-started from their ``known`` vectors, if any.
        ``legs_before`` is the number of rounds already completed, and offsets the rotation of the negative pools.
        """
        vectors = known
        for round_index, (start_epoch, end_epoch) in enumerate(
            itertools.pairwise([0, *sync_epochs])
        ):
            trained = self._train(
                self._routed(
                    vectors, legs_before + round_index, complete=round_index > 0
                ),
                round_index,
                end_epoch - start_epoch,
            )
            vectors = save(trained, end_epoch) if save else materialize(trained)
        return vectors

    @property
    def _tasks(self) -> int:
        return min(
            self.cells,
            estimate_num_partitions(
                self.pairs.sparkSession, self.cells, MAX_CELLS_PER_TASK
            ),
        )

    def _parcels(
        self, trained: DataFrame | None, round_index: int, complete: bool
    ) -> DataFrame:
        """Return each ``vector`` (null if uninitialized) once per ``task``, with its ``uses`` in that task's cells."""
        task_expr = f"destination % {self._tasks} AS task"
        use_expr = "struct(destination, own_odds, pooled_odds)"
        destinations = self.destinations(round_index).where(
            f"side = {COLUMN}" if complete else "true"
        )
        task_vectors = sql(
            f"SELECT side, id, {task_expr}, collect_list({use_expr}) AS uses FROM $wanted GROUP BY ALL",
            wanted=destinations.repartition(self._tasks, "side", "id"),
        )
        vector_expr = "cast(NULL AS array<float>)"
        if trained is not None:
            required_vectors = (
                trained.where(f"side = {COLUMN}") if complete else trained
            )
            task_vectors = task_vectors.join(required_vectors, ["side", "id"], "left")
            vector_expr = "vector"
        if self.fixed is not None:
            fixed = self.fixed.selectExpr(
                f"{COLUMN} AS side", "id", "cast(vector AS array<float>) AS fixed"
            )
            task_vectors = task_vectors.join(fixed, ["side", "id"], "left")
            vector_expr = f"coalesce(fixed, {vector_expr})"
        task_vectors = task_vectors.selectExpr(
            "side", "id", "task", "uses", f"{vector_expr} AS vector"
        )
        if not complete:
            return task_vectors
        # A row's cell is derived from its ID. Only the slices of oversized rows, a few per cell, need a lookup.
        row_vectors = sql(
            f"""
            SELECT side, id, {task_expr}, array({use_expr}) AS uses, vector
            FROM (
                SELECT *, coalesce(cell, {self._cell("id", "0L")}) AS destination, 0D AS own_odds, 0D AS pooled_odds
                FROM $rows LEFT JOIN $slices USING (id)
            )
            """,
            rows=trained.where(f"side = {ROW}"),
            slices=self.lists.where("slices > 1")
            .select("id", "cell")
            .hint("broadcast"),
        )
        return task_vectors.unionByName(row_vectors)

    def _routed(
        self, trained: DataFrame | None, round_index: int, complete: bool
    ) -> DataFrame:
        """Return each destination with its vector, partitioned by task. New vectors are initialized after the shuffle."""
        shuffled = self._parcels(trained, round_index, complete).repartitionById(
            self._tasks, "task"
        )
        vector_expr = (
            "vector"
            if complete
            else f"coalesce(vector, {random_vector('id, side', self.rank, self.seed)})"
        )
        initialized = shuffled.selectExpr(
            "* EXCEPT (vector)",
            "xxhash64(bigint(id)) AS id_hash",
            f"{vector_expr} AS vector",
        )
        return initialized.selectExpr("* EXCEPT (uses)", "inline(uses)")

    def _train(self, routed: DataFrame, round_index: int, epochs: int) -> DataFrame:
        objective = self.objective
        seed = self.seed
        num_pairs = self._size
        update_columns = self.fixed is None

        def train_group(
            key: tuple[pa.Scalar], rows: pa.Table, cell_vectors: pa.Table
        ) -> pa.Table:
            if not len(rows):
                return _REPLICAS_SCHEMA.empty_table()
            rows = rows.sort_by("id")
            is_column = to_values(cell_vectors["side"]) == COLUMN
            columns = cell_vectors.select(
                ["id", "id_hash", "own_odds", "pooled_odds"]
            ).filter(is_column)
            column_ids, first_indices, inverse_indices = np.unique(
                to_values(columns["id"]), return_index=True, return_inverse=True
            )
            vector_indices = np.searchsorted(
                to_values(rows["id"]), to_values(cell_vectors["id"])
            )
            vector_indices[is_column] = len(rows) + inverse_indices
            vectors = _load_cell_vectors(cell_vectors["vector"], vector_indices)
            row_indices, column_indices, values = _load_cell_pairs(rows, column_ids)
            # A row slice only knows the observed pairs for columns that hash to it, so restrict its negatives to those.
            num_slices = to_values(rows["slices"])
            column_hashes = to_values(columns["id_hash"])[first_indices]
            slice_masks = []
            for row in np.flatnonzero(num_slices > 1):
                pair_range = slice(*np.searchsorted(row_indices, [row, row + 1]))
                column_slices = column_hashes % num_slices[row]
                slice_masks.append(
                    (
                        pair_range,
                        column_slices
                        == column_slices[column_indices[pair_range.start]],
                    )
                )
            trained = train_cell(
                objective,
                (vectors[: len(rows)], vectors[len(rows) :]),
                (row_indices, column_indices, values),
                NoiseDistribution(
                    *_cell_noise_distribution(
                        columns, inverse_indices, len(row_indices) / num_pairs
                    ),
                    slice_masks,
                ),
                epochs,
                objective.step_size / math.sqrt(1 + round_index),
                update_columns,
                np.random.default_rng([seed, round_index, key[0].as_py()]),
            )
            replicas = []
            sides = [
                (ROW, to_values(rows["id"]), row_indices),
                (COLUMN, column_ids, column_indices),
            ]
            for side, ids, indices in sides if update_columns else sides[:1]:
                weights = np.bincount(indices).astype(float)
                updated = np.flatnonzero(weights)
                arrays = [
                    np.full(len(updated), side),
                    ids[updated],
                    weights[updated],
                    from_matrix(trained[side][updated]),
                ]
                replicas.append(pa.table(arrays, schema=_REPLICAS_SCHEMA))
            return pa.concat_tables(replicas)

        partitioned_rows = self.lists.selectExpr(
            "*", f"cell % {self._tasks} AS task"
        ).repartitionById(self._tasks, "task")
        left = partitioned_rows.groupBy("cell", "task")
        right = routed.groupBy("destination", "task")
        return sql(
            f"""
            SELECT side, id, cast({weighted_mean_vector("vector", "weight", self.rank)} AS array<float>) AS vector
            FROM $copies GROUP BY side, id
            """,
            copies=left.cogroup(right).applyInArrow(
                train_group, from_arrow_schema(_REPLICAS_SCHEMA)
            ),
        )
