"""Vector columns cached as dense blocks for iterative algorithms."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.operators.arrays import to_matrix, to_values
from reelsift.session import estimate_num_partitions

# Bounds on vectors per task: fewer adds scheduling overhead to every iteration, more might not fit in the cache.
MIN_POINTS_PER_TASK = 20_000
MAX_POINTS_PER_TASK = 1_000_000

# Partial sums are merged on the executors until at most this many are left.
MERGE_FAN_IN = 64


class Points:
    """Cached vectors from a stored or materialised table. Use as a context manager to unpersist them on exit.

    Each vector gets a pseudo-random value between 0 and 1 (the ``luck`` column), hashed from the vector and the
    seed. Sampling is therefore independent of partitioning and deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, vector_col: str, seed: int = 0):
        self.count = rows.count()
        self._tasks = estimate_num_partitions(
            rows.sparkSession, self.count, MAX_POINTS_PER_TASK, MIN_POINTS_PER_TASK
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_matrix(batch["vector"])
                random_values = to_values(batch["luck"])
                yield pa.record_batch(
                    {"vectors": [vectors.tobytes()], "luck": [random_values.tobytes()]}
                )

        # Hash in single precision to ignore the low-order digits, which depend on the summation order of a mean.
        random_expr = f"(shiftrightunsigned(xxhash64(cast({vector_col} AS array<float>), {seed}L), 12) + 0.5D) / {2**52}D"
        partitioned_df = rows.selectExpr(
            f"{vector_col} AS vector", f"{random_expr} AS luck"
        ).repartition(self._tasks)
        self._blocks = partitioned_df.mapInArrow(
            pack_blocks, "vectors binary, luck binary"
        ).persist()

    def __enter__(self) -> "Points":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``block_fn`` over all blocks. It must map a matrix of vectors to a fixed-size 1-D array."""

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                block_fn(vectors) for vectors, _ in _unpack_points(batches)
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                np.frombuffer(partial.as_buffer())
                for batch in batches
                for partial in batch["part"]
            )

        partials_df, num_partitions = (
            self._blocks.mapInArrow(aggregate_blocks, "part binary"),
            self._tasks,
        )
        while num_partitions > MERGE_FAN_IN:
            num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                merge_partials, "part binary"
            )
        return sum(np.frombuffer(row.part) for row in partials_df.collect())

    def draw(
        self,
        sample_size: int,
        weight_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Sample up to ``sample_size`` distinct vectors, uniformly or weighted by ``weight_fn`` (Efraimidis-Spirakis)."""

        def sample_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vectors, random_values in _unpack_points(batches):
                weights = (
                    weight_fn(vectors) if weight_fn else np.ones(len(random_values))
                )
                unique_idx = np.unique(random_values, return_index=True)[1]
                unique_idx = unique_idx[weights[unique_idx] > 0]
                sampling_keys = -np.log(random_values[unique_idx]) / weights[unique_idx]
                sample_idx = np.argsort(sampling_keys)[:sample_size]
                sampled_vectors = pa.array(
                    [vector.tobytes() for vector in vectors[unique_idx[sample_idx]]],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"vector": sampled_vectors, "wait": sampling_keys[sample_idx]}
                )

        candidates_df = self._blocks.mapInArrow(
            sample_blocks, "vector binary, wait double"
        )
        sample_df = (
            candidates_df.dropDuplicates(["vector"]).orderBy("wait").limit(sample_size)
        )
        return np.array([np.frombuffer(row.vector) for row in sample_df.collect()])


def _unpack_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed_vectors, packed_random_values in zip(
            batch["vectors"], batch["luck"]
        ):
            random_values = np.frombuffer(packed_random_values.as_buffer())
            yield np.frombuffer(packed_vectors.as_buffer()).reshape(
                len(random_values), -1
            ), random_values


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(partials, None)
    if first is not None:
        yield pa.record_batch(
            {"part": [sum(partials, first).astype(np.float64).tobytes()]}
        )
