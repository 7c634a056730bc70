"""Helpers for passing texts to NumPy in size-bounded slices and indexing the resulting flat arrays.

Variable-length rows are stored as one flat array plus its offsets, called *bounds*: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum bytes of text that a task processes at a time, unless a single text is larger.
SLICE_BYTES = 1 << 20

# Idle Python workers retain the memory of their largest batch, so cap the batch size for long texts.
SQL_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element of the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a flat integer or boolean array."""
    return np.diff(lengths_to_bounds(values)[bounds])


def iter_bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    cumulative_weights = lengths_to_bounds(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_large_string_array(
    column: pa.Array | pa.ChunkedArray | Sequence[str],
) -> pa.LargeStringArray:
    """Convert a column to the input type of all text kernels, replacing nulls with empty strings."""
    if not isinstance(column, (pa.Array, pa.ChunkedArray)):
        column = pa.array(column, pa.large_string())
    texts = column.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def get_utf8_buffer(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and their bounds."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield the row range and texts of each size-bounded slice of a column."""
    texts = to_large_string_array(column)
    for row_slice in iter_bounded_slices(
        np.diff(get_utf8_buffer(texts)[1]), SLICE_BYTES
    ):
        yield row_slice, texts[row_slice]
    pa.default_memory_pool().release_unused()


def to_large_binary_array(
    values: np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Wrap each row of a flat array as one binary value, without copying the data."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


class _PickledByValue:
    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object together with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def make_record_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function, for use inside tasks, that builds a record batch with this schema from its columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def flat_map_texts(
    rows: DataFrame,
    kernel: Callable,
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Map each text to zero or more rows, without a shuffle.

    ``kernel(texts)`` returns the index of each output row's source text, followed by the columns of ``schema``.
    The columns in ``keep`` are passed through ahead of those, unless ``schema`` has a column of the same name.
    Invalid UTF-8 bytes reach the kernel as replacement characters.
    """
    kernel_schema = StructType.fromDDL(schema)
    build_batch = make_record_batch_builder(schema)
    passthrough_names = [
        name for name in keep if name.lower() not in kernel_schema.names
    ]
    input_df = rows.select(
        F.make_valid_utf8(text).alias("text"),
        *(F.col(name).alias(f"kept_{name}") for name in passthrough_names),
    )
    output_names = passthrough_names + kernel_schema.names
    _set_arrow_batch_limit(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                source_indices, *columns = kernel(texts)
                passthrough_columns = [
                    column[row_slice].take(np.asarray(source_indices, np.int64))
                    for column in batch.columns[1:]
                ]
                yield pa.record_batch(
                    passthrough_columns + build_batch(columns).columns,
                    names=output_names,
                )

    return input_df.mapInArrow(
        process_partition,
        StructType(
            [*rows.select(*passthrough_names).schema.toNullable(), *kernel_schema]
        ),
    )


def map_texts(
    rows: DataFrame,
    kernel: Callable,
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Like ``flat_map_texts``, but ``kernel`` returns only the output columns, with one row per text."""
    return flat_map_texts(
        rows, lambda texts: (np.arange(len(texts)), *kernel(texts)), schema, keep, text
    )
