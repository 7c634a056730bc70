"""Count the tokens per document in flat, unindexed token files.

These files contain only token ids, with a separator after each document. Each file is split into blocks that tasks
read and scan independently. A document may span any number of blocks: a prefix scan over per-block summaries gives
each block the number of documents that ended before it and the offset of the previous separator.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.batches import make_record_batch_builder
from reelsift.session import materialize, sql, estimate_num_partitions

BLOCK_TOKENS = 8 << 20
BLOCKS_PER_TASK = 8
# The prefix scan has two levels: within groups of this many blocks, then across the groups of a file.
STRETCH_BLOCKS = 4096
# URI schemes for which PyArrow supports random-access reads.
SEEKABLE_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")

_SEPARATORS_SCHEMA = (
    "path string, block bigint, file_tokens bigint, places array<bigint>"
)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _read_range(path: str, start: int, length: int) -> bytes:
    fs, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    with fs.open_input_file(fs_path) as file:
        return file.read_at(length, start)


def _resolve_mount_paths(spark: SparkSession, path: str) -> Column:
    """Return a column with the physical path of each file under ``path``, resolving mounts such as ``viewfs``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    while not fs.exists(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    logical_root = fs.makeQualified(hadoop_path).toString()
    physical_root = fs.resolvePath(hadoop_path).toString()
    resolved_path = F.concat(
        F.lit(physical_root), F.substr("path", F.lit(len(logical_root) + 1))
    )
    return F.when(F.col("path").startswith(logical_root), resolved_path).otherwise(
        F.col("path")
    )


def _blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return ``path, block, file_tokens`` and the resolved ``source`` path for every block.

    ``data`` holds the block's bytes if any source is not seekable, and is null otherwise.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("*", f"length DIV {id_bytes} AS file_tokens")
    )
    block_index = F.expr(
        f"explode(sequence(0, (file_tokens - 1) DIV {block_tokens})) AS block"
    )
    source = _resolve_mount_paths(spark, path).alias("source")
    blocks = files.filter("file_tokens > 0").select(
        "path", block_index, "file_tokens", source, "content"
    )
    num_blocks, seekable = blocks.selectExpr(
        "count(*)", f"every(split_part(source, ':', 1) IN {SEEKABLE_SCHEMES})"
    ).first()
    if not seekable:
        block_bytes = block_tokens * id_bytes
        return blocks.selectExpr(
            "* EXCEPT (content)",
            f"substring(content, int(1 + block * {block_bytes}), {block_bytes}) AS data",
        )
    block_metadata = blocks.selectExpr("* EXCEPT (content)", "binary(NULL) AS data")
    return block_metadata.repartition(
        estimate_num_partitions(spark, num_blocks, BLOCKS_PER_TASK), "path", "block"
    )


def _find_separators(
    blocks: DataFrame, separator: int, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    build_batch = make_record_batch_builder(_SEPARATORS_SCHEMA)
    block_bytes = block_tokens * id_type.itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, file_tokens, source, preloaded in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                data = preloaded or _read_range(
                    source, block * block_bytes, block_bytes
                )
                ids = np.frombuffer(data, id_type, len(data) // id_type.itemsize)
                offsets = np.flatnonzero(ids == separator) + block * block_tokens
                yield build_batch([[path], [block], [file_tokens], [offsets]])

    return blocks.mapInArrow(scan_blocks, _SEPARATORS_SCHEMA)


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, ordinal, start, n_tokens, terminated`` for each document in the files at ``path``.

    ``ordinal`` is the document's zero-based index within its file, ``start`` is the offset of its first token, and
    ``n_tokens`` excludes the separator. Two consecutive separators delimit an empty document. Tokens after a file's
    last separator form a document with ``terminated`` set to false; trailing bytes too short for an id are ignored.
    Empty files and directories produce no rows. ``id_type`` is a NumPy dtype.

    Files on ``SEEKABLE_SCHEMES``, or on mounts backed by them, can be any size. On other file systems Spark loads
    each file in full, which limits it to 2 GB.
    """
    dtype = np.dtype(id_type)
    separators = _find_separators(
        _blocks(spark, path, dtype.itemsize, block_tokens),
        separator,
        dtype,
        block_tokens,
    )
    return sql(
        f"""
        WITH blocks AS (
            SELECT *, block DIV {STRETCH_BLOCKS} AS stretch, size(places) AS ended, array_max(places) AS last
            FROM $found
        ), stretches AS (
            SELECT path, stretch, sum(sum(ended)) OVER earlier AS ended_before,
                   max(max(last)) OVER earlier AS last_before
            FROM blocks GROUP BY path, stretch
            WINDOW earlier AS (PARTITION BY path ORDER BY stretch {_PRECEDING_ROWS_FRAME})
        ), stitched AS (
            SELECT path, file_tokens,
                   coalesce(ended_before, 0) + coalesce(sum(ended) OVER earlier, 0) AS first_ordinal,
                   coalesce(max(last) OVER earlier, last_before, -1) AS previous,
                   if((block + 1) * {block_tokens} < file_tokens, places, array_append(places, file_tokens)) AS stops
            FROM blocks JOIN stretches USING (path, stretch)
            WINDOW earlier AS (PARTITION BY path, stretch ORDER BY block {_PRECEDING_ROWS_FRAME})
        ), documents AS (
            SELECT path, first_ordinal + number AS ordinal, span.*, span.stop < file_tokens AS terminated
            FROM stitched
            LATERAL VIEW posexplode(
                transform(stops, (stop, i) -> struct(coalesce(get(stops, i - 1), previous) + 1 AS start, stop AS stop))
            ) AS number, span
        )
        SELECT path, ordinal, start, stop - start AS n_tokens, terminated
        FROM documents WHERE terminated OR start < stop
        """,
        found=materialize(separators),
    )
