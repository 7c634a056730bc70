"""Spark session configuration, checkpoint directory management, and DataFrame helpers."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SQL_SETTINGS = {
    # A popular movie or a shared account can make up a third of a table. Our joins keep such skewed keys on a
    # side that AQE can split; this forces the skew join optimization even when it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is below this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Broadcast thresholds: the maximum measured row count and total string size in bytes of a table.
BROADCAST_ROWS = 1_000_000
BROADCAST_TEXT_BYTES = 32 << 20


def build_session(
    app_name: str = "reelsift", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            **SQL_SETTINGS,
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune(spark: SparkSession) -> None:
    """Apply ``SQL_SETTINGS`` to an existing session without overriding values that are already set."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelsift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelsift-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def estimate_num_partitions(
    spark: SparkSession, rows: int, most_per_task: int, fewest_per_task: int = 1
) -> int:
    """Estimate the partition count for a stage that Spark cannot size from its input.

    The result is a multiple of the number of cores that the row count justifies, so tasks run in full waves.
    """
    num_cores = min(parallelism(spark), max(2, rows // fewest_per_task))
    return num_cores * max(1, math.ceil(rows / most_per_task / num_cores))


def is_broadcastable(max_rows: int, text_bytes: int = 0) -> bool:
    """Return whether a table's row count and total string size are within the broadcast thresholds."""
    return max_rows <= BROADCAST_ROWS and text_bytes <= BROADCAST_TEXT_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` is within the threshold, else a sort-merge join. Assumes narrow rows."""
    return df.hint("broadcast" if is_broadcastable(max_rows) else "merge")


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's centroids or evaluation metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def sql(statement: str, /, **dfs: DataFrame) -> DataFrame:
    """Run a Spark SQL statement, binding each ``$name`` placeholder to the DataFrame passed as ``name``."""
    spark = next(iter(dfs.values())).sparkSession
    template = re.sub(
        r"\$(\w+)", r"{\1}", statement.replace("{", "{{").replace("}", "}}")
    )
    # spark.sql() uncaches the DataFrames passed to it, so wrap each in a no-op filter to keep the originals cached.
    return spark.sql(template, **{name: df.where("true") for name, df in dfs.items()})
