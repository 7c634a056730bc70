"""Helpers for listing paths and creating marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the sorted paths matching a glob pattern, limited to the final ``last`` entries if given."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [
        statuses[i].getPath().toString()
        for i in range(len(statuses))[-last if last else 0 :]
    ]


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()
