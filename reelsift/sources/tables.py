"""Versioned Parquet tables that store each commit in a new directory.

Parquet files are immutable, and a job cannot safely overwrite its own input. Each commit therefore goes to its own
directory and becomes visible once Spark writes the ``_SUCCESS`` marker. A failed write leaves the table unchanged,
and nothing is ever deleted. A table supports one writer at a time, apart from ``compact``.

Every few commits are compacted into one, bucketed by a hash of the first key column, and compacted commits of similar
size are merged in turn. A read therefore scans few directories regardless of the number of commits, and only the
requested buckets in each, while each row is rewritten a logarithmic number of times.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.session import create_small_df, sql
from reelsift.sources.bundles import BundleSpec
from reelsift.sources.paths import create_empty_file, glob_paths

# Target bucket size for keyed tables. The bucket count is capped to limit the number of directories.
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 16_384

# Compact once this many commits accumulate. An earlier compacted commit is included unless it is more than
# COMPACTION_RATIO times larger.
COMPACTION_INTERVAL = 4
COMPACTION_RATIO = 3

# Commits are grouped into directories of this size, so finding the latest does not require listing them all.
WRITES_PER_GROUP = 32

# Commit kinds that contain the full table.
_SNAPSHOT_KINDS = ("snapshot", "bundles", "parts")

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# A row filter that depends only on the key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """Metadata for a full snapshot (``snapshot``, ``bundles`` or ``parts``), an ``append`` or an upsert (``changes``).

    A compacted commit takes the ``number`` of the last commit in its ``span``. If ``buckets`` is nonzero, the commit
    is partitioned into that many buckets and contains approximately ``rows`` rows.
    """

    number: int
    span: int
    buckets: int
    rows: int
    kind: str
    tag: str
    folder: str


class Table:
    """A versioned Parquet table. Tables with ``keys`` support upserts; tables without support appends.

    Every write takes an optional ``tag`` as an idempotency key. A write whose tag is already committed is skipped, so
    a restarted job or a replayed micro-batch can repeat its steps without creating duplicates. A tag is retained for
    at least ``WRITES_PER_GROUP`` commits. Writes return the stored rows, including columns outside ``schema``, which
    ``read`` omits. If ``bundling`` is set, ``replace`` also accepts bundled rows and stores them in that form.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: tuple[str, ...] = (),
        bundling: BundleSpec | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.bundling = bundling

    def writes(self) -> list[Commit]:
        """Return all completed commits, including compactions, oldest first."""
        return self._finished("*")

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which increases with every data change and is 0 before the first commit."""
        return max((commit.number for commit in self._recent()), default=0)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._tagged(self._recent(), tag) is not None

    def read(
        self,
        lookup_keys: DataFrame | None = None,
        version: int | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the latest version, or the given ``version``. Later commits do not affect the returned DataFrame.

        ``lookup_keys`` enables bucket pruning: rows whose first key value does not appear in it may be omitted.
        ``key_filter`` is applied before stored changes are merged in, so the rows it drops are never shuffled.
        """
        commits = self._live(version)
        if not commits:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._assemble(commits, lookup_keys, key_filter)

    def read_bundled(self) -> DataFrame:
        """Read the table like ``read``, but keep the rows bundled if the latest commit stored them that way."""
        commits = self._live()
        if len(commits) == 1 and self._bundled(commits[0]):
            return self._files(f"{self.schema}, {self.bundling.schema}", commits)
        return self.read()

    def create_if_absent(self) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.replace_with([])

    def replace(
        self, rows: DataFrame, tag: str = "", size: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, bucketing them on write if ``size`` gives an estimated row count."""
        return self._add(
            "bundles" if self.bundling and self.bundling.used_in(rows) else "snapshot",
            rows,
            tag,
            size,
        )

    def replace_with(self, rows: Iterable[tuple], tag: str = "") -> DataFrame:
        """Overwrite the table with a small collection of local rows."""
        return self.replace(
            create_small_df(self.spark, self.schema, rows).coalesce(1), tag
        )

    def replace_in_parts(
        self, parts: Sequence[Callable[[], DataFrame]], name: str, tag: str = ""
    ) -> DataFrame:
        """Atomically overwrite the table with the union of ``parts``, writing one part at a time.

        Retrying a failed call with the same ``name`` on an unchanged table computes only the missing parts.
        """
        commit = self._tagged(self._recent(), tag)
        if commit is None:
            commit = self._new(
                self.version() + 1, 1, None, "parts", tag, f"{name}-of-{len(parts)}"
            )
            completed_parts = self._parts(commit)
            for index, build_part in enumerate(parts):
                if index not in completed_parts:
                    part_dir = f"{commit.folder}/{index}.{uuid.uuid4().hex[:8]}"
                    self._store(
                        build_part(),
                        commit._replace(tag=f"part-{index}-{tag}", folder=part_dir),
                    )
            create_empty_file(self.spark, f"{commit.folder}/_SUCCESS")
        return self._scan(self.schema, [commit])

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` without checking them against existing data."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert")
        return self._add("append", rows, tag)

    def upsert(
        self, rows: DataFrame, tag: str = "", clear: DataFrame | None = None
    ) -> DataFrame:
        """Replace all stored rows whose key appears in ``rows`` or ``clear`` with ``rows``, writing only the delta."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append")
        self.create_if_absent()
        changes = rows.selectExpr("*", "false AS _deleted")
        if clear is not None:
            changes = changes.unionByName(
                clear.selectExpr(*self.keys, "true AS _deleted"),
                allowMissingColumns=True,
            )
        written_df = self._add(
            "changes", changes.selectExpr("*", f"{self.version() + 1} AS _write"), tag
        )
        return written_df.filter("NOT _deleted").drop("_deleted", "_write")

    def ensure_buckets(self) -> None:
        """Bucket a large table if it is not bucketed yet. Call this before a stream starts looking up keys in it."""
        commits = self._live()
        if (
            commits
            and not commits[0].buckets
            and self._scan(self.schema, commits).count() > ROWS_PER_BUCKET
        ):
            self._fold(commits, 0)

    def compact(self) -> None:
        """Compact all commits into one snapshot so older directories can be deleted. Safe while a stream is writing."""
        commits = self._live()
        if len(commits) > 1 or commits and self.keys and not commits[0].buckets:
            self._fold(commits, 0)

    def superseded(self, keep: int | None = None) -> list[str]:
        """Return the directories needed by neither the current version nor version ``keep``.

        They can be deleted once no job is reading them or needs another version. The latest tagged commit is
        retained so that a restarted job can find it.
        """
        commits = self.writes()
        retained = (
            self._live()
            + self._live(keep)
            + [commit for commit in commits if commit.tag][-1:]
        )
        return [commit.folder for commit in commits if commit not in retained]

    def _finished(self, group: str, number: str = "*") -> list[Commit]:
        commits = []
        for marker in glob_paths(
            self.spark, f"{self.path}/{group}/{number}-*.*.*.*/_SUCCESS"
        ):
            group_dir, name = marker.split("/")[-3:-1]
            numeric_fields, kind, tag, _ = name.split(".")
            commits.append(
                Commit(
                    *map(int, numeric_fields.split("-")),
                    kind,
                    tag,
                    f"{self.path}/{group_dir}/{name}",
                )
            )
        return sorted(commits)

    def _recent(self) -> list[Commit]:
        groups = glob_paths(self.spark, f"{self.path}/[0-9]*", last=2)
        return [
            commit
            for group in groups
            for commit in self._finished(group.rpartition("/")[2])
        ]

    def _live(self, version: int | None = None) -> list[Commit]:
        """Return a version's commits, oldest first, preferring the widest compactions whose predecessors exist."""
        recent_commits = self._recent()

        def resolve_chain(number: int) -> list[Commit] | None:
            candidates = [
                commit for commit in recent_commits if commit.number == number
            ]
            for commit in reversed(
                candidates or self._finished(self._group(number), f"{number:06d}")
            ):
                if commit.kind in _SNAPSHOT_KINDS or commit.span == number:
                    return [commit]
                if predecessors := resolve_chain(number - commit.span):
                    return [*predecessors, commit]
            return None

        live_commits = (
            resolve_chain(version or recent_commits[-1].number)
            if recent_commits
            else []
        )
        if live_commits is None:
            raise FileNotFoundError(
                f"Folders that are still needed are missing from {self.path}"
            )
        return live_commits

    def _parts(self, commit: Commit) -> dict[int, str]:
        names = (
            marker.split("/")[-2]
            for marker in glob_paths(self.spark, f"{commit.folder}/*.*/_SUCCESS")
        )
        return {
            int(name.partition(".")[0]): f"{commit.folder}/{name}" for name in names
        }

    @staticmethod
    def _group(number: int) -> str:
        return f"{number // WRITES_PER_GROUP:08d}"

    @staticmethod
    def _tagged(commits: list[Commit], tag: str) -> Commit | None:
        return next((commit for commit in commits if tag and commit.tag == tag), None)

    def _bucket(self, num_buckets: int) -> str:
        return (
            f"pmod(hash(string({self.keys[0]})), {num_buckets})"
            if num_buckets > 1
            else "0"
        )

    def _new(
        self,
        number: int,
        span: int,
        size: int | None,
        kind: str,
        tag: str = "",
        name: str = "",
    ) -> Commit:
        if not re.fullmatch(r"[\w-]*", tag + name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag + name!r}"
            )
        max_buckets = MAX_BUCKETS if self.keys else 1
        num_buckets = (
            0
            if size is None
            else min(max_buckets, max(1, math.ceil(size / ROWS_PER_BUCKET)))
        )
        dir_name = f"{number:06d}-{span}-{num_buckets}-{size or 0}.{kind}.{tag}.{name or uuid.uuid4().hex[:8]}"
        return Commit(
            number,
            span,
            num_buckets,
            size or 0,
            kind,
            tag,
            f"{self.path}/{self._group(number)}/{dir_name}",
        )

    def _store(self, rows: DataFrame, commit: Commit) -> None:
        writer = rows.write
        if commit.buckets > 1:
            bucketed_df = rows.selectExpr(
                "*", f"{self._bucket(commit.buckets)} AS bucket"
            ).hint("rebalance", "bucket")
            writer = bucketed_df.sortWithinPartitions(
                "bucket", self.keys[0]
            ).write.partitionBy("bucket")
        writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(commit.folder)

    def _add(
        self, kind: str, rows: DataFrame, tag: str, size: int | None = None
    ) -> DataFrame:
        recent_commits = self._recent()
        commit = self._tagged(recent_commits, tag)
        if commit is None:
            commit = self._new(
                recent_commits[-1].number + 1 if recent_commits else 1,
                1,
                size,
                kind,
                tag,
            )
            self._store(rows, commit)
        if kind not in _SNAPSHOT_KINDS:
            self._fold_if_due()
        return self._scan(
            (self.bundling.rows(rows) if kind == "bundles" else rows).schema.toDDL(),
            [commit],
        )

    def _fold_if_due(self) -> None:
        commits = self._live()
        start = sum(commit.buckets > 0 for commit in commits)
        if len(commits) - start < COMPACTION_INTERVAL:
            return
        row_count = self._scan(self.schema, commits[start:]).count()
        while start and commits[start - 1].rows <= max(
            COMPACTION_RATIO * row_count, ROWS_PER_BUCKET
        ):
            start -= 1
            row_count += commits[start].rows
        self._fold(commits, start)

    def _fold(self, commits: list[Commit], start: int) -> None:
        """Compact the live commits from index ``start`` onward. A partial compaction retains tombstones."""
        number = commits[-1].number
        row_count = self._scan(self.schema, commits[start:]).count()
        if not start:
            kind, rows = "snapshot", self._assemble(commits)
        elif self.keys:
            kind = "changes"
            rows = self._newest(self._changes(commits[start:]))
        else:
            kind = "append"
            rows = self._scan(self.schema, commits[start:])
        compacted = self._new(
            number,
            number - (commits[start - 1].number if start else 0),
            row_count,
            kind,
        )
        self._store(
            rows.hint("rebalance") if self.keys and compacted.buckets == 1 else rows,
            compacted,
        )

    def _bundled(self, commit: Commit) -> bool:
        return self.bundling is not None and commit.kind in ("bundles", "parts")

    def _scan(
        self,
        schema: str,
        commits: list[Commit],
        bucket_ids: dict[int, list[int]] | None = None,
    ) -> DataFrame:
        """Read the rows of the given commits. ``bucket_ids`` maps each bucket count to the buckets to read."""
        if any(map(self._bundled, commits)):
            return self.bundling.rows(
                self._files(f"{schema}, {self.bundling.schema}", commits, bucket_ids)
            )
        return self._files(schema, commits, bucket_ids)

    def _files(
        self,
        schema: str,
        commits: list[Commit],
        bucket_ids: dict[int, list[int]] | None = None,
    ) -> DataFrame:
        bucketed_dfs, paths = [], []
        for commit in commits:
            if commit.buckets > 1:
                df = self.spark.read.schema(f"{schema}, bucket int").parquet(
                    commit.folder
                )
                bucketed_dfs.append(
                    df.filter(F.col("bucket").isin(bucket_ids[commit.buckets]))
                    if bucket_ids
                    else df
                )
            else:
                paths += (
                    self._parts(commit).values()
                    if commit.kind == "parts"
                    else [commit.folder]
                )
        unbucketed_dfs = (
            [self.spark.read.schema(schema).parquet(*paths)] if paths else []
        )
        return reduce(
            DataFrame.unionByName,
            unbucketed_dfs + [df.drop("bucket") for df in bucketed_dfs],
        )

    def _changes(
        self, commits: list[Commit], bucket_ids: dict[int, list[int]] | None = None
    ) -> DataFrame:
        return self._scan(
            f"{self.schema}, _write int, _deleted boolean", commits, bucket_ids
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _write DESC) AS _age"
        return changes.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")

    def _assemble(
        self,
        commits: list[Commit],
        lookup_keys: DataFrame | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        (base, *deltas), bucket_ids = commits, {}
        if lookup_keys is not None and (
            bucket_counts := {
                commit.buckets for commit in commits if commit.buckets > 1
            }
        ):
            bucket_ids_df = lookup_keys.selectExpr(
                *(f"collect_set({self._bucket(count)})" for count in bucket_counts)
            )
            bucket_ids = dict(zip(bucket_counts, bucket_ids_df.first()))
        rows = self._scan(self.schema, [base] if self.keys else commits, bucket_ids)
        rows = key_filter(rows) if key_filter else rows
        if not (deltas and self.keys):
            return rows
        changes = self._changes(deltas, bucket_ids)
        changes = key_filter(changes) if key_filter else changes
        merged_df = sql(
            f"""
            SELECT * FROM $rows r LEFT ANTI JOIN $changes c ON {" AND ".join(f"r.{k} <=> c.{k}" for k in self.keys)}
            UNION ALL
            SELECT {", ".join(rows.columns)} FROM $newest WHERE NOT _deleted
            """,
            rows=rows,
            changes=changes,
            newest=self._newest(changes) if len(deltas) > 1 else changes,
        )
        # A row may be stale unless its bucket was read in every commit.
        for num_buckets, selected_ids in bucket_ids.items():
            merged_df = merged_df.filter(
                F.expr(self._bucket(num_buckets)).isin(selected_ids)
            )
        return merged_df
