import random
import shutil

import pytest

from reelsift.session import create_small_df
from reelsift.sources import tables
from reelsift.sources.store import Store
from reelsift.sources.tables import Table
from tests.helpers import assert_same_rows, collect_tuples

SCHEMA = "id bigint, name string"


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path / "keyed"), SCHEMA, ("id",))


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "a log"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, SCHEMA, values)


def test_create_if_absent_preserves_existing_table(log, rows):
    with pytest.raises(FileNotFoundError):
        log.read()
    log.create_if_absent()
    assert (
        log.read().dtypes == [("id", "bigint"), ("name", "string")]
        and collect_tuples(log.read()) == []
    )
    log.append(rows((1, "a")))
    log.create_if_absent()
    log.append(rows((1, "a")))
    assert collect_tuples(log.read()) == [(1, "a"), (1, "a")]


def test_failed_write_leaves_table_unchanged(keyed, rows, fail_once):
    keyed.replace(rows((1, "old")))
    fail_once("keyed")
    with pytest.raises(Exception, match="stopped for the test"):
        keyed.replace(rows((1, "new")), tag="second")
    assert collect_tuples(keyed.read()) == [(1, "old")] and not keyed.has("second")
    keyed.replace(rows((1, "new")), tag="second")
    assert collect_tuples(keyed.read()) == [(1, "new")]


def test_tagged_write_is_idempotent_and_returns_original_rows(log, rows):
    log.append(rows((1, "first")), tag="batch-0")
    assert collect_tuples(log.append(rows((2, "again")), tag="batch-0")) == [
        (1, "first")
    ]
    assert collect_tuples(log.read()) == [(1, "first")]


def test_upsert_replaces_deletes_and_reinserts_rows_by_key(keyed, rows):
    keyed.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    original_df = keyed.read()
    keyed.upsert(
        rows((1, "f"), (None, "g")), clear=rows((1, None), (2, None), (3, None))
    )
    keyed.upsert(rows((2, "h"), (2, "i"), (4, "j")))
    assert_same_rows(
        collect_tuples(keyed.read()),
        [(1, "f"), (None, "g"), (2, "h"), (2, "i"), (4, "j")],
    )
    assert original_df.count() == 5


def test_compaction_merges_change_sets_into_snapshot_and_preserves_tags(keyed, rows):
    for batch in range(4):
        keyed.upsert(rows((batch % 3, str(batch))), tag=f"batch-{batch}")
        if batch == 1:
            keyed.compact()
            keyed.compact()
    keyed.upsert(rows((0, "replayed")), tag="batch-0")
    assert [write.kind for write in keyed.writes()] == [
        "snapshot",
        "changes",
        "changes",
    ] * 2
    assert_same_rows(collect_tuples(keyed.read()), [(0, "3"), (1, "1"), (2, "2")])
    assert keyed.superseded() == [write.folder for write in keyed.writes()[:3]]


def test_compaction_preserves_concurrent_write(log, rows, monkeypatch):
    log.create_if_absent()
    log.append(rows((1, "before")))
    assemble = Table._assemble
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_assemble",
            lambda *args: [log.append(rows((2, "meanwhile"))), assemble(*args)][1],
        )
        log.compact()
    assert_same_rows(collect_tuples(log.read()), [(1, "before"), (2, "meanwhile")])


def test_auto_compaction_preserves_version_history(spark, keyed, rows, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 12)
    monkeypatch.setattr(tables, "WRITES_PER_GROUP", 4)
    rng, state = random.Random(0), dict.fromkeys(range(150), "first")
    keyed.replace(rows(*state.items()), size=len(state))
    expected = {1: state}
    for batch in range(22):
        upserted, deleted = rng.sample(range(0, 200, 5), 4), rng.sample(
            range(0, 200, 5), 2
        )
        keyed.upsert(
            rows(*((key, str(batch)) for key in upserted)),
            clear=rows(*((key, None) for key in deleted)),
        )
        state = {
            key: name for key, name in state.items() if key not in deleted
        } | dict.fromkeys(upserted, str(batch))
        expected[keyed.version()] = state
        assert len(keyed._live()) <= 6 and len(keyed._recent()) <= 10
    assert {write.kind for write in keyed.writes() if write.span > 1} == {
        "changes",
        "snapshot",
    }
    for version in (1, 7, 10, 16, 23):
        assert_same_rows(
            collect_tuples(keyed.read(version=version)), list(expected[version].items())
        )
        subset = dict(
            collect_tuples(
                keyed.read(rows((5, None), (60, None), (175, None)), version)
            )
        )
        assert (
            subset.items() <= expected[version].items()
            and {5, 60, 175} & expected[version].keys() <= subset.keys()
        )


def test_partial_compaction_after_full_compaction_does_not_depend_on_superseded_dirs(
    keyed, rows, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 50)
    keyed.replace(rows(*((key, "first") for key in range(100))), size=100)
    original_fold, superseded_dirs = Table._fold, []

    def inject_full_compaction(table, writes, start_index):
        if start_index:
            original_fold(table, writes[:-1], 0)
            superseded_dirs.extend(table.superseded())
        original_fold(table, writes, start_index)

    monkeypatch.setattr(Table, "_fold", inject_full_compaction)
    for batch in range(4):
        keyed.upsert(rows((batch, "later")))
    for path in superseded_dirs:
        shutil.rmtree(path)
    assert len(superseded_dirs) == 4
    assert_same_rows(
        collect_tuples(keyed.read()),
        [(key, "later" if key < 4 else "first") for key in range(100)],
    )


def test_append_only_table_auto_compacts_without_losing_rows(log, rows, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 1)
    for batch in range(21):
        log.append(rows((batch % 2, "line")), f"batch-{batch}")
    assert [write.span for write in log._live()] == [16, 4, 1]
    assert sorted(collect_tuples(log.read())) == [(0, "line")] * 11 + [(1, "line")] * 10


def test_multipart_write_is_atomic_and_resumes_from_failed_part(keyed, rows, fail_once):
    keyed.replace(rows((9, "old")))
    built_parts = []
    part_builders = [
        lambda part=part: built_parts.append(part) or rows((part, "new"))
        for part in range(4)
    ]
    fail_once("keyed", "part-2-all")
    with pytest.raises(Exception, match="stopped for the test"):
        keyed.replace_in_parts(part_builders, "same", "all")
    assert collect_tuples(keyed.read()) == [(9, "old")] and not keyed.has("all")
    for _ in range(2):
        keyed.replace_in_parts(part_builders, "same", "all")
    keyed.upsert(rows((3, "newer")))
    assert built_parts == [0, 1, 2, 2, 3]
    assert_same_rows(
        collect_tuples(keyed.read()), [(0, "new"), (1, "new"), (2, "new"), (3, "newer")]
    )


def test_rejects_unsupported_write_modes_and_invalid_tags(keyed, log, rows):
    with pytest.raises(ValueError, match="has keys"):
        keyed.append(rows())
    with pytest.raises(ValueError, match="no keys"):
        log.upsert(rows())
    with pytest.raises(ValueError, match="tag"):
        log.append(rows(), tag="../elsewhere")


def test_store_supports_table_path_override(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), {"movies": str(tmp_path / "catalog")})
    store["movies"].create_if_absent()
    assert [path.name for path in tmp_path.iterdir()] == ["catalog"]
