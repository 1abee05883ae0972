import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallycast.schemas import DELETED
from tallycast.sources.scratch import new_scratch_dir, get_checkpoint_dir
from tallycast.sources.table import Table
from tests.samples import list_data_files, create_df

SCHEMA = {"key": "string", "label": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), SCHEMA, ("label",), free_text="label"
    )


def create_updates_df(table, *records):
    return create_df(table.spark, records, {**SCHEMA, DELETED: "boolean"}).fillna(False)


def read_sorted_rows(table):
    return sorted(table.read().collect(), key=lambda row: row.value)


def test_partition_values_round_trip_except_empty_string(table):
    labels = ["007", "A/B", "a b%20&=+", " ", "é", None]
    records = [("k", label, i) for i, label in enumerate(labels)]
    assert table.overwrite(create_updates_df(table, *records, ("k", "", 9))) == 7
    assert read_sorted_rows(table) == [*records, ("k", None, 9)]
    assert [
        table.read_partition(label).count() for label in ("007", "7", "A/B", "")
    ] == [1, 0, 1, 2]


def test_path_unsafe_partition_values_round_trip(table):
    labels = [
        "%" * 64,
        "%" * 65,
        "倉" * 5000,
        "a\0b",
        "__HIVE_DEFAULT_PARTITION__",
        "~sha256-0",
    ]
    records = [("k", label, i) for i, label in enumerate(labels)]
    table.overwrite(create_updates_df(table, *records))
    assert read_sorted_rows(table) == records
    assert [table.read_partition(label).collect() for label in labels] == [
        [record] for record in records
    ]
    table.upsert(
        create_updates_df(table, ("k", labels[1], 0, True), ("k", labels[2], 9)),
        ["key", "label"],
    )
    assert read_sorted_rows(table) == [records[0], *records[3:], ("k", labels[2], 9)]


@pytest.mark.parametrize("layout", [{}, {"partition_by": (), "free_text": None}])
def test_failed_overwrite_preserves_existing_rows(spark, table, layout):
    table = replace(table, **layout)
    table.overwrite(create_updates_df(table, ("k", "x", 1)))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "'k' AS key", "'x' AS label", "int(1 / (8 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    assert read_sorted_rows(table) == [("k", "x", 1)]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, monkeypatch):
    def fail_mid_commit(*_, **__):
        shutil.rmtree(Path(table.path, "label=x"))
        raise OSError("stopped")

    for _ in range(3):
        table.append(create_updates_df(table, ("k", "x", 1), ("k", None, 2)))
    expected = read_sorted_rows(table)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace_partitions", fail_mid_commit)
        table.compact(2**20)
    table.compact(2**20)
    assert (
        read_sorted_rows(table),
        len(list_data_files(table.path)),
        table.compact(2**20),
    ) == (expected, 2, 0)


def test_partition_write_has_bounded_parallelism(spark, table, many_tasks):
    table.overwrite(
        spark.range(0, 1000, 1, 40).selectExpr(
            "'k' AS key", "'hot' AS label", "int(id) AS value"
        )
    )
    assert 1 < len(list_data_files(table.path)) <= 4


def test_overwrite_clears_all_partitions_even_in_dynamic_mode(table, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(create_updates_df(table, ("k", "old", 1)))
    table.overwrite(create_updates_df(table))
    assert read_sorted_rows(table) == []
    assert table.read().columns == list(SCHEMA)


def test_replace_partitions_clears_stale_partitions_and_preserves_others(table):
    table.overwrite(
        create_updates_df(
            table,
            ("k", "spared", 1),
            ("k", "replaced", 2),
            ("k", "stale 5%/é", 3),
            ("k", None, 4),
        )
    )
    unaffected_files = {
        name for name in list_data_files(table.path) if "spared" in name
    }
    table.replace_partitions(
        create_updates_df(table, ("k", "replaced", 5)),
        [("replaced",), ("stale 5%/é",), (None,), ("absent",)],
    )
    assert read_sorted_rows(table) == [("k", "spared", 1), ("k", "replaced", 5)]
    assert unaffected_files <= list_data_files(table.path)


def test_upsert_inserts_updates_and_deletes_with_null_keys(table):
    table.upsert(
        create_updates_df(
            table, ("a", "x", 1), (None, "x", 2), ("b", "y", 3), ("c", "", 4)
        ),
        ["key", "label"],
    )
    table.upsert(
        create_updates_df(
            table, (None, "x", 5), ("b", "y", 0, True), ("c", "", 6), ("d", "z", 7)
        ),
        ["key", "label"],
    )
    assert read_sorted_rows(table) == [
        ("a", "x", 1),
        (None, "x", 5),
        ("c", None, 6),
        ("d", "z", 7),
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )
        == 4
    )


def test_upsert_interrupted_after_partition_drop_does_not_lose_rows(table, monkeypatch):
    def fail_mid_commit(*_, **__):
        shutil.rmtree(Path(table.path, "label=x"))
        raise OSError("stopped")

    table.overwrite(
        create_updates_df(table, ("unchanged", "x", 1), ("changed", "x", 2))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace_partitions", fail_mid_commit)
        table.upsert(create_updates_df(table, ("changed", "x", 3)), ["key"])
    table.upsert(create_updates_df(table, ("later", "y", 4)), ["key"])
    assert read_sorted_rows(table) == [
        ("unchanged", "x", 1),
        ("changed", "x", 3),
        ("later", "y", 4),
    ]


def test_append_ignores_uncommitted_files_from_killed_append(table):
    table.overwrite(create_updates_df(table, ("k", "x", 1)))
    orphan_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000/label=x"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        Path(table.path, *list_data_files(table.path)),
        orphan_dir / "part-killed.parquet",
    )
    table.append(create_updates_df(table, ("k", "x", 2)))
    assert [row.value for row in read_sorted_rows(table)] == [1, 2]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "work")
    second = new_scratch_dir(spark, "work")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_configured_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(Mock(sparkContext=context, conf={}))
