"""Tests that incomplete table writes are ignored and user data is never deleted."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft import AppendTable, Store
from rowgraft.errors import ConfigurationError, InputError, OutputError
from rowgraft.io import scratch
from rowgraft.io.batches import UpsertTable
from rowgraft.io.location import Location, OwnedFolder
from rowgraft.io.tables import SUCCESS_MARKER, save_output
from rowgraft.session import run_concurrently
from tests.comparing import to_multiset


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def list_visible_files(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.glob("[!.]*"))


def test_save_output_rejects_missing_parent_and_existing_path(spark, tmp_path):
    with pytest.raises(OutputError, match="does not exist"):
        save_output(spark.range(1), tmp_path / "absent" / "out")
    save_output(spark.range(1), tmp_path / "out")
    with pytest.raises(OutputError, match="already exists"):
        save_output(spark.range(1), tmp_path / "out")


def test_save_output_can_overwrite_its_input_and_keeps_backup(spark, tmp_path):
    original_df = save_output(spark.range(2), tmp_path / "out")
    updated_df = save_output(
        original_df.selectExpr("id + 10 AS id"), tmp_path / "out", overwrite=True
    )
    assert to_multiset(updated_df) == to_multiset([(10,), (11,)])
    backup_paths = map(str, tmp_path.glob(".out.set-aside-*/*.parquet"))
    assert to_multiset(spark.read.parquet(*backup_paths)) == to_multiset([(0,), (1,)])


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(OutputError):
        OwnedFolder(Location(spark, tmp_path))


def test_partially_written_table_is_ignored_and_can_be_rewritten(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.save("raw.t", spark.range(5))
    with pytest.raises(OutputError):
        store.save("raw.t", spark.range(2))
    (tmp_path / "raw" / "t" / SUCCESS_MARKER).unlink()
    assert store.tables("raw") == []
    with pytest.raises(InputError):
        store.read("raw.t")
    store.save("raw.t", spark.range(2))
    store.save("raw.empty", spark.range(0))
    assert to_multiset(store.row_counts(["raw", "absent"])) == to_multiset(
        [("raw", "t", 2), ("raw", "empty", 0)]
    )


def test_batch_append_is_idempotent(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path / "t")
    with pytest.raises(InputError):
        append_table.read()
    for batch_id in (0, 1, 1, 0):
        append_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_multiset(append_table.read()) == to_multiset([(0,), (1,)])

    (tmp_path / "t" / "0000000001-rows" / SUCCESS_MARKER).unlink()
    assert (append_table.last_batch(), to_multiset(append_table.read())) == (
        0,
        to_multiset([(0,)]),
    )
    append_table.append(spark.range(1, 2), 1)
    assert to_multiset(AppendTable(spark, tmp_path / "t").read()) == to_multiset(
        [(0,), (1,)]
    )


def test_upsert_deletes_only_superseded_snapshots_from_current_run(
    spark, table, tmp_path
):
    changes_df = table("k int, n bigint", (1, 1))
    UpsertTable(spark, tmp_path, added_up).upsert(changes_df, 0)
    reopened_table = UpsertTable(spark, tmp_path, added_up, changes_per_snapshot=0)
    for batch_id in (0, 1, 2, 2, 3):
        reopened_table.upsert(changes_df, batch_id)
    assert to_multiset(reopened_table.read()) == to_multiset([(1, 4)])
    assert list_visible_files(tmp_path) == [
        f"000000000{batch_id}-snapshot" for batch_id in (0, 2, 3)
    ]


@pytest.mark.parametrize("size", [3, 20_000])
def test_upsert_defers_compaction_regardless_of_snapshot_size(spark, tmp_path, size):
    def make_batch(num_keys: int) -> DataFrame:
        return spark.range(num_keys).selectExpr("id AS k", "1L AS n")

    upsert_table = UpsertTable(spark, tmp_path, added_up, changes_per_snapshot=3)
    for batch_id, num_keys in enumerate([size, 2, 1]):
        upsert_table.upsert(make_batch(num_keys), batch_id)
    assert [name.split("-")[1] for name in list_visible_files(tmp_path)] == [
        "snapshot",
        "changes",
        "changes",
    ]
    assert to_multiset(upsert_table.read().filter("k < 3")) == to_multiset(
        [(0, 3), (1, 2), (2, 1)]
    )

    upsert_table.upsert(make_batch(size), 3)
    upsert_table.upsert(make_batch(1), 4)
    assert list_visible_files(tmp_path)[-1] == "0000000004-snapshot"
    assert to_multiset(upsert_table.read().filter("k < 3")) == to_multiset(
        [(0, 5), (1, 3), (2, 2)]
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    initial_files = set(list_visible_files(shared_dir))
    with scratch.scratch_scope():
        run_concurrently(spark, [lambda: scratch.materialize(spark.range(3))])
        session_scoped_df = scratch.materialize_for_session(spark.range(3))
        assert len(set(list_visible_files(shared_dir)) - initial_files) == 2
    assert len(set(list_visible_files(shared_dir)) - initial_files) == 1
    assert session_scoped_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="all executors share"):
        scratch.get_shared_folder(spark)


def test_only_latest_iteration_checkpoint_is_retained(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    initial_files = set(list_visible_files(shared_dir))
    checkpoints = scratch.IterationCheckpoints()
    df = spark.range(1)
    for _ in range(3):
        df = checkpoints.materialize(df.selectExpr("id + 1 AS id"))
    assert (
        len(set(list_visible_files(shared_dir)) - initial_files),
        to_multiset(df),
    ) == (1, to_multiset([(3,)]))
