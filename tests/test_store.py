"""Tests for atomic multi-table commits and the shared scratch workspace."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from platemark import files, workspace
from platemark.sources.store import Store
from tests.support import to_multiset


def test_transaction_is_visible_only_after_publish(spark, store):
    txn = store.begin()
    txn.replace("a", spark.range(3))
    txn.append("b", spark.range(2))
    assert txn.table("a").count() == 3
    assert store.current().tables == {}
    txn.publish()
    assert [store.current().table(name).count() for name in "ab"] == [3, 2]


def test_readers_have_snapshot_isolation(spark, store):
    original_df = store.replace("a", spark.range(3))
    store.replace("a", original_df.filter("id > 1"))
    assert original_df.count() == store.version(1).table("a").count() == 3
    assert store.current().table("a").collect() == [(2,)]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.replace("a", spark.range(3))
    copied_df = (
        Store(spark, shutil.copytree(store.root, f"{tmp_path}/copy"))
        .current()
        .table("a")
    )
    assert copied_df.count() == 3 and all(
        "/copy/a/" in path for path in copied_df.inputFiles()
    )


def test_second_concurrent_writer_fails(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.marks["winner"], second_txn.marks["winner"] = 1, 2
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()
    assert store.current().marks == {"winner": 1}


def test_current_returns_latest_version(store):
    for version in range(18):
        assert store.current().number == version
        store.begin().publish()


def test_compaction_preserves_rows_and_leaves_old_directories_unused(spark, store):
    for _ in range(2):
        txn = store.begin()
        txn.append("a", spark.range(2))
        txn.publish()
    uncompacted_dirs = store.current().folders("a")
    assert store.unused_folders() == []
    store.compact()
    assert to_multiset(store.current().table("a")) == {(0,): 2, (1,): 2}
    assert store.unused_folders() == sorted(uncompacted_dirs)


def test_unlist_removes_single_file_from_table(spark, store):
    removed, *remaining = sorted(
        store.replace("a", spark.range(3, numPartitions=3)).inputFiles()
    )
    txn = store.begin()
    txn.unlist("a", [files.uri_to_path(removed)])
    assert sorted(txn.table("a").inputFiles()) == remaining


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        (df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(5))
        )
        scratch_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert df.count() == 5
    assert not scratch_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
