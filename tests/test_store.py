"""Tests for the table store, published listings and scratch storage."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.listings import latest_version_path, publish_json
from followtrail.sources.scratch import materialize, scratch_scope, get_shared_folder
from followtrail.sources.store import UNDATED, Store
from followtrail.sources.tables import ACCOUNTS, PROFILES
from tests.support import (
    SimulatedCrash,
    append_rows,
    make_df,
    read_published_lines,
    sorted_rows,
    snapshot,
    write_rows,
)

ANN = (1, "ann", "active", None)
HISTORY = [
    snapshot(1, 1, 10, "03-09 23:59:59.999999"),
    snapshot(2, 1, 11, "03-10 02:30:00.000001"),
    snapshot(3, 2, 12, "03-10"),
    snapshot(4, None, None, None),
]


def day_folders(store, day):
    return [
        folder for folder in store.current().locations(PROFILES) if f"={day}/" in folder
    ]


def test_missing_table_reads_as_empty(store):
    assert not store.current().has(ACCOUNTS)
    assert store.read(ACCOUNTS).dtypes == list(ACCOUNTS.types.items())
    assert store.read(ACCOUNTS).isEmpty()


def test_rows_round_trip_and_reads_prune_day_partitions(store):
    pre_gregorian_row = (5, 1, 0, "", "", "", datetime(1500, 1, 1))
    append_rows(store, PROFILES, [*HISTORY, pre_gregorian_row])
    assert sorted_rows(store.read(PROFILES)) == [*HISTORY, pre_gregorian_row]
    pruned_df = store.read(PROFILES, ["2024-03-10", UNDATED])
    assert sorted_rows(pruned_df) == HISTORY[1:]
    assert len(pruned_df.inputFiles()) == 2


def test_transactions_are_atomic(spark, store):
    append_rows(store, PROFILES, HISTORY)
    with pytest.raises(SimulatedCrash), store.change() as txn:
        txn.append(ACCOUNTS, make_df(spark, ACCOUNTS, [ANN]))
        txn.replace(PROFILES, txn.read(PROFILES).filter("id = 1"))
        assert txn.read(PROFILES).count() == 1
        raise SimulatedCrash
    assert not store.current().has(ACCOUNTS)
    assert sorted_rows(store.read(PROFILES)) == HISTORY


def test_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.change() as txn:
        txn.create(PROFILES)
        append_rows(store, ACCOUNTS, [ANN])
    assert sorted_rows(store.read(ACCOUNTS)) == [ANN]


def test_only_folders_with_changed_rows_are_rewritten(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store with spaces"))
    append_rows(store, PROFILES, HISTORY)
    folders_before = set(store.current().locations(PROFILES))
    pre_merge_df = store.read(PROFILES)
    affected_folders = day_folders(store, "2024-03-10")
    updated_row = snapshot(3, 2, 99, "03-11")
    with store.change() as txn:
        txn.merge(PROFILES, make_df(spark, PROFILES, [updated_row]), ["id"])
    assert sorted_rows(store.read(PROFILES)) == [*HISTORY[:2], updated_row, HISTORY[3]]
    assert [
        *folders_before - set(store.current().locations(PROFILES))
    ] == affected_folders
    assert store.obsolete_folders() == affected_folders
    assert sorted_rows(pre_merge_df) == HISTORY


@pytest.mark.parametrize("attached", [False, True])
def test_overwriting_day_partition_preserves_other_partitions(
    spark, store, tmp_path, attached
):
    source = tmp_path / "old.parquet"
    write_rows(source, PROFILES, HISTORY)
    original_bytes = source.read_bytes()
    new_row = snapshot(9, 1, 5, "03-10")
    with store.change() as txn:
        if attached:
            txn.attach(PROFILES, str(source))
        else:
            txn.append(PROFILES, PROFILES.read(spark, str(source)))
        txn.replace_days(PROFILES, ["2024-03-10"], make_df(spark, PROFILES, [new_row]))
    assert sorted_rows(store.read(PROFILES)) == [HISTORY[0], HISTORY[3], new_row]
    assert source.read_bytes() == original_bytes


def test_scratch_store_does_not_modify_source_store(spark, store):
    append_rows(store, PROFILES, HISTORY)
    scratch_store = create_scratch_store(spark, store.root.uri, PROFILES)
    with scratch_store.change() as txn:
        txn.rewrite(
            PROFILES, lambda df: df.filter("id = 1"), lambda df: df.filter("id != 1")
        )
    assert sorted_rows(scratch_store.read(PROFILES)) == HISTORY[1:]
    assert sorted_rows(load(spark, store.root.uri, PROFILES)) == HISTORY


def test_readers_see_latest_complete_version(spark, tmp_path):
    assert latest_version_path(spark, str(tmp_path)) is None
    publish_json(make_df(spark, ACCOUNTS, [ANN]), str(tmp_path))
    (tmp_path / "edition-00000002").mkdir()
    assert read_published_lines(spark, tmp_path) == [
        '{"id":1,"username":"ann","status":"active","created_at":null}'
    ]
    publish_json(make_df(spark, ACCOUNTS, []), str(tmp_path))
    assert read_published_lines(spark, tmp_path) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(outer_df).inputFiles()
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
    assert sorted_rows(outer_df) == [(0,), (1,), (2,)]


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
