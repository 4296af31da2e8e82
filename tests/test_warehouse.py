"""Tests that warehouse tables commit atomically, preserve their schema, and allow one writer at a time."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import AnalysisException

from chronomart.sources import scratch
from chronomart.sources.warehouse import Warehouse
from tests.support import to_multiset, create_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "k bigint, v string", pairs)


def test_rewrite_overwrites_only_target_partitions_and_is_readable_as_plain_parquet(
    spark, warehouse, rows
):
    original_df = warehouse.publish(
        "t", rows((1, "a"), (3, "b"), (2, "c"), (None, "d")), partition_by="k % 2"
    )
    folders_before = set(warehouse.snapshot().folders("t"))
    with warehouse.transaction() as txn:
        affected_partitions = txn.partitions_for(
            "t", rows((5, ""), (None, "")).select("k")
        )
        assert to_multiset(
            txn.read("t", partitions=affected_partitions)
        ) == to_multiset([(1, "a"), (3, "b"), (None, "d")])
        assert txn.rewrite("t", affected_partitions, rows((1, "e"), (4, "f"))) == 2
    expected = to_multiset([(1, "e"), (2, "c"), (4, "f")])
    folders = txn.folders("t")
    assert len(folders_before & set(folders)) == 1
    assert (
        to_multiset(Warehouse(spark, warehouse.root).read("t"))
        == to_multiset(spark.read.parquet(*folders))
        == expected
    )
    assert (
        to_multiset(
            duckdb.read_parquet(
                [f"{folder}/*.parquet" for folder in folders]
            ).fetchall()
        )
        == expected
    )
    assert original_df.count() == 4


def test_writes_match_columns_by_name_and_only_replace_changes_schema(
    spark, warehouse, rows
):
    warehouse.publish("t", rows((1, "a")))
    new_schema_df = create_df(spark, "v string, extra int, k int", [("b", 0, 2)])
    with warehouse.transaction() as txn:
        txn.reload("t", new_schema_df)
        assert txn.read("t").dtypes == [("k", "bigint"), ("v", "string")]
        assert to_multiset(txn.read("t")) == to_multiset([(2, "b")])
        with pytest.raises(AnalysisException):
            txn.append("t", new_schema_df.drop("k"))
    assert warehouse.publish("t", new_schema_df).columns == ["v", "extra", "k"]


def test_truncate_preserves_schema_and_append_can_match_by_position(
    spark, warehouse, rows
):
    warehouse.publish("t", rows((1, "a")))
    with warehouse.transaction() as txn:
        txn.truncate("t")
        assert txn.read("t").isEmpty()
        txn.append(
            "t", create_df(spark, "v int, k string", [(2, "b")]), by_position=True
        )
    assert [row.asDict() for row in warehouse.read("t").collect()] == [
        {"k": 2, "v": "b"}
    ]


@pytest.mark.parametrize(
    "write", ["append", "reload", "replace", "truncate", "rewrite"]
)
def test_any_data_change_clears_table_notes(warehouse, rows, write):
    args = {"truncate": [], "rewrite": [["1"], rows()]}.get(write, [rows((2, "b"))])
    with warehouse.transaction() as txn:
        txn.replace("t", rows((1, "a")), partition_by="k")
        txn.note("t", {"loaded": 7})
        txn.append("t", rows())
        assert txn.notes("t") == {"loaded": 7}
        getattr(txn, write)("t", *args)
    assert warehouse.snapshot().notes("t") == {}


def test_failed_transaction_rolls_back_and_leaves_no_orphan_files(warehouse, rows):
    warehouse.publish("t", rows((1, "a")))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.reload("t", rows((2, "b")))
        txn.append("u", rows((2, "b")))
        assert to_multiset(warehouse.read("t")) == to_multiset([(1, "a")])
        raise ZeroDivisionError
    assert to_multiset(warehouse.read("t")) == to_multiset([(1, "a")])
    assert warehouse.snapshot().tables() == ["t"]
    assert warehouse.superseded("t") == warehouse.superseded("u") == []


def test_new_reader_sees_latest_commit(spark, warehouse):
    for commit_number in range(1, 14):
        with warehouse.transaction() as txn:
            txn.set_mark("n", commit_number)
        assert Warehouse(spark, warehouse.root).snapshot().mark("n") == commit_number


def test_append_writes_only_new_rows_regardless_of_folder_count(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.replace("t", rows((1, "a")))
        # These folders do not exist, so an append that read them would fail.
        fake_folders = txn.state.tables["t"].folders = [
            f"all.1.{i}" for i in range(5000)
        ]
        assert txn.append("t", rows((2, "b"))) == 1
    assert txn.state.tables["t"].folders[:-1] == fake_folders
    assert to_multiset(txn.read_since("t", 1)) == to_multiset([(2, "b")])


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_notes(
    warehouse, rows
):
    with warehouse.transaction() as txn:
        for pair in ((1, "a"), (2, "b"), (3, "c")):
            txn.append("t", rows(pair).selectExpr("*", "string(k % 2) AS _partition"))
        txn.note("t", {"loaded": 7})
        assert txn.compact("t") == 2
    assert (
        len(txn.folders("t")) == 2
        and txn.notes("t") == {"loaded": 7}
        and txn.last_write("t") == 3
    )
    assert to_multiset(txn.read_placed("t")) == to_multiset(
        [(1, "a", "1"), (2, "b", "0"), (3, "c", "1")]
    )


def test_purge_deletes_only_files_written_by_current_run(spark, warehouse, rows):
    Warehouse(spark, warehouse.root).publish("t", rows((1, "earlier run")))
    [previous_run_folder] = warehouse.snapshot().folders("t")
    warehouse.publish("t", rows((1, "superseded")))
    [current_run_folder] = warehouse.snapshot().folders("t")
    warehouse.publish("t", rows((1, "current")))
    assert warehouse.purge("t") == [previous_run_folder]
    assert Path(previous_run_folder).exists() and not Path(current_run_folder).exists()
    assert to_multiset(warehouse.read("t")) == to_multiset([(1, "current")])


def test_discard_deletes_only_current_run_files_and_only_on_commit(
    spark, warehouse, rows
):
    Warehouse(spark, warehouse.root).publish("t", rows((1, "earlier run")))
    with warehouse.transaction() as txn:
        txn.append("t", rows((2, "this run")))
    previous_run_folder, current_run_folder = map(Path, txn.folders("t"))

    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.truncate("t", discard=True)
        raise ZeroDivisionError
    assert warehouse.read("t").count() == 2
    with warehouse.transaction() as txn:
        txn.truncate("t", discard=True)
    assert previous_run_folder.exists() and not current_run_folder.exists()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_context_exit(spark, rows):
    with scratch.short_lived_tables():
        data_file = Path(
            urlparse(scratch.materialize(rows((1, "a"))).inputFiles()[0]).path
        )
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not data_file.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"
