from pathlib import Path
from types import SimpleNamespace

import pytest

from starlift.sources.filesystem import resolve_filesystem
from starlift.sources.store import TableStore
from starlift.workspace import Scratch, new_temp_path
from tests.support.compare import collect_sorted_tuples


def test_append_and_replace(spark, store):
    store.append(numbers=spark.range(1))
    store.append(numbers=spark.range(0))
    store.append(numbers=spark.range(5, 6))
    snapshot = store.read("numbers")
    store.replace(numbers=spark.range(9, 10))
    assert collect_sorted_tuples(TableStore(spark, store.root).read("numbers")) == [
        (9,)
    ]
    assert collect_sorted_tuples(snapshot) == [(0,), (5,)]


def test_failed_transaction_rolls_back(spark, store):
    store.append(numbers=spark.range(1))
    with pytest.raises(ZeroDivisionError), store.transaction("second") as txn:
        txn.write_all({"numbers": spark.range(3), "others": spark.range(3)})
        raise ZeroDivisionError
    assert collect_sorted_tuples(store.read("numbers")) == [(0,)]
    assert "second" not in store.commits()
    with pytest.raises(LookupError):
        store.read("others")


def test_duplicate_commit_label_is_rejected(spark, store):
    with store.transaction("batch") as txn:
        txn.write("numbers", spark.range(2))
    with pytest.raises(ValueError), store.transaction("batch"):
        pass
    store.append(numbers=spark.range(7))
    assert store.read("numbers", "batch").count() == 2


def test_concurrent_write_is_detected(spark, store):
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), store.transaction() as txn:
        txn.write("numbers", spark.range(2))
        TableStore(spark, store.root).append(numbers=spark.range(1))
    assert store.read("numbers").count() == 1


def test_scratch_removes_only_its_own_folder(spark):
    with Scratch(spark) as scratch:
        file, *_ = scratch.keep(spark.range(3)).inputFiles()
        scratch_dir = Path(resolve_filesystem(file)[1]).parents[1]
        assert scratch_dir.exists()
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_temp_path_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://nodes/work/"})
    assert new_temp_path(session, "job").startswith("hdfs://nodes/work/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(make_fake_cluster_session({}), "job")
