"""Tests for the transactional table store and the shared checkpoint directory."""

from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tastemill.sources import scratch
from tastemill.sources import store as store_module
from tastemill.sources.store import TableStore
from tests.helpers import make_df, collect_dict


def table(spark, rows):
    return make_df(spark, list(rows.items()), "key long, value string")


def test_writes_are_invisible_until_committed(spark, store):
    store.replace("a", table(spark, {1: "old"}))
    store.commit(step=1)
    store.replace("a", table(spark, {1: "new"}))
    store.append("b", table(spark, {2: "new"}))

    reader = TableStore(spark, store.path)
    snapshot = reader.read("a")
    assert (
        "b" not in reader
        and reader.notes == {"step": 1}
        and len(reader.unused_paths()) == 2
    )
    store.commit(step=2)
    reader.reload()
    assert collect_dict(reader.read("a").union(reader.read("b"))) == {
        1: "new",
        2: "new",
    }
    assert collect_dict(snapshot) == {1: "old"}


def test_upserts_deletes_and_appends_apply_in_order_across_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    expected = {1: "a", 2: "a", None: "a"}
    store.replace("t", table(spark, expected))
    for rows, deleted_key in [
        ({None: "b", 3: "b"}, 1),
        ({1: "c"}, 3),
        ({2: "d"}, None),
        ({3: "e"}, 2),
    ]:
        store.upsert(
            "t", table(spark, rows), ["key"], delete=table(spark, {deleted_key: ""})
        )
        expected = {
            key: value for key, value in (expected | rows).items() if key != deleted_key
        }
        assert collect_dict(store.read("t")) == expected
    store.append("t", table(spark, {2: "f"}))
    assert collect_dict(store.read("t")) == {1: "c", 2: "f", 3: "e"}


def test_compacts_small_writes_without_rewriting_base_files(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 3)
    base_files = store.replace(
        "kept", table(spark, dict.fromkeys(range(50), "old"))
    ).inputFiles()
    for key in range(10):
        store.append("log", table(spark, {key: "new"}))
        store.upsert("kept", table(spark, {key: "new"}), ["key"])

    def get_data_dirs(name):
        return {file.rpartition("/")[0] for file in store.read(name).inputFiles()}

    assert (len(get_data_dirs("log")), len(get_data_dirs("kept"))) == (2, 3)
    assert set(base_files) < set(store.read("kept").inputFiles())
    assert collect_dict(store.read("log")) == dict.fromkeys(range(10), "new")
    assert collect_dict(store.read("kept")) == {
        key: "new" if key < 10 else "old" for key in range(50)
    }


def test_revision_changes_on_each_write_to_selected_tables(spark, store):
    df, revisions = table(spark, {1: "a"}), set()
    for write in (
        store.replace,
        store.append,
        partial(store.upsert, keys=["key"]),
        store.replace,
    ):
        for name in ("watched", "other"):
            write(name, df)
            revisions.add(tuple(store.revision(["watched"])))
    assert len(revisions) == 4


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    TableStore(spark, store.path).commit(writer="first")
    with pytest.raises(FileExistsError):
        store.commit(writer="second")
    assert TableStore(spark, store.path).notes == {"writer": "first"}


def test_rejects_resume_with_different_settings(store):
    store.pin(support=3)
    store.commit()
    store.reload()
    with pytest.raises(ValueError, match="support=3"):
        store.pin(support=4)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    conf = {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf=conf))
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
