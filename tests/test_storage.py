import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.helpers import get_file_mtimes, collect_sorted_rows
from tests.memos import make_corpus
from undertone.session import run_concurrently
from undertone.sources import store as store_module
from undertone.sources.scratch import materialize, scratch_scope, shared_folder
from undertone.sources.store import IncompleteError, Patch, Store


def make_patch(spark, upserts: dict, *deleted_ids: int) -> Patch:
    return Patch(
        make_corpus(spark, upserts),
        make_corpus(spark, dict.fromkeys([*upserts, *deleted_ids])).select("doc_id"),
    )


def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_draft_is_not_visible_and_failed_write_preserves_previous_version(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    draft = store.write({"notes": make_corpus(spark, {1: "old"})})
    with pytest.raises(IncompleteError):
        store.load("notes")
    store.publish(draft, kind="notes")
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("int").alias("value")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        store.write({"notes": make_corpus(spark, {1: "new"}), "more": failing_df})
    assert collect_sorted_rows(store.load("notes").read("notes")) == [(1, "old")]
    assert (
        store.unused_folders()
        and draft.tables["notes"].parts[0].rows not in store.unused_folders()
    )


def test_load_rejects_wrong_kind_or_corrupt_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(store.write({"notes": make_corpus(spark, {1: "a"})}), kind="notes")
    with pytest.raises(IncompleteError):
        store.load("model")
    next(tmp_path.rglob("part-*.parquet")).write_bytes(b"")
    with pytest.raises(IncompleteError):
        store.load("notes")


@pytest.mark.parametrize("rewrite_share, parts_at_the_end", [(0, 1), (100, 2)])
def test_patches_replace_rows_by_key_and_are_compacted(
    spark, tmp_path, monkeypatch, rewrite_share, parts_at_the_end
):
    monkeypatch.setattr(store_module, "MOST_PARTS", 3)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    store = Store(spark, tmp_path)
    versions = [
        store.publish(
            store.write({"notes": make_corpus(spark, {1: "a", 2: "b", 3: "c"})})
        )
    ]
    for patch in (
        make_patch(spark, {1: "x"}, 2),
        make_patch(spark, {2: "y"}, 1),
        make_patch(spark, {4: "z"}),
    ):
        versions.append(store.publish(store.write({"notes": patch}, store.latest())))
    assert [len(version.tables["notes"].parts) for version in versions] == [
        1,
        2,
        3,
        parts_at_the_end,
    ]
    assert [
        dict(collect_sorted_rows(version.read("notes"))) for version in versions
    ] == [
        {1: "a", 2: "b", 3: "c"},
        {1: "x", 3: "c"},
        {2: "y", 3: "c"},
        {2: "y", 3: "c", 4: "z"},
    ]


def test_publish_rejects_draft_based_on_stale_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    base_version = store.publish(store.write({"notes": make_corpus(spark, {1: "a"})}))
    first_draft, second_draft = (
        store.write({"notes": make_patch(spark, {1: text})}, base_version)
        for text in "bc"
    )
    store.publish(first_draft)
    with pytest.raises(FileExistsError):
        store.publish(second_draft)
    assert collect_sorted_rows(store.latest().read("notes")) == [(1, "b")]


def test_store_can_be_branched_and_copied(spark, tmp_path):
    original = Store(spark, tmp_path / "the original")
    branch = Store(spark, tmp_path / "branch")
    base_version = original.publish(
        original.write({"notes": make_corpus(spark, {1: "a"})})
    )
    mtimes_before = get_file_mtimes(tmp_path / "the original")
    branch.publish(branch.write({"notes": make_patch(spark, {2: "b"})}, base_version))
    assert collect_sorted_rows(branch.latest().read("notes")) == [(1, "a"), (2, "b")]
    assert get_file_mtimes(
        tmp_path / "the original"
    ) == mtimes_before | get_file_mtimes(tmp_path / "the original" / "branches")

    copied_df = (
        Store(spark, shutil.copytree(tmp_path / "the original", tmp_path / "copy"))
        .latest()
        .read("notes")
    )
    assert collect_sorted_rows(copied_df) == [(1, "a")] and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_remove_superseded_keeps_folders_owned_by_branches_or_other_runs(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    branch = Store(spark, tmp_path / "branch")
    versions = [
        store.publish(store.write({"notes": make_corpus(spark, {1: text})}))
        for text in "abcd"
    ]
    branch.publish(versions[1])
    draft = store.write({"notes": make_corpus(spark, {1: "e"})})
    copied_store = Store(spark, shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    for target_store in (store, copied_store):
        target_store.remove_superseded(versions=1)
    assert (
        set(store.unused_folders()) == versions[1].folders() | draft.folders()
        and len(copied_store.unused_folders()) == 4
    )
    assert collect_sorted_rows(branch.latest().read("notes")) == [
        (1, "b")
    ] and collect_sorted_rows(store.latest().read("notes")) == [(1, "d")]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_dfs = run_concurrently(spark, materialize, [spark.range(3), unscoped_df])
        files = [
            Path(file.removeprefix("file://"))
            for df in scoped_dfs
            for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 2


def test_shared_folder_must_be_configured_on_cluster():
    configured_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    )
    assert shared_folder(configured_session) == "hdfs:///checkpoints/undertone"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_stub("yarn", {}))


def test_batched_write_saves_all_rows_and_cleans_up_shuffle_files(spark, tmp_path):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.toString()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    store = Store(spark, tmp_path)
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    store.publish(
        store.write(
            {
                "ids": [
                    spark.range(start, start + 5).repartition(3, "id")
                    for start in (0, 5)
                ]
            }
        )
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before
    assert collect_sorted_rows(store.latest().read("ids")) == [(i,) for i in range(10)]


def test_saved_table_is_smaller_than_default_parquet_and_preserves_rows(
    spark, tmp_path
):
    words_df = spark.range(0, 20_000, 1, 1).selectExpr("id", "md5(string(id)) AS word")
    words_df.write.parquet(str(tmp_path / "plain"))
    draft = Store(spark, tmp_path / "store").write({"words": words_df})
    baseline_bytes = sum(
        file.stat().st_size for file in get_file_mtimes(tmp_path / "plain")
    )
    assert sum(draft.tables["words"].folder_bytes.values()) < 0.7 * baseline_bytes
    assert collect_sorted_rows(draft.read("words")) == collect_sorted_rows(words_df)
