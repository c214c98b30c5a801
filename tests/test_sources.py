import json
import shutil
from collections import Counter
from pathlib import Path

import pytest
from salesloom.jobs.upkeep import compact, get_partition_file_stats
from salesloom.parallel import run_concurrently
from salesloom.sources.files import Folder
from salesloom.sources.scratch import scratch_folder, short_lived_scratch
from salesloom.sources.stored import JobStep, StoredTable
from tests.support import collect_multiset, make_df, collect_by_key, table


@pytest.fixture
def stored(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "rows"), ["month"])
    stored_table.replace(make_df(id=[1, 2, 9], month=[1, 2, None]))
    return stored_table


def test_replace_partitions_overwrites_only_listed_partitions(stored):
    snapshot_df = stored.read()
    untouched_files = stored.read([(2,)]).inputFiles()
    stored.replace_partitions(make_df(id=[3], month=[1]), [(1,), (None,)])
    assert collect_by_key(stored.read(), "id", "month") == {3: 1, 2: 2}
    assert stored.read([(2,)]).inputFiles() == untouched_files
    assert collect_by_key(snapshot_df, "id", "month") == {1: 1, 2: 2, 9: None}
    unused_folders = sorted(Path(folder).name for folder in stored.unused_folders())
    assert unused_folders == ["month=1", "month=__HIVE_DEFAULT_PARTITION__"]


@pytest.mark.parametrize(("bulk", "files"), [(False, 2), (True, 6)])
def test_write_repartitions_by_partition_columns_unless_bulk(
    spark, stored, bulk, files
):
    df = spark.range(0, 12, numPartitions=3).selectExpr("id", "id % 2 AS month")
    stored.replace(df, bulk=bulk)
    assert (
        collect_multiset(stored.read()) == collect_multiset(df)
        and len(stored.read().inputFiles()) == files
    )


def test_append_is_idempotent_per_job_step(stored):
    for step in (
        JobStep("job", 0),
        JobStep("job", 0),
        JobStep("job", 1),
        JobStep("job", 0),
        JobStep("other job", 0),
    ):
        stored.append(make_df(id=[5], month=[5]), step)
    assert stored.read().filter("id = 5").count() == 3


def test_ids_are_not_reused_after_delete(stored, as_if_large):
    stored.replace(stored.read().limit(0))
    assert stored.read().isEmpty()
    stored.append(
        make_df(month=list(range(20))).selectExpr("bigint(NULL) AS id", "month")
    )
    ids = collect_by_key(stored.read(), "id", "month")
    assert len(ids) == 20 and min(ids) > 9


def test_small_appends_keep_folder_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("salesloom.sources.stored.SMALL_APPENDS", 3)
    log_table = StoredTable(spark, str(tmp_path / "log"))
    for n in range(1, 10):
        log_table.append(make_df(n=[n]))
        assert log_table.version().number == n and len(log_table.version().folders) <= 3
    assert sorted(collect_multiset(log_table.read()).elements()) == [
        (n,) for n in range(1, 10)
    ]


def test_compaction_is_atomic_and_rewrites_only_fragmented_partitions(
    stored, stop_before
):
    for n in range(3):
        stored.append(make_df(id=[7, 7, 10 + n], month=[1, 1, None]))
    expected = collect_multiset(stored.read())
    untouched_files = stored.read([(2,)]).inputFiles()
    stop_before("rows")
    with pytest.raises(InterruptedError):
        compact(stored)
    assert collect_multiset(stored.read()) == expected and collect_by_key(
        get_partition_file_stats(stored), "month", "files"
    ) == {1: 4, 2: 1, None: 4}
    compacted_version = compact(stored).version()
    assert collect_multiset(stored.read()) == expected and collect_by_key(
        get_partition_file_stats(stored), "month", "files"
    ) == {1: 1, 2: 1, None: 1}
    assert (
        stored.read([(2,)]).inputFiles() == untouched_files
        and compact(stored).version() == compacted_version
    )


def test_purge_preserves_folders_from_other_runs(spark, stored, tmp_path):
    copied_table = StoredTable(
        spark, str(shutil.copytree(stored.path, tmp_path / "inherited")), ["month"]
    )
    for stored_table in (stored, copied_table):
        stored_table.rewrite_partitions([(1,)], lambda df: df.limit(0))
    assert stored.purge() == stored.unused_folders() == []
    assert [Path(folder).name for folder in copied_table.purge()] == [
        "month=1"
    ] and copied_table.unused_folders()
    assert (
        collect_multiset(stored.read())
        == collect_multiset(copied_table.read())
        == Counter([(2, 2), (9, None)])
    )


def test_publishing_same_version_twice_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    outer_path = scratch_folder(spark, "test")
    with short_lived_scratch():
        inner_paths = run_concurrently(
            spark,
            lambda: scratch_folder(spark, "test"),
            lambda: scratch_folder(spark, "test"),
        )
        assert all(Folder(spark, path).exists("") for path in inner_paths)
    assert [Folder(spark, path).exists("") for path in (outer_path, *inner_paths)] == [
        True,
        False,
        False,
    ]
