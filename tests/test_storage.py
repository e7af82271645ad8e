"""Test table storage and work folders under reruns, retries and interrupted writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cambista import settings
from cambista.sources.files import Location
from cambista.sources.tables import parquet_scan, write_table
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import (
    materialize,
    require_shared_storage,
    new_work_folder,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows

TOTALS_SCHEMA = "key STRING, day DATE, n BIGINT"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def totals(spark, *rows):
    return make_df(spark, TOTALS_SCHEMA, rows)


def make_failing_df(spark):
    error_col = (
        F.raise_error(F.concat(F.lit("stopped at row "), "id")).cast("long").alias("n")
    )
    return spark.range(1).select(
        F.lit("a").alias("key"), F.lit(MONDAY).alias("day"), error_col
    )


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.replace(
        totals(spark, ("a", MONDAY, 1), (None, MONDAY, 2), ("b", TUESDAY, 3)), version=0
    )
    return table


def test_overwrite_replaces_table_and_keeps_backup(spark, tmp_path):
    write_table(totals(spark, ("old", MONDAY, 1)), f"{tmp_path}/table")
    new_df = write_table(
        totals(spark, ("new", TUESDAY, 2)), f"{tmp_path}/table", ["day"]
    )
    (backup_path,) = tmp_path.glob("_replaced-*/table")
    assert collect_sorted_rows(new_df, "key") == [("new",)]
    assert collect_sorted_rows(parquet_scan(spark, str(backup_path)), "key") == [
        ("old",)
    ]


def test_failed_overwrite_leaves_table_readable(spark, tmp_path):
    write_table(totals(spark, ("old", MONDAY, 1)), f"{tmp_path}/table")
    with pytest.raises(PySparkException, match="stopped"):
        write_table(make_failing_df(spark), f"{tmp_path}/table")
    assert collect_sorted_rows(parquet_scan(spark, f"{tmp_path}/table"), "key") == [
        ("old",)
    ]


@pytest.mark.parametrize("then", ["read", "write"])
def test_overwrite_interrupted_between_renames_is_recovered(
    spark, tmp_path, monkeypatch, then
):
    path = f"{tmp_path}/table"
    original_move_to = Location.move_to

    def interrupt_final_rename(source, target):
        if target.path == path:
            raise KeyboardInterrupt
        original_move_to(source, target)

    write_table(totals(spark, ("old", MONDAY, 1)), path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_final_rename)
        write_table(totals(spark, ("new", MONDAY, 2)), path)
    assert not (tmp_path / "table").exists()
    if then == "write":
        with pytest.raises(PySparkException, match="stopped"):
            write_table(make_failing_df(spark), path)
    assert collect_sorted_rows(parquet_scan(spark, path, TOTALS_SCHEMA), "key") == [
        ("new",)
    ]


@pytest.mark.parametrize("entry", ["notes.txt", "_spark_metadata"])
def test_overwrite_rejects_folder_with_unrelated_content(spark, tmp_path, entry):
    (tmp_path / entry).touch()
    with pytest.raises(FileExistsError):
        write_table(totals(spark), str(tmp_path))


def test_upsert_replaces_by_key_without_rewriting_other_partitions(spark, table):
    tuesday_files = {path for path in table.read().inputFiles() if str(TUESDAY) in path}
    table.upsert(
        totals(spark, (None, MONDAY, 20), ("c", MONDAY, 4)), ["key"], version=1
    )
    assert_rows_equal(
        collect_sorted_rows(table.read(), "key", "n"),
        [("a", 1), (None, 20), ("b", 3), ("c", 4)],
    )
    assert tuesday_files and tuesday_files < set(table.read().inputFiles())


def test_upsert_can_move_last_row_out_of_partition(spark, table):
    deleted_df = totals(spark, ("b", TUESDAY, 3))
    table.upsert(
        totals(spark, ("b", MONDAY, 3)), ["key"], version=1, deleted=deleted_df
    )
    assert collect_sorted_rows(table.read(), "day") == [(MONDAY,)] * 3


def test_accumulate_is_idempotent_across_restarts(spark, table, tmp_path):
    for writer in (
        table,
        table,
        VersionedTable(spark, str(tmp_path), partition_by="day"),
    ):
        writer.accumulate(totals(spark, (None, MONDAY, 10)), {"n": F.sum}, version=1)
    assert_rows_equal(
        collect_sorted_rows(writer.read(), "key", "n"), [("a", 1), (None, 12), ("b", 3)]
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(make_failing_df(spark), version=1)
    assert (table.version, collect_sorted_rows(table.read())) == (0, rows_before)
    table.replace(totals(spark), version=1)
    assert (table.version, collect_sorted_rows(table.read())) == (1, [])


def test_writer_deletes_only_its_own_expired_versions(spark, table, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    for version in range(1, 14):
        writer.replace(totals(spark, ("a", MONDAY, version)), version)
    data_versions = {
        int(path.name[len("write=") :].split("-")[0])
        for path in tmp_path.glob("write=*")
    }
    manifest_versions = {int(path.stem) for path in tmp_path.glob("_versions/*.json")}
    assert data_versions == manifest_versions == {0, *range(3, 14)}


def test_unused_folders_excludes_referenced_and_in_progress_writes(
    spark, table, tmp_path
):
    for version in (1, 2):
        table.upsert(totals(spark, ("a", MONDAY, version)), ["key"], version)
    (tmp_path / "write=3-underway").mkdir()
    assert table.unused_folders() == [str(*tmp_path.glob("write=1-*"))]


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.read(TOTALS_SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_folder(spark, "job").startswith(checkpoint_dir)
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_shared_storage_check_passes_and_leaves_no_files(spark, tmp_path):
    require_shared_storage(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rejects_cluster_with_executor_local_storage(spark, tmp_path, monkeypatch):
    write_parquet = DataFrameWriter.parquet

    def write_to_executor_disk(writer, path):
        write_parquet(writer, str(tmp_path / "executor"))
        # The job commit leaves an empty table directory on the driver.
        Location(spark, path).make_folder()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_to_executor_disk)
    monkeypatch.setattr(settings, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="not all executors share"):
        new_work_folder(spark, "job")


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=spark_context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_session, "job")
