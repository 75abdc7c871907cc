"""Test which files table updates touch, and that a crash at any step causes no data loss or duplicates."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from queuelens.sinks.files import write_table
from queuelens.sinks.filesystem import Location
from queuelens.sinks.tables import AppendTable, MergeTable
from queuelens.sinks.workspace import create_scratch_folder, get_checkpoint_folder
from tests.helpers import Stop, data_files, simulate_crash_at

SCHEMA = "name STRING, total BIGINT, day INT"


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def update_visit_counts(table, visits):
    """Accumulate visit counts per name, partitioned by each name's earliest visit day."""
    table.accumulate(
        table.spark.createDataFrame(
            visits, "visit BIGINT, name STRING, day INT"
        ).withColumn("taken_at", F.date_from_unix_date("day")),
        ["visit"],
        lambda new_df: new_df.withColumn("total", F.lit(1)),
        lambda df: df.groupBy("name").agg(
            F.expr("sum(total) AS total"), F.expr("min(day) AS day")
        ),
    )


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), "visits", SCHEMA, ["name"], "day")


def test_missing_table_reads_as_empty(spark, table):
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(
            AppendTable(spark, table.output, "log", SCHEMA, ["name"], "day")
        )
        == []
    )
    assert table.read().columns == ["name", "total", "day"]


def test_merge_moves_rows_between_partitions_without_rewriting_others(table, tmp_path):
    update_visit_counts(table, [(1, "ada", 5), (2, "bo", 7)])
    files_before = data_files(tmp_path / "visits/day=7")
    update_visit_counts(table, [(1, "ada", 5), (3, "ada", 2)])
    assert read_sorted_rows(table) == [("ada", 2, 2), ("bo", 1, 7)]
    assert data_files(tmp_path / "visits/day=7") == files_before != {}


def test_replayed_batch_writes_nothing(table, tmp_path):
    update_visit_counts(table, [(1, "ada", 5)])
    files_before = data_files(tmp_path)
    update_visit_counts(table, [(1, "ada", 5)])
    assert data_files(tmp_path) == files_before


@pytest.mark.parametrize("moves", range(11))
def test_merge_resumes_with_different_batches_after_crash_at_any_step(table, moves):
    update_visit_counts(table, [(1, "ada", 5), (2, "bo", 7)])
    with simulate_crash_at(Location, "move_to", after=moves), pytest.raises(Stop):
        update_visit_counts(table, [(3, "ada", 2), (4, "bo", 8)])
    update_visit_counts(table, [(4, "bo", 8), (5, "cy", 7)])
    update_visit_counts(table, [(3, "ada", 2)])
    assert read_sorted_rows(table) == [("ada", 2, 2), ("bo", 2, 7), ("cy", 1, 7)]


def test_interrupted_first_write_is_not_committed(table):
    with simulate_crash_at(Location, "move_to"), pytest.raises(Stop):
        update_visit_counts(table, [(1, "ada", 5)])
    assert read_sorted_rows(table) == []
    update_visit_counts(table, [(2, "bo", 7)])
    assert read_sorted_rows(table) == [("bo", 1, 7)]
    update_visit_counts(table, [(1, "ada", 5)])
    assert read_sorted_rows(table) == [("ada", 1, 5), ("bo", 1, 7)]


def test_replace_can_delete_key(spark, table):
    table.replace(
        spark.createDataFrame([("ada", 1, 1), ("bo", 1, 2), ("cy", 1, 2)], SCHEMA)
    )
    keys_df = spark.createDataFrame([("ada",), ("bo",)], "name STRING")
    table.replace(spark.createDataFrame([("bo", 9, 3)], SCHEMA), keys_df)
    assert read_sorted_rows(table) == [("bo", 9, 3), ("cy", 1, 2)]


def test_append_deduplicates_keys_across_crash_and_retry(spark, tmp_path):
    log_table = AppendTable(spark, str(tmp_path), "log", SCHEMA, ["name", "day"], "day")
    log_table.append_new(spark.createDataFrame([("ada", 1, 1)] * 2, SCHEMA))
    second_batch_df = spark.createDataFrame([("ada", 1, 1), ("bo", 2, 1)], SCHEMA)
    with simulate_crash_at(Location, "move_to"), pytest.raises(Stop):
        log_table.append_new(second_batch_df)
    assert read_sorted_rows(log_table) == [("ada", 1, 1)]
    log_table.append_new(second_batch_df)
    log_table.append_new(second_batch_df)
    assert read_sorted_rows(log_table) == [("ada", 1, 1), ("bo", 2, 1)]


def test_run_keeps_one_backup_and_deletes_only_its_own_files(spark, table, tmp_path):
    update_visit_counts(table, [(1, "ada", 5)])
    reopened_table = MergeTable(spark, str(tmp_path), "visits", SCHEMA, ["name"], "day")
    for visit_id in range(2, 5):
        update_visit_counts(reopened_table, [(visit_id, "ada", 5)])
    assert [
        spark.read.parquet(str(backup)).first().total
        for backup in tmp_path.glob("_replaced/*/visits")
    ] == [1]
    (tmp_path / "visits/day=5/_notes.txt").write_text("mine")
    update_visit_counts(reopened_table, [(5, "ada", 5)])
    assert [path.read_text() for path in tmp_path.rglob("_notes.txt")] == ["mine"]
    assert read_sorted_rows(reopened_table) == [("ada", 5, 5)]


def test_appends_are_compacted_and_duplicate_batch_writes_nothing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("queuelens.sinks.tables.MAX_SMALL_FILES", 2)
    log_table = AppendTable(spark, str(tmp_path), "log", SCHEMA, ["name", "day"], "day")
    rows = [(name, 1, day) for name, day in zip("abcdef", [1, 1, 1, 1, 1, 2])]
    for batch in (rows[:2], rows[2:4], rows[3:]):
        log_table.append_new(spark.createDataFrame(batch, SCHEMA))
    files_before = data_files(tmp_path)
    log_table.append_new(spark.createDataFrame(rows, SCHEMA))
    assert (
        read_sorted_rows(log_table) == rows
        and data_files(tmp_path) == files_before
        and len(files_before) == 2
    )


def test_files_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    def count_files_read(num_days):
        visits_table = MergeTable(
            spark, str(tmp_path / str(num_days)), "visits", SCHEMA, ["name"], "day"
        )
        log_table = AppendTable(
            spark, visits_table.output, "log", SCHEMA, ["name"], "day"
        )
        update_visit_counts(
            visits_table, [(day, f"guest {day}", day) for day in range(num_days)]
        )
        log_table.append_new(visits_table.read())
        input_files = set()
        original_read = DataFrameReader.parquet

        def read_and_record_files(*args, **kwargs):
            df = original_read(*args, **kwargs)
            input_files.update(df.inputFiles())
            return df

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", read_and_record_files)
            update_visit_counts(visits_table, [(-1, "guest 0", 1)])
            log_table.append_new(spark.createDataFrame([("guest 0", 1, 1)], SCHEMA))
        assert (
            read_sorted_rows(visits_table)[0] == ("guest 0", 2, 0)
            and len(read_sorted_rows(log_table)) == num_days
        )
        return len(input_files)

    assert 0 < count_files_read(2) == count_files_read(40)


def test_failed_write_preserves_previous_output(spark, tmp_path):
    written_df = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            spark.range(3).filter("assert_true(id < 2, 'made to fail') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert written_df.count() == 3


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(get_checkpoint_folder(spark) + "/")


def make_mock_cluster_session(conf):
    """Return a mock cluster session and a list that records the paths passed to `setCheckpointDir`."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_folder():
    session, checkpoint_dirs = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_mock_cluster_session({})[0])
