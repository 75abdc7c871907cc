"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import random
import threading
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from queuelens.catalog import all_queries
from queuelens.sources.tables import stream_table
from queuelens.streaming.report import run_stream_report
from queuelens.streaming.runner import consume
from tests.awkward_data import write_tables
from tests.helpers import Stop, assert_matches_definition

SOURCES = {
    "continuous_collection": ["api_responses"],
    "stream_current_queue": ["api_responses"],
    "stream_report": ["snapshot_files"],
    "live_report_chart": ["snapshot_files"],
    "stream_depth_windows": ["queue_snapshots"],
    "stream_pr_sessions": ["queue_entries"],
    "stream_failure_alerts": ["entry_checks", "queue_entries"],
}


def fail_before_next_commit(patch):
    """Fail after a micro-batch is processed but before Spark commits it, so the next run replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, handle_batch):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise Stop

        return original_foreach_batch(writer, handle_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_with_out_of_order_data_and_restart(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    rng = random.Random(9)
    landing_dir = tmp_path / "landing"
    shuffled_tables = {
        table: rng.sample(awkward_tables[table], len(awkward_tables[table]))
        for table in SOURCES[name]
    }

    def write_and_run(chunk_index):
        write_tables(
            landing_dir,
            {table: rows[chunk_index::3] for table, rows in shuffled_tables.items()},
        )
        return all_queries()[name].run(
            spark, str(landing_dir), str(tmp_path / "output")
        )

    assert assert_matches_definition(write_and_run(0), name, landing_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        fail_before_next_commit(patch)
        write_and_run(1)
    assert assert_matches_definition(write_and_run(2), name, landing_dir)


def test_file_paths_round_trip_through_csv(spark, tmp_path):
    folders = [
        "\r",
        "a\r\nb",
        "\n",
        "\\",
        '\\"',
        '""',
        "#",
        " ",
        "\t",
        ",",
        "\N{BYTE ORDER MARK}",
        "\0",
        "x" * 9000,
    ]
    common_fields = {
        "modified_at": datetime(2026, 1, 1),
        "content": '{"timestamp": "2026-01-01T00:00:00"}',
    }
    files = [
        {"file_path": f"{folder}/merge_queue_1.json", **common_fields}
        for folder in folders
    ]
    landing_dir = write_tables(tmp_path, {"snapshot_files": files})
    assert assert_matches_definition(
        run_stream_report(spark, landing_dir), "stream_report", landing_dir
    ) == len(folders)


def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, awkward_tables, tmp_path
):
    batch_sizes = []
    stream_df = stream_table(
        spark, awkward_dir, "queue_snapshots", maxBytesPerTrigger="1"
    )
    consume(
        stream_df,
        str(tmp_path),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        len(awkward_tables["queue_snapshots"]),
    )


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, awkward_tables, tmp_path
):
    rows = awkward_tables["queue_snapshots"]
    batch_sizes = []
    landing_dir = write_tables(
        tmp_path / "landing", {"queue_snapshots": rows[:5]}, files=1
    )

    def count_and_append_input(batch_df, batch_id):
        if batch_id == 0:
            write_tables(landing_dir, {"queue_snapshots": rows[5:8]}, files=1)
        batch_sizes.append(batch_df.count())

    args = (
        stream_table(spark, landing_dir, "queue_snapshots"),
        str(tmp_path / "progress"),
        count_and_append_input,
    )
    consumer_thread = threading.Thread(
        target=consume, args=(*args, "1 second"), daemon=True
    )
    consumer_thread.start()
    deadline = time.monotonic() + 120
    while len(batch_sizes) < 2 and time.monotonic() < deadline:
        time.sleep(0.1)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    consumer_thread.join(60)
    assert (batch_sizes, consumer_thread.is_alive()) == ([5, 3], False)
