"""Streaming jobs that maintain the snapshot store and the live queue board from API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.times import parse_instant
from queuelens.plans.responses import snapshot_documents
from queuelens.sinks.tables import AppendTable, MergeTable
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources import schemas
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.responses import polls
from queuelens.sources.tables import stream_table
from queuelens.streaming.runner import consume

SNAPSHOT_STORE_SCHEMA = f"""
    response_id BIGINT, file_name STRING, fetched BOOLEAN, taken_at TIMESTAMP_NTZ,
    {schemas.SNAPSHOT_SCHEMA}, taken_date DATE"""
BOARD_SCHEMA = """
    repository STRING, branch STRING,
    latest STRUCT<polled_at TIMESTAMP_NTZ, response_id BIGINT, fetched BOOLEAN>,
    known STRUCT<polled_at TIMESTAMP_NTZ, response_id BIGINT, total_prs BIGINT, front_pr_number BIGINT,
                 clear_seconds BIGINT>,
    bucket INT"""
BOARD_BUCKETS = 8


def snapshot_store(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark,
        output,
        "snapshot_store",
        SNAPSHOT_STORE_SCHEMA,
        ["response_id", "taken_date"],
        "taken_date",
    )


def collect_snapshots(
    responses: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append one nested snapshot per fetch to the `snapshot_store/` table and return its contents.

    A duplicate delivery has the same poll date as the original, so deduplication only scans that date's partition.
    """
    store = snapshot_store(responses.sparkSession, output)
    snapshots = (
        snapshot_documents(responses)
        .withColumn("taken_at", parse_instant("timestamp"))
        .withColumn("taken_date", F.to_date("taken_at"))
    )
    consume(
        snapshots, store.state.path, lambda batch, _: store.append_new(batch), every
    )
    return store.read()


def maintain_board(
    responses: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each queue's latest poll and latest successful poll into the `board/` table and return the board.

    Streaming state is one row per queue, and each micro-batch emits only the queues it contains polls for.
    """
    board = MergeTable(
        responses.sparkSession,
        output,
        "board",
        BOARD_SCHEMA,
        [*QUEUE_KEY, "bucket"],
        "bucket",
    )
    queue_state_sql = """
        struct(
            polled_at, response_id, total_prs,
            get(nodes.pullRequest.number, 0) AS front_pr_number,
            try_element_at(nodes.estimatedTimeToMerge, -1) AS clear_seconds
        )"""
    queues = (
        polls(responses)
        .groupBy(*QUEUE_KEY)
        .agg(
            F.expr("max(struct(polled_at, response_id, fetched)) AS latest"),
            F.expr(f"max(if(fetched, {queue_state_sql}, NULL)) AS known"),
        )
        .withColumn("bucket", F.pmod(F.hash(*QUEUE_KEY), F.lit(BOARD_BUCKETS)))
    )
    consume(
        queues,
        board.state.path,
        lambda updates, _: board.replace(checkpoint_rows(updates)),
        every,
        "update",
    )
    return board.read().selectExpr(
        *QUEUE_KEY,
        "latest.polled_at AS last_polled_at",
        "latest.fetched AS last_fetch_good",
        "known.response_id",
        "known.polled_at AS as_of",
        "known.total_prs",
        "known.front_pr_number",
        "known.clear_seconds / 60 AS estimated_clear_time_minutes",
    )


def run_continuous_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Convert responses to snapshots as they arrive and return a summary of each stored snapshot."""
    responses = stream_table(spark, data_dir, "api_responses")
    return collect_snapshots(
        responses, output or create_scratch_folder(spark, "collection"), every
    ).selectExpr(
        "response_id",
        *QUEUE_KEY,
        "taken_at",
        "file_name",
        "fetched",
        "total_prs",
        "aggregate(entries.ci_status.total_checks, 0L, (total, n) -> total + coalesce(n, 0)) AS total_checks",
    )


def run_stream_current_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live board of each queue's last known state, tolerating late and failed fetches."""
    responses = stream_table(
        spark, data_dir, "api_responses", schemas.api_responses(check_fields=())
    )
    return maintain_board(
        responses, output or create_scratch_folder(spark, "board"), every
    )
