"""Tables maintained incrementally by upserting batches of newly loaded history, including late-arriving rows.

Upserts are idempotent and independent of batch boundaries: each table ends up the same as if all rows had
been processed in a single pass.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import name_or_unknown
from queuelens.functions.columns import is_first_occurrence
from queuelens.functions.times import hour_start, pst_date, pst_hour
from queuelens.operators.ordered import (
    Total,
    row_count,
    find_streaks,
    with_running_totals,
)
from queuelens.sinks.tables import AppendTable, MergeTable
from queuelens.sinks.workspace import materialize, create_scratch_folder
from queuelens.sources.history import (
    CHECK_KEY,
    ENTRY_KEY,
    QUEUE_KEY,
    OBSERVATION_ORDER,
    STAY_KEY,
    filter_stay_entries,
)
from queuelens.sources.tables import read_table

# Number of consecutive batches to split a backlog into. A run can resume at any batch boundary.
BACKLOG_BATCHES = 2

HOUR_CELLS_SCHEMA = """
    repository STRING, branch STRING, date_pst DATE, hour_pst INT, snapshot_id BIGINT, file_name STRING,
    num_prs BIGINT, polls BIGINT"""
CHECK_RUNS_SCHEMA = """
    repository STRING, commit_sha STRING, check_name STRING, details_url STRING, status STRING,
    conclusion STRING, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, first_seen TIMESTAMP_NTZ,
    last_seen TIMESTAMP_NTZ, sightings BIGINT, snapshot_id BIGINT, entry_index INT, check_index INT,
    first_date DATE"""
_STAY_KEY_FIELDS = (
    "repository STRING, branch STRING, pr_number BIGINT, enqueued_at TIMESTAMP_NTZ"
)
_TRACKED_FIELDS = "state STRING, commit_sha STRING, overall_state STRING"
OBSERVATIONS_SCHEMA = f"snapshot_id BIGINT, entry_index INT, {_STAY_KEY_FIELDS}, taken_at TIMESTAMP_NTZ, {_TRACKED_FIELDS}, enqueued_date DATE"
STATE_VERSIONS_SCHEMA = f"""
    {_STAY_KEY_FIELDS}, version_no INT, {_TRACKED_FIELDS}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, sightings BIGINT,
    enqueued_date DATE"""

TRACKED_COLUMNS = ("state", "commit_sha", "overall_state")


def _split_range(low: int, high: int, count: int) -> Iterator[tuple[int, int]]:
    width = (high - low) // count + 1
    return (
        (start, min(start + width - 1, high)) for start in range(low, high + 1, width)
    )


def split_into_batches(
    df: DataFrame, split_col: Column, batches: int
) -> Iterator[DataFrame]:
    """Split `df` into at most `batches` ranges of the integer column `split_col`, in ascending order."""
    low, high = df.agg(F.min(split_col), F.max(split_col)).first()
    if low is not None:
        yield from (
            df.filter(split_col.between(*bounds))
            for bounds in _split_range(low, high, batches)
        )


def split_into_date_batches(
    df: DataFrame, timestamp_col: str, batches: int
) -> Iterator[DataFrame]:
    """Split `df` into whole-day ranges. The timestamp is compared with constants to allow predicate pushdown."""
    low, high = df.agg(
        *(
            F.unix_date(F.to_date(agg_func(timestamp_col)))
            for agg_func in (F.min, F.max)
        )
    ).first()
    if low is not None:
        for first_day, last_day in _split_range(low, high, batches):
            start = hour_start(F.lit(24 * first_day))
            end = hour_start(F.lit(24 * (last_day + 1)))
            yield df.filter(
                (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
            )


def hour_first_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(
        spark,
        output,
        "hour_first",
        HOUR_CELLS_SCHEMA,
        [*QUEUE_KEY, "date_pst", "hour_pst"],
        "date_pst",
    )


def merge_hour_firsts(snapshots: DataFrame, table: MergeTable) -> None:
    """Upsert each queue's first snapshot per hour. Ordering is by file name, so a late file can replace it."""

    def aggregate_by_hour(new_snapshots: DataFrame) -> DataFrame:
        hour_columns = {
            "date_pst": pst_date("taken_at"),
            "hour_pst": pst_hour("taken_at"),
        }
        return select_first_by_file_name(
            new_snapshots.withColumns({**hour_columns, "polls": F.lit(1)})
        )

    def select_first_by_file_name(hourly_rows: DataFrame) -> DataFrame:
        first_snapshots = hourly_rows.groupBy(*table.key).agg(
            F.expr("min(struct(file_name, snapshot_id, num_prs)) AS winner"),
            F.expr("sum(polls) AS polls"),
        )
        return first_snapshots.select(*table.key, "winner.*", "polls")

    batch = snapshots.selectExpr(
        "snapshot_id", *QUEUE_KEY, "taken_at", "file_name", "total_prs AS num_prs"
    )
    table.accumulate(
        batch, ["snapshot_id"], aggregate_by_hour, select_first_by_file_name
    )


def check_run_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the check run table, partitioned by first-seen date so that completed days are not rewritten."""
    key = ["repository", "commit_sha", "check_name", "details_url"]
    return MergeTable(
        spark,
        output,
        "check_runs",
        CHECK_RUNS_SCHEMA,
        key,
        "first_date",
        located_by=key[:2],
    )


def merge_check_runs(checks: DataFrame, table: MergeTable) -> None:
    """Upsert one record per check run with the state from its latest observation.

    Each record identifies that observation, so an older one arriving late does not overwrite the state.
    Observations and stored records are merged and deduplicated in a single shuffle and sort. Range partitioning
    by key co-locates a commit's similar rows, which greatly improves compression, and can still split a large commit.
    """

    def get_latest_records(runs: DataFrame) -> DataFrame:
        deduplicated_count = F.when(
            is_first_occurrence(*table.key, "last_seen", *CHECK_KEY, "sightings"),
            F.col("sightings"),
        )
        partitioned = runs.repartitionByRange(*table.key).withColumn(
            "sightings", deduplicated_count
        )
        latest = F.max(
            F.struct(
                "last_seen",
                *CHECK_KEY,
                "status",
                "conclusion",
                "started_at",
                "completed_at",
            )
        )
        merged = partitioned.groupBy(*table.key).agg(
            latest.alias("newest"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("sum(sightings) AS sightings"),
        )
        return merged.selectExpr(
            *table.key,
            "newest.*",
            "first_seen",
            "sightings",
            "date(first_seen) AS first_date",
        )

    observations = checks.withColumn(
        "check_name", name_or_unknown("check_name")
    ).selectExpr(
        *CHECK_KEY,
        *(
            "repository",
            "commit_sha",
            "check_name",
            "coalesce(details_url, '') AS details_url",
        ),
        *(
            "upper(status) AS status",
            "upper(conclusion) AS conclusion",
            "started_at",
            "completed_at",
        ),
        *(
            "taken_at",
            "taken_at AS first_seen",
            "taken_at AS last_seen",
            "1L AS sightings",
        ),
    )
    table.absorb(
        observations.withColumn("first_date", F.to_date("taken_at")),
        CHECK_KEY,
        get_latest_records,
    )


def state_versions(observations: DataFrame) -> DataFrame:
    """Return one row per period in which a queue stay's state, commit and CI status were unchanged (SCD Type 2)."""

    def is_unchanged(previous: Column, current: Column) -> Column:
        return F.array(*(previous[name] for name in TRACKED_COLUMNS)) == F.array(
            *(current[name] for name in TRACKED_COLUMNS)
        )

    periods = find_streaks(
        observations,
        STAY_KEY,
        OBSERVATION_ORDER,
        TRACKED_COLUMNS,
        is_unchanged,
        {"sightings": row_count()},
    )
    return with_running_totals(
        periods.select(*STAY_KEY, "first.*", "sightings"),
        STAY_KEY,
        OBSERVATION_ORDER,
        through={"number": row_count()},
        after={"valid_to": Total("min", "taken_at")},
    ).selectExpr(
        *STAY_KEY,
        "int(number) AS version_no",
        *TRACKED_COLUMNS,
        "taken_at AS valid_from",
        "valid_to",
        "sightings",
    )


class StateHistory:
    """The state versions of every queue stay and the observations they are derived from.

    Observations are retained because a late one can split a version in two, which cannot be computed from the
    versions alone. Both tables are partitioned by enqueue date, so a batch reads only its own stays' partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        partition_col = "enqueued_date"
        self.sightings = AppendTable(
            spark,
            output,
            "sightings",
            OBSERVATIONS_SCHEMA,
            [*ENTRY_KEY, partition_col],
            partition_col,
        )
        self.versions = MergeTable(
            spark,
            output,
            "state_versions",
            STATE_VERSIONS_SCHEMA,
            [*STAY_KEY, partition_col],
            partition_col,
        )

    def merge(self, entries: DataFrame) -> None:
        """Store the entries and recompute versions for the affected stays only."""
        enqueued_date = F.to_date("enqueued_at")
        batch = (
            filter_stay_entries(entries)
            .withColumn("enqueued_date", enqueued_date)
            .select(*self.sightings.columns)
        )
        self.sightings.append_new(batch)
        # Materializing gives the keys a known size and a fresh shuffle, so Spark can split a skewed join.
        stay_keys = materialize(batch.select(*self.versions.key).distinct())
        observations = self.sightings.read_partitions(stay_keys).join(
            stay_keys, list(self.versions.key), "left_semi"
        )
        self.versions.replace(
            state_versions(observations).withColumn("enqueued_date", enqueued_date),
            keys=stay_keys,
        )


def run_hour_first_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Upsert snapshots into the chart's first-value-per-hour table, batched by load date."""
    table = hour_first_table(
        spark, output or create_scratch_folder(spark, "hour-first")
    )
    for batch in split_into_date_batches(
        read_table(spark, data_dir, "queue_snapshots"), "loaded_at", batches
    ):
        merge_hour_firsts(batch, table)
    return table.read()


def run_check_runs_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Upsert the latest record for each check run, merging observations in load order."""
    table = check_run_table(spark, output or create_scratch_folder(spark, "check-runs"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "entry_checks"), F.col("snapshot_id"), batches
    ):
        merge_check_runs(batch, table)
    return table.read().drop(*CHECK_KEY, "first_date")


def run_entry_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a versioned history of each queued pull request's state, commit and CI status."""
    history = StateHistory(
        spark, output or create_scratch_folder(spark, "state-history")
    )
    history.merge(read_table(spark, data_dir, "queue_entries"))
    return history.versions.read().drop("enqueued_date")
