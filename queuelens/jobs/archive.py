"""Ingest snapshot files into Parquet, as flattened history tables or a compacted, date-partitioned archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.columns import array_size_or_zero, or_default
from queuelens.functions.paths import SNAPSHOT_PREFIX, file_name
from queuelens.functions.times import EPOCH, parse_instant
from queuelens.operators.ordered import row_count, with_running_totals
from queuelens.sinks.filesystem import Location
from queuelens.sinks.tables import AppendTable, MergeTable
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from queuelens.sources.snapshot_files import (
    validate_snapshots,
    read_snapshot_files,
    rejected_content,
    filter_rejected,
    filter_valid,
)

# History table schemas, extended with fields that are only available from snapshot files.
_LINEAGE_FIELDS = "file_path STRING, taken_date DATE"
SNAPSHOT_ROW_SCHEMA = f"{TABLE_SCHEMAS['queue_snapshots']}, stated_queue STRUCT<repository STRING, branch STRING>, {_LINEAGE_FIELDS}"
ENTRY_ROW_SCHEMA = f"""
    {TABLE_SCHEMAS["queue_entries"]}, time_in_queue STRING, commit_url STRING, ci_started_at TIMESTAMP_NTZ,
    total_checks BIGINT, running BIGINT, completed BIGINT, queued BIGINT, {_LINEAGE_FIELDS}"""
CHECK_ROW_SCHEMA = f"{TABLE_SCHEMAS['entry_checks']}, {_LINEAGE_FIELDS}"
QUARANTINE_SCHEMA = (
    "file_path STRING, reason STRING, modified_at TIMESTAMP_NTZ, content STRING"
)
ARCHIVE_SCHEMA = f"""
    repository STRING, branch STRING, taken_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ, copies BIGINT,
    document STRUCT<{SNAPSHOT_SCHEMA}>, {_LINEAGE_FIELDS}"""
ARCHIVED_FILES_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP_NTZ, taken_date DATE, name_month DATE"
)
SNAPSHOT_IDS_SCHEMA = "file_path STRING, snapshot_id BIGINT, name_month DATE"

# Approximate upper bound on the raw snapshot text whose rows one task sorts and writes.
TEXT_BYTES_PER_TASK = 32 * 1024**2

_FILE_DATE_KEY = ("file_path", "taken_date")
_FILE_MONTH_KEY = ("file_path", "name_month")
_POLL_KEY = ("taken_at", "taken_date", *QUEUE_KEY)
_POLL_COLUMNS = (*_FILE_DATE_KEY, "snapshot_id", *QUEUE_KEY, "taken_at")


def _parse_timestamp_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: parse_instant(name) for name in column_names})


def _file_name_month() -> Column:
    """Extract the month from the file name, defaulting to January 1970.

    File metadata tables are partitioned by this value so that lookups by path can prune partitions.
    """
    month = F.regexp_extract(
        file_name("file_path"), f"^{SNAPSHOT_PREFIX}(20[0-9]{{2}}(0[1-9]|1[0-2]))", 1
    )
    year_month = or_default(month.try_cast("int"), 197001)
    return F.make_date(F.floor(year_month / 100), year_month % 100, F.lit(1)).alias(
        "name_month"
    )


def _plan_write_partitions(valid_files: DataFrame) -> tuple[int, Column]:
    """Return the number of write partitions and an expression that assigns each file a partition id.

    Each date is allocated partitions by total text size, because file sizes are too skewed to balance by
    file count. Collecting to the driver is safe: there is one row per date.
    """
    day = F.unix_date(F.to_date("taken_at"))
    num_partitions, map_entries = 0, []
    for epoch_day, day_partitions in (
        valid_files.groupBy(day)
        .agg(F.ceil(F.sum("text_bytes") / TEXT_BYTES_PER_TASK))
        .collect()
    ):
        map_entries.append(f"{epoch_day}, struct({num_partitions}, {day_partitions})")
        num_partitions += day_partitions
    partition_range = F.expr(f"map({', '.join(map_entries)})").cast(
        "MAP<INT, STRUCT<first INT, tasks INT>>"
    )[day]
    return max(num_partitions, 1), partition_range["first"] + F.pmod(
        F.hash("file_path"), partition_range["tasks"]
    )


def _repartition_and_join_ids(valid_files: DataFrame, ids: DataFrame) -> DataFrame:
    """Co-partition files and snapshot ids by write partition and join them, so documents are shuffled only once."""
    num_partitions, partition_id = _plan_write_partitions(valid_files)
    files = valid_files.withColumn("task", partition_id)
    file_ids = (
        files.select("task", "file_path")
        .join(ids.hint("merge"), "file_path")
        .distinct()
    )
    files, file_ids = (
        df.repartitionById(num_partitions, "task") for df in (files, file_ids)
    )
    return files.join(file_ids.hint("merge"), ["task", "file_path"])


def _build_snapshot_rows(valid_files: DataFrame) -> DataFrame:
    """Build one snapshot row per file. A missing repository or branch defaults to an empty string."""
    return valid_files.withColumn("file_name", file_name("file_path")).selectExpr(
        *("file_path", "file_name", "snapshot_id", "modified_at AS loaded_at"),
        *(
            "taken_at",
            "date(taken_at) AS taken_date",
            "document.total_prs",
            "document.entries",
        ),
        *(f"coalesce(document.{name}, '') AS {name}" for name in QUEUE_KEY),
        "struct(document.repository, document.branch) AS stated_queue",
    )


def _build_entry_rows(snapshots: DataFrame) -> DataFrame:
    entries = snapshots.selectExpr(
        *_POLL_COLUMNS, "posexplode(entries) AS (entry_index, entry)"
    ).selectExpr(
        *_POLL_COLUMNS,
        "entry_index",
        "entry.*",
        "entry.position AS queue_position",
        "entry.commit.sha AS commit_sha",
        "entry.commit.url AS commit_url",
        "entry.ci_status.*",
    )
    return _parse_timestamp_columns(entries, "enqueued_at", "ci_started_at")


def _build_check_rows(entries: DataFrame) -> DataFrame:
    checks = entries.selectExpr(
        *_POLL_COLUMNS,
        "entry_index",
        "coalesce(commit_sha, '') AS commit_sha",
        "posexplode(checks) AS (check_index, check)",
    )
    return _parse_timestamp_columns(
        checks.selectExpr("*", "check.*", "check.name AS check_name"),
        "started_at",
        "completed_at",
    )


class History:
    """Typed snapshot, entry and check tables partitioned by UTC date, plus a quarantine table for invalid files.

    Table names and columns match what the analyses expect, so `output` can be used as their data folder.
    Both sides of every join have one row per file and must not be broadcast: the planner estimates the size
    of parsed documents and their paths from the compressed text, which is orders of magnitude smaller.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.snapshots = MergeTable(
            spark,
            output,
            "queue_snapshots.parquet",
            SNAPSHOT_ROW_SCHEMA,
            _FILE_DATE_KEY,
            "taken_date",
        )
        self.entries = MergeTable(
            spark,
            output,
            "queue_entries.parquet",
            ENTRY_ROW_SCHEMA,
            _FILE_DATE_KEY,
            "taken_date",
        )
        self.checks = MergeTable(
            spark,
            output,
            "entry_checks.parquet",
            CHECK_ROW_SCHEMA,
            _FILE_DATE_KEY,
            "taken_date",
        )
        self.quarantine = MergeTable(
            spark, output, "quarantine", QUARANTINE_SCHEMA, ["file_path"], "reason"
        )
        self._ids = AppendTable(
            spark,
            self.snapshots.state.path,
            "ids",
            SNAPSHOT_IDS_SCHEMA,
            _FILE_MONTH_KEY,
            "name_month",
        )

    def _ids_for(self, files: DataFrame) -> DataFrame:
        """Return a stable `snapshot_id` per path, assigning sequential ids to new paths by modification time."""
        paths = files.select("file_path", "modified_at", _file_name_month())
        new_paths = paths.join(
            self._ids.read_partitions(paths).hint("merge"), "file_path", "left_anti"
        )
        (max_id,) = self._ids.read().agg(F.max("snapshot_id")).first()
        numbered = with_running_totals(
            new_paths, [], ["modified_at", "file_path"], through={"number": row_count()}
        )
        self._ids.append_new(
            numbered.withColumn("snapshot_id", F.col("number") + (max_id or 0))
        )
        return self._ids.read_partitions(paths).drop("name_month")

    def load(self, files: DataFrame) -> None:
        """Upsert snapshot files, replacing the rows of previously loaded files in any partition.

        The snapshot table is used to locate those rows and is written last, so an interrupted load is safe to retry.
        """
        document = F.expr("if(reason IS NULL, document, NULL) AS document")
        columns = (
            "file_path",
            "modified_at",
            "reason",
            rejected_content(),
            "taken_at",
            document,
        )
        validated = checkpoint_rows(
            validate_snapshots(files).select(
                *columns, F.octet_length("content").alias("text_bytes")
            )
        )
        valid_files = filter_valid(validated)
        snapshots = checkpoint_rows(
            _build_snapshot_rows(
                _repartition_and_join_ids(valid_files, self._ids_for(valid_files))
            )
        )
        entries = _build_entry_rows(snapshots)
        existing = self.snapshots.read().join(
            validated.hint("merge"), "file_path", "left_semi"
        )
        affected_keys = checkpoint_rows(
            snapshots.select(*_FILE_DATE_KEY).union(existing.select(*_FILE_DATE_KEY))
        )

        self.quarantine.replace(filter_rejected(validated), keys=validated)
        self.checks.replace(
            _build_check_rows(entries), keys=affected_keys, laid_out=True
        )
        self.entries.replace(entries, keys=affected_keys, laid_out=True)
        self.snapshots.replace(snapshots, keys=affected_keys, laid_out=True)

    def inventory(self) -> DataFrame:
        """Return one row per loaded file, with its row counts and time range from the entry and check tables."""

        def aggregate_by_file(table: MergeTable, *aggregates: str) -> DataFrame:
            return (
                table.read()
                .groupBy(*_FILE_DATE_KEY)
                .agg(*map(F.expr, aggregates))
                .hint("merge")
            )

        entries = aggregate_by_file(
            self.entries,
            "count(*) AS entry_rows",
            "min(enqueued_at) AS first_enqueued_at",
        )
        checks = aggregate_by_file(
            self.checks,
            "count(*) AS check_rows",
            "max(completed_at) AS last_completed_at",
        )
        return (
            self.snapshots.read()
            .join(entries, list(_FILE_DATE_KEY), "left")
            .join(checks, list(_FILE_DATE_KEY), "left")
            .selectExpr(
                "file_path",
                "stated_queue.*",
                "taken_at",
                "taken_date",
                "coalesce(total_prs, entry_rows, 0) AS total_prs",
                "coalesce(entry_rows, 0) AS entry_rows",
                "coalesce(check_rows, 0) AS check_rows",
                "first_enqueued_at",
                "last_completed_at",
            )
        )


class Archive:
    """The date-partitioned `archive/` table, deduplicated to one row per poll with its file count in `copies`.

    Two state tables hold a manifest of ingested files and every copy of each duplicated poll. This allows
    a duplicate to be promoted when the file selected for a poll is overwritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.polls = MergeTable(
            spark, output, "archive", ARCHIVE_SCHEMA, _POLL_KEY, "taken_date"
        )
        self._rivals = MergeTable(
            spark,
            self.polls.state.path,
            "rivals",
            ARCHIVE_SCHEMA,
            _FILE_DATE_KEY,
            "taken_date",
        )
        self._files = MergeTable(
            spark,
            self.polls.state.path,
            "files",
            ARCHIVED_FILES_SCHEMA,
            _FILE_MONTH_KEY,
            "name_month",
        )

    def add(self, files: DataFrame) -> None:
        """Ingest new or modified files, rewriting only the affected date partitions.

        Each poll keeps its most recently modified file, with ties broken by the smallest path. The file
        manifest is written last, so an interrupted run is safe to retry.
        """
        changed_files = self._news(files)
        if not changed_files.isEmpty():
            incoming = filter_valid(changed_files).selectExpr(
                "*", "document.repository", "document.branch", "1L AS copies"
            )
            stale_keys = changed_files.filter("earlier_date IS NOT NULL").selectExpr(
                "file_path", "earlier_date AS taken_date"
            )
            self._revise(incoming.select(*self.polls.columns), stale_keys)
            self._files.replace(changed_files)
        self.polls.folder.create_folder()

    def _news(self, files: DataFrame) -> DataFrame:
        validated = checkpoint_rows(
            validate_snapshots(files).select(
                *("file_path", "modified_at", "reason", "taken_at", _file_name_month()),
                F.expr("if(reason IS NULL, document, NULL) AS document"),
                F.expr("if(reason IS NULL, date(taken_at), NULL) AS taken_date"),
            )
        )
        manifest = self._files.read_partitions(validated)
        existing = manifest.selectExpr(
            "file_path", "modified_at AS earlier_landing", "taken_date AS earlier_date"
        )
        return validated.join(existing, "file_path", "left").filter(
            "(modified_at <= earlier_landing) IS NOT TRUE"
        )

    def _revise(self, incoming: DataFrame, stale_keys: DataFrame) -> None:
        """Rerun deduplication for polls that gain a file from `incoming` or lose one listed in `stale_keys`."""
        changed_keys = incoming.select(*_FILE_DATE_KEY).union(stale_keys)
        existing = self.polls.read_partitions(changed_keys).union(
            self._rivals.read_partitions(changed_keys)
        )
        affected_polls = incoming.unionByName(
            existing.join(changed_keys, list(_FILE_DATE_KEY), "left_semi")
        ).select(*_POLL_KEY)
        affected_polls = checkpoint_rows(affected_polls.distinct())
        unchanged = (
            _filter_by_polls(existing, affected_polls)
            .join(changed_keys, list(_FILE_DATE_KEY), "left_anti")
            .dropDuplicates(["file_path"])
        )
        candidates = incoming.unionByName(checkpoint_rows(unchanged))

        latest_expr = f"min_by(struct(file_path, modified_at, document), struct({EPOCH} - modified_at, file_path)) AS kept"
        deduplicated = candidates.groupBy(*_POLL_KEY).agg(
            F.expr(latest_expr), F.expr("count(*) AS copies")
        )
        duplicates = _filter_by_polls(candidates, deduplicated.filter("copies > 1"))
        # A retry needs stale duplicates to identify the affected polls, so remove them only after updating those polls.
        self._rivals.replace(
            duplicates.join(stale_keys, list(_FILE_DATE_KEY), "left_anti")
        )
        self.polls.replace(
            deduplicated.select(*_POLL_KEY, "kept.*", "copies"), keys=affected_polls
        )
        if not stale_keys.isEmpty():
            self._rivals.replace(
                duplicates.join(stale_keys, list(_FILE_DATE_KEY), "left_semi"),
                keys=stale_keys,
            )


def _filter_by_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Semi-join `df` with `polls`, using a struct join key so that a null repository or branch still matches."""
    join_key = F.struct(*_POLL_KEY).alias("poll")
    return (
        df.select("*", join_key)
        .join(polls.select(join_key), "poll", "left_semi")
        .drop("poll")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        Location(spark, folder).required().path
    )


def run_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load snapshot files into typed snapshot, entry and check tables, and return row counts per file."""
    history = History(spark, output or create_scratch_folder(spark, "history"))
    history.load(read_snapshot_files(spark, data_dir))
    return history.inventory()


def run_snapshot_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small snapshot files into a date-partitioned archive, and list its contents."""
    archive = Archive(spark, output or create_scratch_folder(spark, "compaction"))
    archive.add(read_snapshot_files(spark, data_dir))
    return archive.polls.read().select(
        "file_path",
        *QUEUE_KEY,
        "taken_at",
        "taken_date",
        "copies",
        array_size_or_zero("document.entries").alias("num_entries"),
    )
