"""History retention: replace expired polls, including their entries and checks, with daily totals."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.joins import lookup_join
from queuelens.plans.history import read_history
from queuelens.sinks.tables import MergeTable
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import CHECK_KEY, ENTRY_KEY, QUEUE_KEY
from queuelens.sources.schemas import TABLE_SCHEMAS

KEEP_DAYS = 7

# Maps each `kind` in the daily totals to its history table name and key columns.
_TABLES = {
    "snapshots": ("queue_snapshots", ["snapshot_id"]),
    "entries": ("queue_entries", ENTRY_KEY),
    "checks": ("entry_checks", CHECK_KEY),
}
_STORAGE_FIELDS = (
    "stated_queue STRUCT<repository STRING, branch STRING>, taken_date DATE"
)
_QUEUE_DATE_KEY = (*QUEUE_KEY, "taken_date")
DAILY_TOTALS_SCHEMA = """
    repository STRING, branch STRING, kind STRING, last_id BIGINT, n_rows BIGINT, sized BIGINT,
    summed_prs DECIMAL(38, 0), max_prs BIGINT, taken_date DATE"""
_MEASURES = {
    "n_rows": F.sum,
    "last_id": F.max,
    "sized": F.sum,
    "summed_prs": F.sum,
    "max_prs": F.max,
}


class BoundedHistory:
    """A folder's history tables, partitioned by UTC date as written by `store` or a load, plus `daily_totals/`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {
            kind: MergeTable(
                spark,
                folder,
                f"{name}.parquet",
                f"{TABLE_SCHEMAS[name]}, {_STORAGE_FIELDS}",
                key,
                "taken_date",
                key[:1],
            )
            for kind, (name, key) in _TABLES.items()
        }
        self.totals = MergeTable(
            spark,
            folder,
            "daily_totals",
            DAILY_TOTALS_SCHEMA,
            [*_QUEUE_DATE_KEY, "kind"],
            "taken_date",
        )

    def store(
        self, snapshots: DataFrame, entries: DataFrame, checks: DataFrame
    ) -> None:
        """Upsert deduplicated flat history rows under the queue and date of their parent snapshot, if present.

        Each row's original queue is preserved in `stated_queue`. The lookup is limited to snapshots whose rows
        disagree on queue or date, so the join avoids shuffling the wide rows as long as such snapshots are few.
        """
        queue_date = F.expr("struct(repository, branch, date(taken_at) AS taken_date)")
        inconsistent = snapshots.join(
            _find_inconsistent_ids(snapshots, entries, checks).hint("merge"),
            "snapshot_id",
            "left_semi",
        )
        poll_lookup = checkpoint_rows(
            inconsistent.select("snapshot_id", queue_date.alias("poll")).distinct()
        )
        for table, df in zip(self.tables.values(), (snapshots, entries, checks)):
            joined = lookup_join(df, poll_lookup, ["snapshot_id"], table.key, "left")
            columns = {
                "stated_queue": F.struct(*QUEUE_KEY),
                **{
                    name: F.coalesce("poll", queue_date)[name]
                    for name in _QUEUE_DATE_KEY
                },
            }
            table.replace(joined.withColumns(columns), keys=df, distinct=True)

    def expire(self, keep_days: int = KEEP_DAYS) -> None:
        """Replace partitions dated at least `keep_days` before the latest snapshot with their daily totals.

        Totals are written first and record the highest snapshot id they cover as a high-water mark. Ids increase
        in load order, so a late-arriving poll for an expired date is added to the totals. Rows at or below the
        mark come from an interrupted run or a reload; their totals replace the stored ones only if they have
        a higher row count. Only expired partitions are read.
        """
        snapshot_dates = self.tables["snapshots"].partitions()
        (latest_totals_date,) = (
            self.totals.read()
            .filter("kind = 'snapshots'")
            .agg(F.max("taken_date"))
            .first()
        )
        latest_date = max(
            filter(
                None, [latest_totals_date, *map(date.fromisoformat, snapshot_dates)]
            ),
            default=None,
        )
        if latest_date is None:
            return
        expired_dates = {
            kind: {
                day
                for day in table.partitions()
                if (latest_date - date.fromisoformat(day)).days >= keep_days
            }
            for kind, table in self.tables.items()
        }
        existing_totals = self.totals.read_only(set().union(*expired_dates.values()))
        high_water_marks = existing_totals.groupBy("kind", "taken_date").agg(
            F.max("last_id").alias("covered_id")
        )
        expired_rows = _union_as_totals(
            {
                kind: table.read_only(expired_dates[kind])
                for kind, table in self.tables.items()
            }
        )
        # Safe to broadcast: at most three rows per date.
        expired_rows = expired_rows.join(
            F.broadcast(high_water_marks), ["kind", "taken_date"], "left"
        )
        new_totals = _aggregate_totals(
            expired_rows.withColumn(
                "is_covered", F.expr("(last_id <= covered_id) IS TRUE")
            ),
            "is_covered",
        )
        max_totals = (
            new_totals.unionByName(
                existing_totals.withColumn("is_covered", F.lit(True))
            )
            .groupBy(*self.totals.key, "is_covered")
            .agg(F.max(F.struct(*_MEASURES)).alias("measures"))
        )
        self.totals.replace(
            checkpoint_rows(
                _aggregate_totals(max_totals.select(*self.totals.key, "measures.*"))
            )
        )
        for kind, table in reversed(self.tables.items()):
            table.drop_partitions(expired_dates[kind])

    def days(self) -> DataFrame:
        """Return one row per queue and date, combining the stored totals with the retained history."""
        retained_totals = _aggregate_totals(
            _union_as_totals(
                {kind: table.read() for kind, table in self.tables.items()}
            )
        )
        all_totals = (
            self.totals.read()
            .selectExpr("*", "true AS gone")
            .unionByName(retained_totals.selectExpr("*", "false AS gone"))
        )
        return all_totals.groupBy(*_QUEUE_DATE_KEY).agg(
            F.expr("bool_or(gone) AS expired"),
            *(
                F.expr(f"sum(if(kind = '{kind}', n_rows, 0)) AS {kind}")
                for kind in self.tables
            ),
            F.expr("try_divide(double(sum(summed_prs)), sum(sized)) AS avg_prs"),
            F.expr("max(max_prs) AS max_prs"),
            F.expr("sum(if(gone, 0, n_rows)) AS rows_left"),
        )


def _find_inconsistent_ids(*tables: DataFrame) -> DataFrame:
    """Return the snapshot ids whose rows disagree on queue or date."""
    projections = (
        df.selectExpr("snapshot_id", *QUEUE_KEY, "date(taken_at) AS taken_date")
        for df in tables
    )
    queue_dates = reduce(DataFrame.union, projections).distinct()
    return (
        queue_dates.groupBy("snapshot_id")
        .count()
        .filter("count > 1")
        .select("snapshot_id")
    )


def _union_as_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the three history tables and project each row to the totals columns, without aggregating."""
    snapshots, entries, checks = (
        df.selectExpr(
            *_QUEUE_DATE_KEY,
            f"'{kind}' AS kind",
            "snapshot_id",
            "total_prs" if kind == "snapshots" else "NULL",
        )
        for kind, df in tables.items()
    )
    size_exprs = (
        "int(total_prs IS NOT NULL) AS sized",
        "total_prs::DECIMAL(28, 0) AS summed_prs",
        "total_prs AS max_prs",
    )
    combined = snapshots.union(entries).union(checks)
    return combined.selectExpr(
        *_QUEUE_DATE_KEY, "kind", "snapshot_id AS last_id", "1 AS n_rows", *size_exprs
    )


def _aggregate_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    return totals.groupBy(*_QUEUE_DATE_KEY, "kind", *extra_keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in _MEASURES.items())
    )


def run_history_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Store the flat history, roll up expired dates into daily totals, and return a summary per queue and date."""
    history = BoundedHistory(
        spark, f"{output or create_scratch_folder(spark, 'retention')}/history"
    )
    history.store(*read_history(spark, data_dir))
    history.expire(keep_days)
    return history.days()
