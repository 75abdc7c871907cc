"""Writers for outputs that are fully replaced on each job run.

A job writes only to fixed names inside its output folder and never deletes existing data. Results are staged
under `_drafts/` and renamed into place once complete, so a failed run leaves the previous output intact.
Replaced outputs are backed up under `_replaced/`, which no job reads.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queuelens.sinks.filesystem import Location
from queuelens.tasks import create_file, iter_rows, file_system, map_partitions

# RFC 4180 quoting, with whitespace preserved. Nulls are written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# JSON repeats field names for every check, so uncompressed output would be many times larger than its source.
JSON_OPTIONS = {"ignoreNullFields": "false", "compression": "gzip"}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame for an output that does not exist yet. The optimizer recognizes it as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(array() AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def state_folder(output: str, name: str) -> str:
    """Return the folder that holds the state needed to resume work on the output `name`."""
    return f"{output}/_state/{name}"


def new_staging_location(spark: SparkSession, output: str) -> Location:
    return Location(spark, output) / "_drafts" / unique_name()


def move_to_backup(folder: Location, output: str, name: str) -> None:
    folder.move_to(Location(folder.spark, output) / "_replaced" / unique_name() / name)


def _publish(staging: Location, output: str, name: str) -> str:
    target = Location(staging.spark, output) / name
    if target.exists():
        move_to_backup(target, output, name)
    staging.move_to(target)
    return target.path


def write_output(
    df: DataFrame,
    output: str,
    name: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Write `df` to the folder `name` inside `output` and return its path."""
    staging = new_staging_location(df.sparkSession, output)
    df.write.save(staging.path, file_format, partitionBy=list(partition_by), **options)
    return _publish(staging, output, name)


def write_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    return df.sparkSession.read.schema(df.schema).parquet(
        write_output(df, output, name, "parquet")
    )


def write_documents(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write `df` as gzipped JSON Lines and return a DataFrame that reads it back."""
    path = write_output(df, output, name, "json", **JSON_OPTIONS)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def _repartition_per_file(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce by size. Write time depends on file count, not bytes."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def write_text_files(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str]
) -> str:
    """Write each row's text to its own file, partitioned by the `partition_by` columns."""
    return write_output(
        _repartition_per_file(df, partition_by), output, name, "text", partition_by
    )


def write_named_files(df: DataFrame, output: str, name: str) -> str:
    """Write each row's `text` to its `path` inside the folder `name`, as Spark's writers cannot set file names.

    Each file is renamed into place once complete, so task retries are idempotent.
    """
    spark = df.sparkSession
    staging = new_staging_location(spark, output).create_new_folder()
    staging_uri = staging.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = file_system(staging_uri)
        for row in iter_rows(batches):
            temp_name = f"attempt-{uuid.uuid4().hex}"
            target = f"{folder}/{name}/{row['path']}"
            with create_file(f"{staging_uri}/{temp_name}") as file:
                file.write(row["text"].encode())
            fs.create_dir(posixpath.dirname(target))
            fs.move(f"{folder}/{temp_name}", target)
        return iter(())

    (staging / name).create_folder()
    map_partitions(
        _repartition_per_file(df, ["path"]), write_partition, "path STRING"
    ).collect()
    published_path = _publish(staging / name, output, name)
    staging.remove_own()
    return published_path
