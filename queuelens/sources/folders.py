"""Recursively list and read all files in a folder using Spark tasks.

Spark's built-in file sources list files on the driver, and silently skip empty files and names that
start with a dot or an underscore.
"""

import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuelens.functions.paths import file_name
from queuelens.sinks.filesystem import Location
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.tasks import (
    BATCH_BYTES,
    repartition_work_items,
    iter_rows,
    file_system,
    map_partitions,
)

LISTING_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ"

_INTERNAL_FOLDER_PATTERN = "/_(replaced|drafts|state|temporary)/"
_FILE_FIELDS = {"file_path": pa.string(), "modified_at": pa.timestamp("us")}
_LISTED = pa.schema(_FILE_FIELDS | {"is_folder": pa.bool_()})
_READ = pa.schema(_FILE_FIELDS | {"content": pa.binary()})


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parent in (row["file_path"] for row in iter_rows(batches)):
        filesystem, fs_path = file_system(parent)
        if (parent_info := filesystem.get_file_info(fs_path)).is_file:
            file_infos = {parent: parent_info}
        else:
            children = filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            )
            file_infos = {f"{parent}/{child.base_name}": child for child in children}
        columns = [
            list(file_infos),
            [info.mtime for info in file_infos.values()],
            [not info.is_file for info in file_infos.values()],
        ]
        is_file_or_folder = pa.array(
            [
                info.type in (fs.FileType.File, fs.FileType.Directory)
                for info in file_infos.values()
            ],
            "bool",
        )
        yield pa.record_batch(columns, schema=_LISTED).filter(is_file_or_folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `file_path` and `modified_at`. Folders at the same depth are listed in parallel."""
    root_path = F.lit(Location(spark, folder).required().qualified().path).alias(
        "file_path"
    )
    current_level = repartition_work_items(spark.range(1).select(root_path)).coalesce(1)
    files = None
    while True:
        listing = checkpoint_rows(
            map_partitions(
                current_level,
                _children,
                from_arrow_schema(_LISTED, prefer_timestamp_ntz=True),
            )
        )
        files = listing if files is None else files.union(listing)
        if listing.where("is_folder").isEmpty():
            return files.where("NOT is_folder").drop("is_folder")
        current_level = repartition_work_items(listing.where("is_folder"))


def find_scan_roots(listing: DataFrame, folder: str, *name_patterns: str) -> list[str]:
    """Return the root folders a recursive Spark scan needs to reach the listed files whose names match a pattern.

    Roots are the folder itself and any hidden subfolders Spark would skip, excluding internal job folders.
    Warns with a count of the files Spark would still skip because their own names are hidden.
    """
    base_path = Location(listing.sparkSession, folder).qualified().path
    relative_path = F.substr("file_path", F.lit(len(base_path) + 1))
    matches = F.array(
        *(
            file_name("file_path").like(pattern.replace("*", "%"))
            for pattern in name_patterns
        )
    )
    matching_files = listing.where(
        F.array_contains(matches, True) & ~relative_path.rlike(_INTERNAL_FOLDER_PATTERN)
    )
    root = F.when(
        ~relative_path.rlike("/[._][^/]*$"),
        F.regexp_extract(relative_path, "(?s)^.*/[._][^/]*(?=/)", 0),
    )
    counts_by_root = dict(matching_files.groupBy(root).count().collect())
    if hidden_count := counts_by_root.pop(None, 0):
        warnings.warn(
            f"Skipped {hidden_count} file(s) below {folder} whose names start with . or _",
            stacklevel=2,
        )
    return [base_path + root for root in sorted(counts_by_root)]


def _read_file_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in iter_rows(batches):
        filesystem, fs_path = file_system(row["file_path"])
        try:
            with filesystem.open_input_stream(fs_path, compression=None) as file:
                row["content"] = file.read()
        except FileNotFoundError:
            row["content"] = None
        rows.append(row)
        buffered_bytes += len(fs_path) + len(row["content"] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _READ)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ)


def with_content(listing: DataFrame) -> DataFrame:
    """Add a `content` column with each file's text, or null if the file was removed after listing."""
    repartitioned = repartition_work_items(listing.select(*_FILE_FIELDS))
    files = map_partitions(
        repartitioned,
        _read_file_bytes,
        from_arrow_schema(_READ, prefer_timestamp_ntz=True),
    )
    return files.withColumn("content", F.col("content").cast("string"))
