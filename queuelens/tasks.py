"""Helpers for running Python and accessing shared storage in Spark tasks, for I/O that Spark does not support."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queuelens.functions.columns import ColumnOrName

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024**2
WRITE_BUFFER_BYTES = 1024**2


def make_importable(spark: SparkSession) -> None:
    """Add this library's location on the driver, such as a source checkout, to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with small batches, unless the session already configures a batch size.

    Each batch is held off-heap in both the executor and its Python worker. At Spark's default batch size,
    that takes several hundred megabytes per core. Arrow's default memory pool would reserve tens of megabytes
    more, so workers use the system allocator, as NumPy does.
    """
    spark = df.sparkSession
    make_importable(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_work_items(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition small rows that each represent a large amount of data, such as a file to read.

    Based on the size of the rows alone, Spark would coalesce their partitions and broadcast the data read from
    them. An explicit partition count prevents coalescing, and a union with an empty DataFrame of unknown size
    prevents the broadcast.
    """
    spark = df.sparkSession
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema)
    return df.union(unknown_size_df).repartition(task_count(spark), *keys)


@cache
def _file_system_for_root(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://"))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI to an Arrow file system and a path within it. Local files are memory-mapped."""
    root, path_part = re.fullmatch(r"(?s)([^:/]+:(?://[^/]*)?)?(.*)", path).groups()
    if not root or root.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path_part)
    filesystem, base_path = _file_system_for_root(f"{root}/")
    return filesystem, base_path.rstrip("/") + path_part


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = file_system(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = file_system(path)
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )
