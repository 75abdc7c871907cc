"""Working data in the shared folder that `spark.checkpoint.dir` names, where it outlives any executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from queuelens.sinks.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it if needed. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = f"{tempfile.gettempdir()}/queuelens-{uuid.uuid4().hex}"
        Location(spark, folder).create_temporary_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, folder).create_temporary_folder()
    return folder


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, so plans that read it several times do not recompute it."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table.

    Unlike a checkpoint, the table supports column pruning and has real size statistics. Iterative jobs need the
    latter: a checkpoint keeps the planner's size estimate, which is squared by every subsequent self-join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
