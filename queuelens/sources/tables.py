"""Read input tables from a data folder. Each table is `<name>.parquet`, either a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from queuelens.sinks.filesystem import Location
from queuelens.sources.schemas import TABLE_SCHEMAS

FILE_STREAM_OPTIONS = {
    # Process a large backlog in micro-batches of about this size.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default Spark ignores files that arrive with a modification time more than a week old.
    "maxFileAge": "36500d",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    table = Location(spark, f"{data_dir}/{name}.parquet").required()
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table.path)


def ensure_parallelism(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan by its unique key only if it has at most half as many partitions as there are cores.

    Text compresses so well that a few input splits can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_columns)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read the table as a streaming file source."""
    table = Location(spark, f"{data_dir}/{name}.parquet").required()
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name]).options(
        **FILE_STREAM_OPTIONS | options
    )
    # A streaming source path must be a folder or a glob, so use a glob to match a single file.
    return reader.parquet(
        table.path if table.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    )
