"""Run a streaming query with an available-now or processing-time trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def consume(
    stream: DataFrame,
    state_folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data with `handle_batch`, or trigger at interval `every` (e.g. "30 minutes") until stopped.

    Spark can replay the last micro-batch on restart, so `handle_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{state_folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
