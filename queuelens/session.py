"""SparkSession setup shared by the CLI, tests and ad-hoc scripts."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single batch generates more classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and the artifact class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Sizing and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName("queuelens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
