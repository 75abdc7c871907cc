"""Test helpers for comparing results regardless of row order and running SQL over a data directory."""

import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from queuelens.catalog import sql_definition
from queuelens.sinks.workspace import checkpoint_rows


def run_sql(data_dir, statement: str) -> pa.Table:
    # By default, DuckDB spills to the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _as_table(result).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    def sort_key(row):
        floats = [value for value in row.values() if isinstance(value, float)]
        return (
            repr(
                [float if isinstance(value, float) else value for value in row.values()]
            ),
            floats,
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
        return left == right

    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert list(got) == list(want)
        assert all(
            values_match(got[name], want[name]) for name in got
        ), f"\n     got {got}\nexpected {want}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result: DataFrame | pa.Table, query_name: str, data_dir
) -> int:
    """Assert that column names, types and rows match the query's SQL definition, and return the row count."""
    actual = _as_table(result)
    expected = run_sql(data_dir, sql_definition(query_name))

    def normalize_schema(table):
        return [
            (field.name, "list" if pa.types.is_list(field.type) else field.type)
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def data_files(folder) -> dict[str, int]:
    """Map the relative path of each data file under `folder` to its modification time."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("part-*")
    }


@contextmanager
def noting_plans(spark, describe=lambda execution: execution.simpleString()):
    """Capture the physical plan of every DataFrame checkpointed or written within the context."""
    df_class, plans = type(spark.range(0)), []

    def capture(method):
        def wrapper(df):
            plans.append(describe(df._jdf.queryExecution()))
            return method(df)

        return wrapper

    with mock.patch.multiple(
        df_class,
        checkpoint=capture(df_class.checkpoint),
        write=property(capture(df_class.write.fget)),
    ):
        yield plans


@contextmanager
def noting_shuffles(spark):
    """Capture the schema of each shuffle in the plans of DataFrames checkpointed or written within the context."""
    shuffle_schemas = []

    def walk(node):
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(node.schema().catalogString())
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.executedPlan())
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    with noting_plans(spark, lambda execution: walk(execution.executedPlan())):
        yield shuffle_schemas


def count_shuffled_rows(spark, build_df) -> int:
    """Count the shuffle records written to compute the result of `build_df()`, including its checkpoints."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with noting_plans(spark, lambda execution: execution.executedPlan()) as plans:
        checkpoint_rows(build_df())
    return sum(map(count_records, plans))


class Stop(Exception):
    """Raised to simulate the application being killed."""


def simulate_crash_at(target, function_name: str, after: int = 0):
    """Return a context manager that patches the given function to raise `Stop` once it has run `after` times."""
    original = getattr(target, function_name)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, function_name, call_or_crash)


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
