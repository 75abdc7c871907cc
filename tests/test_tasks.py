"""Test Arrow batch sizes and file path resolution for Python code running in Spark tasks."""

import pyarrow as pa

from queuelens.tasks import BATCH_BYTES, create_file, map_partitions, open_file


def test_batch_size_is_bounded_for_large_rows(spark):
    df = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    sizes_df = map_partitions(
        df,
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n BIGINT",
    )
    assert sizes_df.selectExpr("max(n)").first()[0] < 1.1 * BATCH_BYTES


def test_local_file_opens_by_uri_absolute_or_relative_path(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    with create_file(f"file:{tmp_path}/a b%20.gz") as file:
        file.write(b"plain")
    for prefix in (f"file://{tmp_path}/", f"{tmp_path}/", ""):
        assert open_file(f"{prefix}a b%20.gz").read() == b"plain"
