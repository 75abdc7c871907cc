"""Handle data skew by splitting only the hot keys that are too large for one task.

Splitting a key across tasks takes several shuffles, and when most keys have only a few rows, partial
aggregation barely reduces the row count. Left unsplit, those keys need just one shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.sinks.workspace import checkpoint_rows

# A key is hot if it would fill more than this fraction of an average shuffle partition.
PARTITION_SHARE = 0.25
# The minimum support (fraction of all rows) that `freqItems` accepts.
MIN_SUPPORT = 1e-4


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply a per-key `transform(df, split)`, with `split` true for hot keys and false for all others.

    Hot key detection has no false negatives, and false positives do not change the result. At most
    `1 / MIN_SUPPORT` hashes are collected, regardless of key cardinality. Rows with a null key are dropped.
    """
    df = checkpoint_rows(df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    support = max(PARTITION_SHARE / num_partitions, MIN_SUPPORT)
    (hot_key_hashes,) = (
        df.select(key_hash.alias("digest")).freqItems(["digest"], support).first()
    )
    is_hot_key = key_hash.isin(hot_key_hashes)
    return transform(df.filter(~is_hot_key), False).unionByName(
        transform(df.filter(is_hot_key), True)
    )
