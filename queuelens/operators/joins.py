"""Skew-resistant joins that attach per-group values to each row of a group.

Adaptive execution does not split a skewed join whose other side was just aggregated on the join key,
and a window over the group runs in a single task. These operators salt the key instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.operators.ordered import Total
from queuelens.sinks.workspace import checkpoint_rows

GROUP_SALT_BUCKETS = 1024
LOOKUP_SALT_BUCKETS = 32
BROADCAST_BYTES = 32 * 1024**2
LISTED_IDS = 10_000


def _salt(salt_cols: Sequence[str], num_buckets: int) -> Column:
    """Hash into `num_buckets`, a power of two. Unlike modulo, a bitmask is non-nullable and adds no null filter."""
    return F.xxhash64(*salt_cols).bitwiseAND(num_buckets - 1)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    totals: Mapping[str, Total],
    split: bool = True,
) -> DataFrame:
    """Add to each row the `totals` over all rows with the same non-null keys.

    Each group is salted by a hash of `salt_cols` into at most `GROUP_SALT_BUCKETS` buckets. Only the partial
    aggregates are merged in a single task, and the result is replicated only to non-empty buckets.

    With `split=False`, salting is skipped. Use this for groups known to be small, as in `apply_with_skew_split`.
    """
    group_window = Window.partitionBy(*keys)
    if not split:
        return df.select(
            *df.columns,
            *(
                total.of_rows().over(group_window).alias(name)
                for name, total in totals.items()
            ),
        )

    salted_keys = [*keys, "_salt"]
    salted = df.withColumn("_salt", _salt(salt_cols, GROUP_SALT_BUCKETS))
    group_totals = (
        salted.groupBy(*salted_keys)
        .agg(*(total.of_rows().alias(name) for name, total in totals.items()))
        .select(
            *salted_keys,
            *(
                total.of_parts(name).over(group_window).alias(name)
                for name, total in totals.items()
            ),
        )
    )
    return salted.join(group_totals, salted_keys).select(*df.columns, *totals)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a much smaller lookup table with one row per key.

    The lookup is broadcast if its measured size is within `BROADCAST_BYTES`. Otherwise it is replicated
    `LOOKUP_SALT_BUCKETS` times and both sides are reshuffled, which lets adaptive execution split a hot key
    further. The replicated table is never broadcast, because the planner's size estimate ignores the replication.
    """
    lookup_df = checkpoint_rows(lookup_df)
    (size_bytes,) = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    replicated = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {LOOKUP_SALT_BUCKETS - 1}L))")
    )
    salted = df.withColumn("_salt", _salt(salt_cols, LOOKUP_SALT_BUCKETS))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def filter_by_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose integer column `id_col` is in `ids`, which must be distinct.

    Up to `LISTED_IDS` ids become an IN predicate that can be pushed down for data skipping. Larger sets use a join.
    """
    id_literals = [
        f"{id_value}L" for (id_value,) in ids.limit(LISTED_IDS + 1).collect()
    ]
    if len(id_literals) > LISTED_IDS:
        return lookup_join(df, ids, [id_col], [id_col])
    return df.filter(f"{id_col} IN ({', '.join(id_literals) or 'NULL'})")
