"""Find order inversions and co-occurring pairs without a full self-join of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.operators.joins import with_group_totals
from queuelens.operators.ordered import Total, row_count, with_running_totals
from queuelens.sinks.workspace import checkpoint_rows

# Approximate number of matches per row and join key. Further matches go to additional tiles and are never dropped.
TILE_ROWS = 256
_POSITIONS_PER_BLOCK = 4096


def find_out_of_order_rows(
    df: DataFrame, keys: Sequence[str], position_col: str, time_col: str, label: str
) -> DataFrame:
    """Return the rows of each list that precede a row with an earlier time or follow one with a later time.

    `keys` identify the list and the integer `position_col` orders it. Adds a zero-based `rank` among the returned
    rows, a 64-bit hash of the returned rows that follow (`followers`), and `earliest_passed`: the minimum time
    among following rows with an earlier time and a different label.

    The earliest following row is a running minimum. Each comparison between it and a row with a different label
    yields a runner-up, the later of the two. The earliest runner-up is the earliest row whose label differs
    from the minimum's.
    """
    block = F.expr(f"{position_col} div {_POSITIONS_PER_BLOCK}")
    time_and_label = F.struct(time_col, label)
    with_bounds = with_running_totals(
        df,
        keys,
        [position_col],
        block=block,
        before={"_latest": Total("max", time_col)},
        after={"_first": Total("min", time_and_label)},
    )
    out_of_order_df = checkpoint_rows(
        with_bounds.filter(f"{time_col} < _latest OR {time_col} > _first.{time_col}")
    )
    label_differs = F.col("_first")[label] != F.col(label)
    runner_up = Total(
        "min", F.when(label_differs, F.greatest(time_col, F.col("_first")[time_col]))
    )
    hash_totals = {
        f"_half_{seed}": Total(
            "sum", F.shiftright(F.xxhash64(F.lit(seed), time_and_label), 32)
        )
        for seed in range(2)
    }
    following_totals = {"_second": runner_up, **hash_totals}
    ranked = with_running_totals(
        out_of_order_df,
        keys,
        [position_col],
        block=block,
        before={"rank": row_count()},
        after=following_totals,
    )
    earliest_other = F.when(label_differs, F.col("_first")[time_col]).otherwise(
        F.col("_second")
    )
    earliest_passed = F.when(earliest_other < F.col(time_col), earliest_other).alias(
        "earliest_passed"
    )
    return ranked.select(
        *df.columns, "rank", F.struct(*hash_totals).alias("followers"), earliest_passed
    )


def count_overtaken_labels(
    df: DataFrame,
    list_id_col: str,
    entity_keys: Sequence[str],
    time_col: str,
    label: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Count the distinct other labels that each entity has overtaken in any list, as `passed`.

    `df` comes from `find_out_of_order_rows`, and `entity_keys` must include the time and label columns. An
    entity's rows with the same followers count once. As in merge-sort inversion counting, any two ranks fall into
    the front and back halves of one aligned range at exactly one level. With the back half numbered by time, a
    front row has overtaken rows 1 to k. These counts are summed directly unless a label could be double-counted:
    when the entity overtakes several sets of followers, or a label repeats in its list. Only those pairs are
    enumerated.
    """
    row_keys = [list_id_col, "rank"]
    row_id = F.struct(list_id_col, "rank")
    with_first_row = with_group_totals(
        df, [*entity_keys, "followers"], row_keys, {"_first": Total("min", row_id)}
    )
    is_distinct_overtake = F.col("earliest_passed").isNotNull() & (
        row_id == F.col("_first")
    )
    flagged = checkpoint_rows(
        with_first_row.select(
            *row_keys, *entity_keys, is_distinct_overtake.cast("int").alias("_passes")
        )
    )
    list_stats = flagged.groupBy(list_id_col).agg(
        F.max("rank").alias("_last"),
        (F.count_distinct(label) < F.count("*")).alias("_any_recurs"),
        F.max("_passes").alias("_any_passes"),
    )
    candidates = flagged.join(
        checkpoint_rows(list_stats.filter("_any_passes = 1")), list_id_col
    )
    candidates = with_group_totals(
        candidates, [list_id_col, label], ["rank"], {"_n": row_count()}
    )
    candidates = with_group_totals(
        candidates, entity_keys, row_keys, {"_passings": Total("sum", "_passes")}
    )

    # Repeated and unique labels are numbered separately, and each front row is compared with both sets.
    repeat_flags = F.expr(
        "if(_in_back = 1, array(_n > 1), array_distinct(array(false, _any_recurs)))"
    )
    halves = (
        candidates.withColumn(
            "_level", F.expr("explode(sequence(0, length(bin(_last)) - 1))")
        )
        .withColumns(
            {
                "_range": F.expr("shiftright(rank, _level + 1)"),
                "_in_back": F.expr("getbit(rank, _level)"),
            }
        )
        .filter("_in_back = 1 OR _passes = 1")
        .withColumn("_recurs", F.explode(repeat_flags))
        .select(
            list_id_col,
            *entity_keys,
            "rank",
            "_passings",
            "_level",
            "_range",
            "_in_back",
            "_recurs",
        )
    )
    range_keys = [list_id_col, "_level", "_range", "_recurs"]
    order = [time_col, "_in_back", "rank"]
    numbered = checkpoint_rows(
        with_running_totals(
            halves, range_keys, order, through={"_number": Total("sum", "_in_back")}
        )
    )
    front_half = numbered.filter("_in_back = 0 AND _number > 0")
    is_duplicate_free = F.expr("_passings = 1 AND NOT _recurs")

    last_tile = f"(_number - 1) div {tile_rows}"
    back_half = numbered.filter("_in_back = 1").selectExpr(
        *range_keys,
        f"{label} AS _other",
        "_number AS _its_number",
        f"{last_tile} AS _tile",
    )
    distinct_counts = (
        front_half.filter(~is_duplicate_free)
        .withColumn("_tile", F.expr(f"explode(sequence(0, {last_tile}))"))
        .join(back_half, [*range_keys, "_tile"])
        .filter(f"_its_number <= _number AND _other != {label}")
        .groupBy(*entity_keys)
        .agg(F.count_distinct("_other"))
    )
    direct_counts = front_half.filter(is_duplicate_free).select(*entity_keys, "_number")
    return (
        direct_counts.union(distinct_counts)
        .groupBy(*entity_keys)
        .agg(F.sum("_number").alias("passed"))
    )


def find_cooccurring_pairs(
    basket_items: DataFrame,
    keys: Sequence[str],
    basket: str,
    item: str,
    tile_rows: int = TILE_ROWS,
    group: str | None = None,
) -> DataFrame:
    """Return the item pairs per key that share at least two baskets. `basket_items` must be deduplicated.

    The result has `item_a` < `item_b`, the `shared` basket count, and each item's own basket count,
    `baskets_a` and `baskets_b`. If `group` is given, only cross-group pairs are returned, and each pair is
    ordered by group instead. A basket's highest-sorting group is never self-joined.

    Uses the prefix filter for set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's
    largest basket is excluded from its prefix. Items that share two baskets still match in the smaller one,
    so the largest basket overall yields no candidates. One lookup per candidate then checks the only
    shared basket that could have been missed: the smaller of the two excluded baskets.
    """
    group = group or item
    with_basket_stats = with_group_totals(
        basket_items,
        [*keys, basket],
        [item],
        {"_size": row_count(), "_top": Total("max", group)},
    )
    ranked = with_basket_stats.withColumn("_rank", F.struct("_size", basket))
    with_item_stats = with_group_totals(
        ranked,
        [*keys, item],
        [basket],
        {"_baskets": row_count(), "_aside": Total("max", "_rank")},
    )
    prefixes = checkpoint_rows(with_item_stats.filter("_size > 1 AND _rank < _aside"))

    def build_join_side(df: DataFrame, suffix: str, tile_expr: str) -> DataFrame:
        aliased_cols = (
            f"{item} AS item_{suffix}",
            f"_baskets AS baskets_{suffix}",
            f"_aside AS _aside_{suffix}",
        )
        return df.selectExpr(
            *keys,
            basket,
            *aliased_cols,
            f"{group} AS _group_{suffix}",
            f"{tile_expr} AS _tile",
        )

    last_tile = f"_size div {tile_rows}"
    pair_cols = [*keys, "item_a", "item_b", "baskets_a", "baskets_b"]
    candidates = (
        build_join_side(
            prefixes.filter(f"{group} < _top"),
            "a",
            f"explode(sequence(0, {last_tile}))",
        )
        .join(
            build_join_side(prefixes, "b", f"pmod(xxhash64({item}), {last_tile} + 1)"),
            [*keys, basket, "_tile"],
        )
        .filter("_group_a < _group_b")
        .groupBy(
            *pair_cols,
            F.expr(f"least(_aside_a, _aside_b).{basket}").alias(basket),
            F.expr("if(_aside_a < _aside_b, item_b, item_a)").alias(item),
        )
        .agg(F.count("*").alias("_met"))
    )
    return (
        candidates.join(
            basket_items.select(*keys, basket, item, F.lit(1).alias("_missed")),
            [*keys, basket, item],
            "left",
        )
        .selectExpr(*pair_cols, "_met + coalesce(_missed, 0) AS shared")
        .filter("shared >= 2")
    )
