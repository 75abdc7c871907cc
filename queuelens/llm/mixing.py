"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks.

The token budget is divided into blocks, which are allocated by highest quotient, first to sources and then to
each source's shards. Every shard therefore has an integer block quota before any document is sampled. A
shard's documents are ordered by hash and treated as a circular token sequence split into blocks. The seed
selects a starting block, and the shard fills its quota from there, wrapping around as needed. Because the
blocks are contiguous, at most two documents per shard are split.

Larger sources have more shards, so no task has to process a whole large source. Only per-source and per-shard
totals are collected: at most `MAX_SOURCES` and `MAX_SOURCES + MAX_SHARDS` rows, regardless of document count.
"""

import heapq
import itertools
import math
import random
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import or_default
from queuelens.llm.expressions import extract_words

MAX_SOURCES = 200_000
MAX_SHARDS = 200_000
SHARD_ROWS = 1000
MAX_BLOCK_TOKENS = 1024
# Blocks are sized so that every source averages at least this many per shard, which bounds the rounding error.
BLOCKS_PER_SHARD = 256

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]
_RESULT_COLUMNS = ("size", "source_size", "target", "taken")
_QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "shard": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
    | dict.fromkeys(["passes", "since", "until", "wrapped"], pa.int64())
)


def cyclic_weights(*pattern: float) -> WeightFunction:
    """Return a weight function that cycles through `pattern` in source order."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(pattern), len(sources))
    )


def weights_by_name(
    weights: dict[str | None, float], others: float = 0
) -> WeightFunction:
    return lambda sources: [weights.get(source, others) for source in sources]


def word_count() -> Column:
    return F.size(extract_words("text")).cast("bigint")


def allocate_capped_shares(
    amount: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Split `amount` in proportion to `weights`, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    remaining = Fraction(amount)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_weights = [
        (index, Fraction(weight)) for index, weight in enumerate(weights) if weight
    ]
    for index, weight in sorted(
        nonzero_weights, key=lambda item: caps[item[0]] / item[1]
    ):
        share = min(remaining * weight / remaining_weight, caps[index])
        shares[index], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party below its cap with the highest quotient, votes / (2 * seats won + 1).

    Ties go to the lowest index. All quotients above some divisor win a seat, so a binary search for that
    divisor allocates all but the last few seats at once.
    """
    votes = np.asarray(votes, float)
    caps = np.where(votes > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum() or len(votes) == 1:
        return np.minimum(caps, seats).tolist()

    def count_seats(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float((caps[votes > 0] / votes[votes > 0]).max())
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if count_seats(middle).sum() <= seats else (low, middle)
        )

    # Reallocate each party's last seat in exact arithmetic, because floating-point error could break a tie incorrectly.
    counts = np.maximum(count_seats(low) - 1, 0).tolist()

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * counts[party] + 1), party

    heap = sorted(
        make_heap_entry(party)
        for party in range(len(counts))
        if counts[party] < caps[party]
    )
    for _ in range(seats - sum(counts)):
        _, party = heapq.heappop(heap)
        counts[party] += 1
        if counts[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return counts


def _assign_shards(df: DataFrame) -> DataFrame:
    counts = df.groupBy("source").count().limit(MAX_SOURCES + 1).toArrow()
    if counts.num_rows > MAX_SOURCES:
        raise ValueError(f"A mix can weigh {MAX_SOURCES} sources; group them first.")
    rows_per_shard = max(
        SHARD_ROWS, math.ceil(sum(counts["count"].to_pylist()) / MAX_SHARDS)
    )
    counts_df = F.broadcast(
        df.sparkSession.createDataFrame(counts).toDF("name", "count")
    )
    shard = F.pmod("draw", F.ceil(F.col("count") / rows_per_shard))
    return df.join(counts_df, F.col("source").eqNullSafe(F.col("name"))).select(
        *df.columns, shard.alias("shard")
    )


def _compute_shard_quotas(
    shard_sizes: dict[str | None, dict[int, int]],
    weight_fn: WeightFunction,
    share: float,
    max_passes: int,
    seed: int,
) -> pa.Table:
    """Compute each shard's quota: full `passes`, plus the token ranges [`since`, `until`) and [0, `wrapped`)."""
    sources = sorted(shard_sizes, key=lambda source: (source is None, source))
    weights = list(weight_fn(sources))
    if len(weights) != len(sources) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight of 0 or more.")
    sizes = [sum(shard_sizes[source].values()) for source in sources]
    targets = allocate_capped_shares(
        share * sum(sizes), weights, [max_passes * size for size in sizes]
    )

    min_shard_target = min(
        (
            target / len(shard_sizes[source])
            for source, target in zip(sources, targets)
            if target
        ),
        default=0,
    )
    block_size = int(min(max(min_shard_target / BLOCKS_PER_SHARD, 1), MAX_BLOCK_TOKENS))

    def get_block_caps(tokens: Sequence[int]) -> list[int]:
        return [-(-max_passes * count // block_size) for count in tokens]

    quotas = []
    blocks_per_source = allocate_sainte_lague(
        round(sum(targets) / block_size), weights, get_block_caps(sizes)
    )
    for source, size, target, source_blocks in zip(
        sources, sizes, targets, blocks_per_source
    ):
        shards, tokens = zip(*sorted(shard_sizes[source].items()))
        for shard, count, blocks in zip(
            shards,
            tokens,
            allocate_sainte_lague(source_blocks, tokens, get_block_caps(tokens)),
        ):
            passes, remainder = divmod(
                min(blocks * block_size, max_passes * count), max(count, 1)
            )
            start = block_size * int(
                random.Random(repr((seed, source, shard))).random() * count / block_size
            )
            quotas.append(
                (
                    source,
                    shard,
                    size,
                    target,
                    passes,
                    start,
                    start + remainder,
                    start + remainder - count,
                )
            )
    return (
        pa.table(list(zip(*quotas)), schema=_QUOTA_SCHEMA)
        if quotas
        else _QUOTA_SCHEMA.empty_table()
    )


def _tokens_before(offset_col: str) -> Column:
    """Count a document's tokens that precede the shard offset in `offset_col`."""
    return F.expr(f"greatest(0, least(size, {offset_col} - ahead))")


def _allocate_tokens(
    docs: DataFrame,
    row: Column,
    weight_fn: WeightFunction,
    size: Column | None,
    share: float,
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Return each document's `row` struct with its token allocation in `_RESULT_COLUMNS`."""
    size = word_count() if size is None else or_default(size, 0).cast("bigint")
    sized = docs.select(row.alias("row"), "doc_id", "source", size.alias("size"))
    sharded = _assign_shards(
        sized.select(
            "row", "source", "size", F.xxhash64("doc_id", "size").alias("draw")
        )
    )

    shard_sizes = {}
    for source, shard, tokens in (
        sharded.groupBy("source", "shard").agg(F.sum("size")).collect()
    ):
        shard_sizes.setdefault(source, {})[shard] = tokens
    quotas = docs.sparkSession.createDataFrame(
        _compute_shard_quotas(shard_sizes, weight_fn, share, max_passes, seed)
    )
    quotas = quotas.withColumnsRenamed({"source": "name", "shard": "number"})

    # Only rows with duplicate or null ids tie on `draw`; break those ties with a content hash.
    sort_keys = ("draw", F.xxhash64(F.col("row").cast("string")))
    window = (
        Window.partitionBy("source", "shard")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = sharded.withColumn(
        "ahead", or_default(F.sum("size").over(window), 0)
    )
    sampled_tokens = (
        F.expr("passes * size")
        + _tokens_before("until")
        - _tokens_before("since")
        + _tokens_before("wrapped")
    )
    with_quotas = with_offsets.join(
        F.broadcast(quotas), F.expr("source <=> name AND shard <=> number")
    )
    return with_quotas.withColumn("taken", sampled_tokens).select(
        "row", *_RESULT_COLUMNS
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    share: float = 1,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its sampled token count, `taken`.

    `weight_fn` receives the sources sorted by code point, null last. The token budget is `share` times the
    corpus size, but no document is sampled more than `max_passes` times. `size` is a document's token count
    and defaults to its word count. Documents and sources of size 0 are never sampled. Duplicate rows and rows
    with a null id count as separate documents. The result depends on `seed` but not on partitioning. Existing
    columns with the same names as the result columns are replaced. Empty input returns an empty plan.
    """
    replaced_cols = ", ".join(
        name for name in docs.columns if name.lower() in _RESULT_COLUMNS
    )
    row = (
        F.expr(f"struct(* EXCEPT ({replaced_cols}))")
        if replaced_cols
        else F.struct("*")
    )
    return _allocate_tokens(docs, row, weight_fn, size, share, max_passes, seed).select(
        "row.*", *_RESULT_COLUMNS
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    share: float = 1,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row unchanged once per time it is sampled.

    A document at the boundary of a shard's sampled range is not split: it is included if at least half of it
    is sampled. All columns are preserved, regardless of name. Empty input returns an empty mix.
    """
    plan = _allocate_tokens(
        docs, F.struct("*"), weight_fn, size, share, max_passes, seed
    )
    num_copies = F.expr("int((2 * taken + size) div greatest(2 * size, 1))")
    return plan.select(F.inline(F.array_repeat("row", num_copies)))
