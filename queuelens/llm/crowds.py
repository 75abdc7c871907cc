"""Exact set-similarity matching within large candidate groups, without enumerating all pairs.

Boilerplate and templates can put arbitrarily many documents into one sketch bucket. Most are too dissimilar
to match and are pruned by prefix filtering: two similar sets must share one of their rarest elements.
The remaining candidates are compared by tiled matrix multiplication, and each tile emits only edges that
merge connected components. Sets in a group's largest component are never compared with each other.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.sinks.workspace import materialize
from queuelens.tasks import make_importable

# Target weight of each of a tile's two blocks. A set's weight is its size plus `SET_WEIGHT` for its result row.
BLOCK_WEIGHT = 200_000
SET_WEIGHT = 128
_MATRIX_COLUMNS = 2048


def find_cross_component_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all components containing sets with Jaccard similarity >= `threshold`.

    `sets` has the columns `doc_id`, `component` (current label), `shingles` (distinct) and `size` (shingle count).
    """
    tiled = _assign_tiles(materialize(_build_candidate_groups(sets, threshold))).join(
        sets.drop("component"), ["doc_id", "size"]
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        row_block, column_block = (
            tile.filter(pc.equal(tile["block"], block)) for block in key[1:]
        )
        edges = np.array(
            list(_find_spanning_edges(row_block, column_block, threshold)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    make_importable(sets.sparkSession)
    return tiled.groupBy("crowd", "row_block", "column_block").applyInArrow(
        compare_blocks, "a bigint, b bigint"
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to candidate groups (`crowd`) so that any two similar sets in different components share a group.

    Each set's shingles are considered from rarest to most common. If a shingle is the first one shared with another
    set, their overlap is at most `remaining`, which gives the upper bound `reach` on the other set's size.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    postings = sets.select(
        "doc_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), spans_components
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("frequency"), "shingle"
    )
    prefix_postings = materialize(
        postings.join(materialize(counts.filter("mixed").drop("mixed")), "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"remaining * {denominator} >= size * {numerator}")
        .selectExpr(
            "shingle",
            "doc_id",
            "component",
            "size",
            f"remaining * {numerator + denominator} div {numerator} - size AS reach",
        )
    )
    shingle_stats = prefix_postings.groupBy("shingle").agg(
        F.min("doc_id").alias("crowd"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        spans_components,
    )
    return (
        prefix_postings.join(materialize(shingle_stats.filter("mixed")), "shingle")
        .filter("reach >= least_size AND size <= most_reach")
        .select("crowd", "doc_id", "component", "size")
        .distinct()
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, with its largest component last, and replicate each block to its tiles."""
    weights = members.groupBy("crowd", "component").agg(
        F.sum(F.col("size") + SET_WEIGHT).alias("weight")
    )
    layouts = weights.groupBy("crowd").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("open_blocks"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("settled_blocks"),
    )
    doc_hash = F.xxhash64("doc_id")
    is_outside_largest = F.col("component") != F.col("largest")
    largest_component_block = F.col("open_blocks") + F.pmod(doc_hash, "settled_blocks")
    block = F.when(is_outside_largest, F.pmod(doc_hash, "open_blocks")).otherwise(
        largest_component_block
    )
    num_tiles = F.col("open_blocks") + F.when(
        is_outside_largest, F.col("settled_blocks")
    ).otherwise(0)
    return (
        members.join(materialize(layouts.filter("open_blocks > 0")), "crowd")
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "row_block": F.least("block", "partner"),
                "column_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _compute_intersection_sizes(
    row_sets: pa.ChunkedArray, column_sets: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the elements common to both sides."""
    common = np.intersect1d(
        pc.list_flatten(row_sets).to_numpy(), pc.list_flatten(column_sets).to_numpy()
    )

    def iter_incidence_matrices(sets: pa.ChunkedArray) -> Iterator[np.ndarray]:
        elements = pc.list_flatten(sets).to_numpy()
        set_indices = np.repeat(
            np.arange(len(sets)), pc.list_value_length(sets).to_numpy()
        )
        is_common = np.isin(elements, common)
        set_indices, (slice_ids, column_indices) = set_indices[is_common], np.divmod(
            np.searchsorted(common, elements[is_common]), _MATRIX_COLUMNS
        )
        for slice_id, start in enumerate(range(0, len(common), _MATRIX_COLUMNS)):
            matrix = np.zeros(
                (len(sets), min(len(common) - start, _MATRIX_COLUMNS)), np.float32
            )
            matrix[
                set_indices[slice_ids == slice_id],
                column_indices[slice_ids == slice_id],
            ] = 1
            yield matrix

    intersection_sizes = np.zeros((len(row_sets), len(column_sets)), np.int64)
    for left, right in zip(
        iter_incidence_matrices(row_sets), iter_incidence_matrices(column_sets)
    ):
        intersection_sizes += (left @ right.T).astype(np.int64)
    return intersection_sizes


def _find_spanning_edges(
    row_block: pa.Table, column_block: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similarity edges between the two blocks' components."""
    intersection_sizes = _compute_intersection_sizes(
        row_block["shingles"], column_block["shingles"]
    )
    union_sizes = (
        np.add.outer(row_block["size"].to_numpy(), column_block["size"].to_numpy())
        - intersection_sizes
    )
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    labels = np.concatenate(
        [column_block["component"].to_numpy(), row_block["component"].to_numpy()]
    )
    for row in np.flatnonzero(is_similar.any(axis=1)):
        row_label = labels[column_block.num_rows + row]
        matched_labels = np.setdiff1d(
            labels[: column_block.num_rows][is_similar[row]], row_label
        )
        labels[np.isin(labels, matched_labels)] = row_label
        yield from ((row_label, label) for label in matched_labels)
