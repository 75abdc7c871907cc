"""Cluster and deduplicate near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch every document, and collapse documents with identical shingle sets into one representative.
2. Assign sketches that match on a band of registers to the same bucket.
3. Pair each bucket member with the bucket's pivot, its most representative member, so the number of pairs is
   linear in bucket size. Prefilter pairs by the likelihood of their sketches, then verify them on the full sets.
4. If a bucket's non-pivot members end up in different components, resolve them exactly with `crowds`.

Each step is materialized to shared storage before it is joined back. This tolerates executor loss and lets
adaptive query execution split joins that are skewed on a digest, bucket or pivot.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.crowds import find_cross_component_edges
from queuelens.llm.pieces import (
    to_byte_buffer,
    map_texts,
    sizes_to_offsets,
    from_byte_buffer,
    text_bytes,
)
from queuelens.llm.setsketch import (
    REGISTER_DTYPE,
    Banding,
    Comparison,
    splitmix64,
    build_sketches,
)
from queuelens.llm.tables import broadcast_if_small
from queuelens.operators.graphs import connected_components
from queuelens.sinks.workspace import materialize
from queuelens.tasks import map_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-6


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct `width`-word shingles, ignoring ASCII case.

    A text with fewer words forms a single shingle.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(width, len(words))
    shingles = words[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = splitmix64(shingles) + words[offset : offset + len(shingles)]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`. There are no false
    positives. Banding and prefiltering each miss a pair exactly at the threshold with probability at most
    `miss_rate`, and miss more similar pairs far less often.

    A text with no words has no shingles and no matches. A row with a null id also has no matches, gets a null
    component and is kept. Rows with the same id are treated as one document, but each produces an output row.
    """
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and up to 1."
        )
    banding = Banding.for_threshold(threshold, miss_rate)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())

    sketches = materialize(_compute_sketches(texts, shingle_words, banding))
    eligible = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    distinct = materialize(
        eligible.groupBy("digest", "size", "registers").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    pivot_pairs = materialize(_pair_with_bucket_pivots(distinct, banding))

    candidates = broadcast_if_small(
        materialize(
            pivot_pairs.selectExpr("stack(2, doc_id, pivot) AS doc_id").distinct()
        )
    )
    shingle_sets = materialize(
        _compute_shingle_sets(
            texts.join(candidates, "doc_id", "left_semi").distinct(), shingle_words
        )
    )
    pairs = pivot_pairs.selectExpr("doc_id AS a", "pivot AS b").distinct()
    components = _find_components(
        _verify_pairs(
            _prefilter_pairs(pairs, distinct, threshold, miss_rate),
            shingle_sets,
            min_similarity,
        )
    )

    unresolved = materialize(_find_unresolved_documents(pivot_pairs, components))
    if not unresolved.isEmpty():
        merged = _find_components(
            find_cross_component_edges(
                shingle_sets.join(broadcast_if_small(unresolved), "doc_id"),
                min_similarity,
            )
        )
        components = _merge(components, merged)

    digest_components = _assign_components(
        distinct.select("digest", "doc_id"), components
    ).drop("doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns, deduplicated by non-null `doc_id`."""
    labeled = find_near_duplicates(docs, shingle_words, threshold, miss_rate).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = labeled.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR copies > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        registers = build_sketches(shingle_sets, banding.registers)
        return {
            "doc_id": batch["doc_id"],
            "size": pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
            ),
            "registers": from_byte_buffer(
                registers.ravel(),
                np.arange(len(shingle_sets) + 1) * registers[0].nbytes,
            ),
        }

    return map_texts(
        texts,
        sketch_batch,
        "doc_id bigint, size bigint, digest binary, registers binary",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        shingles = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "size": pa.array(sizes),
            "shingles": shingles,
        }

    return map_texts(
        texts, shingle_batch, "doc_id bigint, size bigint, shingles array<bigint>"
    ).filter("size > 0")


def _pair_with_bucket_pivots(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Pair each non-pivot `doc_id` with the `pivot` of its `bucket`, skipping singleton buckets.

    The pivot is the member with the largest total size across its buckets. Among variants of one text, this
    is the one closest to the original, which matches most of the others.
    """
    band_bytes = banding.width * REGISTER_DTYPE.itemsize
    bands = (
        F.substring("registers", 1 + band * band_bytes, band_bytes)
        for band in range(banding.bands)
    )
    buckets = F.array(
        *(F.xxhash64(F.lit(index), band) for index, band in enumerate(bands))
    )
    members = sketches.select("doc_id", F.explode(buckets).alias("bucket"))
    bucket_sizes = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    members = materialize(
        members.join(bucket_sizes, "bucket").select(
            "bucket", "doc_id", total_bucket_size.alias("company")
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("pivot")
    )
    return (
        members.join(materialize(pivots), "bucket")
        .filter("doc_id != pivot")
        .drop("company")
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            attributes.selectExpr(
                f"doc_id AS {side}", *(f"{name} AS {name}_{side}" for name in columns)
            ),
            side,
        )
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        registers = (
            to_byte_buffer(batch[f"registers_{side}"])[0]
            .view(REGISTER_DTYPE)
            .reshape(len(batch), -1)
            for side in "ab"
        )
        comparison = Comparison.of(
            *registers, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
        )
        return batch.select(["a", "b"]).filter(
            comparison.may_reach(threshold, miss_rate)
        )

    sketch_pairs = _join_pair_attributes(pairs, sketches, "size", "registers")
    return map_partitions(
        sketch_pairs, lambda batches: map(filter_batch, batches), "a bigint, b bigint"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("bigint")
    total_size = F.col("size_a") + F.col("size_b")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return (
        _join_pair_attributes(pairs, shingle_sets, "size", "shingles")
        .filter(is_similar)
        .select("a", "b")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, []).withColumnRenamed("node", "doc_id")


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _find_unresolved_documents(
    pivot_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Find documents that share a bucket with a document from another component but were not compared with it."""
    members = materialize(_assign_components(pivot_pairs.drop("pivot"), components))
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(materialize(mixed_buckets), "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _merge(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel documents using `merged`, a partial mapping from old to new component ids."""
    mapping = merged.selectExpr("doc_id AS component", "component AS new")
    relabeled = components.join(mapping, "component", "left").selectExpr(
        "doc_id", "coalesce(new, component) AS component"
    )
    return relabeled.unionByName(merged.join(components, "doc_id", "left_anti"))
