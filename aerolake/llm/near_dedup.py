"""Near-duplicate detection using MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets are linked directly, and one of them represents the set.
2. Each set is hashed to one bucket per signature band and gets an edge to the smallest doc_id in
   that bucket, so a bucket of n sets yields n - 1 edges. Edges that share a centre form a star.
3. Stars are verified against the full shingle sets, in blocks of bounded size. Two leaves can be
   similar even if neither matches the centre, so each leaf in a block is also compared with those
   not yet connected to it. A task only emits edges that merge two components.
4. In a multi-block star, leaves outside the largest component are compared with every block.

Any two documents that share a bucket are therefore either connected or verified as dissimilar. The
last step costs O(unmatched blocks * total blocks) per star; everything else is linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm import minhash
from aerolake.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    map_chunks,
    matrix_to_list_array,
    counts_to_offsets,
)
from aerolake.llm.components import connected_components
from aerolake.llm.frames import (
    settle,
    materialize_for_join,
    unused_column_name,
    text_or_empty,
)
from aerolake.operators.joins import join_lookup

# Fixed per-document overhead, in shingles, that bounds the number of documents per block.
_SHINGLES_PER_DOCUMENT = 64
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity (inclusive) for two shingle sets to be linked.
    min_similarity: float = 0.8
    # Allowed LSH false-negative rate at the threshold. More similar pairs are missed less often.
    miss_chance: float = 1e-5
    # Approximate number of shingles a task compares at a time.
    block_shingles: int = 250_000


def find_near_duplicates(
    documents: DataFrame, likeness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (true if that is the row's own id). Shingles come from ``minhash.compute_shingle_sets``.

    Null or blank texts have no shingles and are never linked; long texts are not truncated. Rows
    with a null id are never linked and are kept with a null component. Rows that share an id are
    treated as one document with the edges of all its texts, and each row is returned. Empty input
    produces empty output. Other columns are dropped.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    hashed_docs = settle(
        map_chunks(texts, partial(_compute_lsh_buckets, likeness=likeness), schema)
    )
    valid_docs = hashed_docs.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = valid_docs.groupBy("set_digest", "n_shingles").agg(
        F.min("doc_id").alias("delegate"), F.any_value("buckets").alias("buckets")
    )
    exact_matches = join_lookup(
        valid_docs,
        distinct_sets.select("set_digest", "delegate"),
        "set_digest",
        "inner",
    )

    leaves = settle(
        _assign_blocks(settle(_build_star_edges(distinct_sets)), "block", likeness)
    )
    edges = _verify_candidates(_build_star_candidates(leaves), texts, likeness)
    components = connected_components(
        edges.union(exact_matches.select("doc_id", "delegate"))
    )
    multi_block_leaves = leaves.filter(F.col("blocks") > 1)
    if not multi_block_leaves.isEmpty():
        candidates = _build_unmatched_candidates(
            _with_component(multi_block_leaves, components), likeness
        )
        edges = settle(_verify_candidates(candidates, texts, likeness))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))

    clustered_docs = _with_component(
        hashed_docs.select("doc_id", "n_shingles"), components
    )
    return clustered_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to one with the lexicographically greatest text. All
    rows with a null id are retained.
    """
    dedup_results = find_near_duplicates(documents, likeness).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = dedup_results.groupBy("doc_id", "kept").count()
    affected_ids = materialize_for_join(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = documents.join(affected_ids, "doc_id", "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    temp_col = unused_column_name(documents, "best")
    best_row = F.max_by(F.struct("*"), F.struct("text")).alias(temp_col)
    duplicate_rows = documents.join(duplicate_ids, "doc_id", "left_semi")
    return unique_docs.unionByName(
        duplicate_rows.groupBy("doc_id").agg(best_row).select(f"{temp_col}.*")
    )


def _compute_lsh_buckets(chunk: pa.RecordBatch, likeness: NearDedupConfig) -> list:
    shingle_sets = minhash.compute_shingle_sets(chunk["text"], likeness.shingle_words)
    band_width = minhash.choose_band_width(
        likeness.min_similarity, likeness.miss_chance
    )
    buckets = minhash.compute_band_buckets(
        minhash.compute_signatures(shingle_sets), band_width
    )
    digests = [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets]
    return [
        chunk["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        digests,
        matrix_to_list_array(buckets),
    ]


def _build_star_edges(distinct_sets: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's ``centre`` to every other ``doc_id`` in it."""
    members = distinct_sets.select(
        F.col("delegate").alias("doc_id"),
        "n_shingles",
        F.explode_outer("buckets").alias("bucket"),
    )
    centres = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = join_lookup(members, centres, "bucket", "inner").filter(
        F.col("doc_id") != F.col("centre")
    )
    return edges.select("centre", "doc_id", "n_shingles").distinct()


def _assign_blocks(
    leaves: DataFrame, block_col: str, likeness: NearDedupConfig
) -> DataFrame:
    """Add each leaf's block index as ``block_col`` and its star's block count as ``{block_col}s``."""
    num_blocks = F.ceil(
        F.sum(F.col("n_shingles") + _SHINGLES_PER_DOCUMENT) / likeness.block_shingles
    )
    block_counts = leaves.groupBy("centre").agg(num_blocks.alias(f"{block_col}s"))
    block_id = F.pmod(F.xxhash64("centre", "doc_id"), F.col(f"{block_col}s"))
    return join_lookup(leaves, block_counts, "centre", "inner").withColumn(
        block_col, block_id
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _build_star_candidates(leaves: DataFrame) -> DataFrame:
    """Build one candidate group per block, containing its leaves and the centre of its star."""
    blocks = leaves.select("centre", "block")
    centres = blocks.distinct().withColumn("doc_id", F.col("centre"))
    candidates = leaves.select("centre", "block", "doc_id").unionByName(centres)
    group_key = F.xxhash64("centre", "block").alias("meeting")
    return candidates.select(group_key, "doc_id", F.col("doc_id").alias("component_id"))


def _build_unmatched_candidates(
    leaves: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Group the leaves outside a star's largest component with each block of that star."""
    leaves = settle(leaves)
    component_sizes = leaves.groupBy("centre", "component_id").count()
    largest_components = component_sizes.groupBy("centre").agg(
        F.max(F.struct("count", "component_id")).alias("main")
    )
    unmatched = join_lookup(leaves, largest_components, "centre").filter(
        "component_id != main.component_id"
    )
    unmatched = settle(_assign_blocks(settle(unmatched), "tour", likeness))
    block_counts = unmatched.select("centre", "tours").distinct()
    replicated_unmatched = unmatched.withColumn("block", _explode_range("blocks"))
    replicated_leaves = join_lookup(leaves, block_counts, "centre", "inner").withColumn(
        "tour", _explode_range("tours")
    )
    output_cols = [
        F.xxhash64("centre", "block", "tour").alias("meeting"),
        "doc_id",
        "component_id",
    ]
    return (
        replicated_unmatched.select(*output_cols)
        .union(replicated_leaves.select(*output_cols))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Return edges between components that have similar documents in the same candidate group."""
    candidate_texts = texts.join(materialize_for_join(candidates), "doc_id")
    partitioned = candidate_texts.repartition("meeting").sortWithinPartitions(
        "meeting", "doc_id"
    )
    return map_batches(
        partitioned,
        partial(_compare_candidate_groups, likeness=likeness),
        "one long, other long",
    )


def _compare_candidate_groups(
    batches: Batches, likeness: NearDedupConfig
) -> Iterator[list]:
    def iter_candidates() -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            shingle_sets = minhash.compute_shingle_sets(
                chunk["text"], likeness.shingle_words
            )
            rows = zip(
                chunk["meeting"].to_pylist(),
                chunk["component_id"].to_pylist(),
                shingle_sets,
            )
            yield from (row for row in rows if len(row[2]))

    def iter_edges() -> Iterator[tuple[int, int]]:
        threshold = Fraction(likeness.min_similarity).limit_denominator(10_000)
        for _, rows in groupby(iter_candidates(), itemgetter(0)):
            _, old_labels, shingle_sets = zip(*rows)
            new_labels = _merge_similar(
                np.array(old_labels), shingle_sets, threshold
            ).tolist()
            yield from {
                (old, new) for old, new in zip(old_labels, new_labels) if old != new
            }

    for edge_batch in batched(iter_edges(), _LINKS_PER_BATCH):
        yield list(np.array(edge_batch, np.int64).T)


def _merge_similar(
    labels: np.ndarray, shingle_sets: tuple[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Merge sets connected by label or Jaccard similarity, giving each group its smallest label."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = counts_to_offsets(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )

    def count_per_set(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask[shingle_ids], offsets[:-1], dtype=np.int64)

    def meets_threshold(intersection_sizes: np.ndarray, centre: int) -> np.ndarray:
        union_sizes = sizes + sizes[centre] - intersection_sizes
        return (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )

    # Shingles unique to one set cannot overlap, which prunes most pairs before an exact comparison.
    shared_counts = count_per_set(doc_freqs > 1)
    for centre in range(len(shingle_sets) - 1):
        is_candidate = (labels != labels[centre]) & meets_threshold(
            np.minimum(shared_counts, shared_counts[centre]), centre
        )
        if is_candidate[centre:].any():
            in_centre = np.zeros(len(doc_freqs), bool)
            in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
            matched_labels = labels[meets_threshold(count_per_set(in_centre), centre)]
            labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels.min()
    return labels
