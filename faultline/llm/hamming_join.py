"""Similarity join of 64-bit fingerprints within Hamming distance ``d``, using Golay fuzzy hashing.

Each fingerprint is split into ``d + 1`` anchors, so by the pigeonhole principle two matching
fingerprints agree on at least one. A blocking key combines an anchor with the index of a codeword
near the following 23-bit segment, with wraparound. Segments with up to two bit errors share such a
codeword, and there is always an error-free anchor with such a segment:

- For ``d <= 2``, no segment has more than two errors.
- For ``d = 3``, one segment can contain all three. In that case the anchor after the one containing
  the last error is error-free, and its segment ends before that error.
- For ``d = 4`` or ``5``, each anchor uses two segments, one of which has at most two errors.

At ``d = 3``, a fingerprint has about 21 keys of 28 bits each. Candidates that share a key are
grouped by sorting and verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faultline.llm.golay import (
    INDEX_BITS,
    TOLERATED_ERRORS,
    WORD_BITS,
    find_nearby_codewords,
)
from faultline.llm.tables import store, join_summary

MAX_DISTANCE = 2 * TOLERATED_ERRORS + 1
_SAMPLES_PER_CHUNK = 64
_VERIFY_BATCH_ROWS = 1 << 17


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, chunk_rows: int = 4096
) -> DataFrame:
    """Return ``(node, neighbour)`` edges that preserve the similarity graph's connected components.

    ``fingerprints_df`` has one ``node`` per distinct ``fingerprint``. Each task emits a spanning
    forest instead of all verified pairs. Skewed keys with more than about ``chunk_rows``
    fingerprints are split into chunks, with one bucket per pair of chunks, so no candidate pair is
    missed and no task has to hold all rows for a key.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        return df.select("node", "fingerprint").mapInArrow(
            partial(_add_blocking_keys, max_distance=max_distance),
            "node long, fingerprint long, key long",
        )

    # Estimate key skew from a sample. This affects only partitioning, not correctness.
    sample_stride = max(1, chunk_rows // _SAMPLES_PER_CHUNK)
    sample_df = with_blocking_keys(
        fingerprints_df.filter(xxhash64("fingerprint") % sample_stride == 0)
    )
    key_counts_df = sample_df.groupBy("key").agg(
        (F.count("*") * sample_stride).alias("count")
    )
    skewed_keys_df = store(key_counts_df.filter(col("count") > chunk_rows))

    num_chunks = coalesce(ceil(col("crowd.count") / chunk_rows), lit(1))
    chunk_id = pmod(F.hash("fingerprint"), num_chunks)
    other_chunk_id = col("other")
    bucket = xxhash64(
        "key", least(chunk_id, other_chunk_id), greatest(chunk_id, other_chunk_id)
    )
    return (
        join_summary(
            with_blocking_keys(fingerprints_df), col("key"), skewed_keys_df, "crowd"
        )
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .filter((chunk_id != other_chunk_id) | (num_chunks == 1))
        .select(bucket.alias("bucket"), "node", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node long, neighbour long",
        )
        .distinct()
    )


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices into the unsigned ``fingerprints`` and their blocking keys for each segment."""
    num_anchors = max(2, max_distance + 1)
    anchor_width = 64 // num_anchors
    num_segments = 1 if max_distance <= TOLERATED_ERRORS + 1 else 2

    def extract_bits(start: int, count: int) -> np.ndarray:
        rotated = (fingerprints >> (start % 64)) | (fingerprints << (-start % 64))
        return (rotated & ((1 << count) - 1)).astype(np.int64)

    for table_id, (anchor, segment) in enumerate(
        product(range(num_anchors), range(num_segments))
    ):
        words = extract_bits(
            (anchor + 1) * anchor_width + segment * WORD_BITS, WORD_BITS
        )
        row_indices, codeword_indices = find_nearby_codewords(words)
        key_prefixes = (table_id << anchor_width) | extract_bits(
            anchor * anchor_width, anchor_width
        )
        yield row_indices, (key_prefixes[row_indices] << INDEX_BITS) | codeword_indices


def _add_blocking_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for row_indices, keys in generate_blocking_keys(fingerprints, max_distance):
            yield batch.take(row_indices).append_column("key", pa.array(keys))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidates sorted by bucket, buffering a bounded number of complete buckets."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_bucket_start >= _VERIFY_BATCH_ROWS:
            yield _build_spanning_forest(*buffer[:, :last_bucket_start], max_distance)
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield _build_spanning_forest(*buffer, max_distance)


def _build_spanning_forest(
    buckets: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare rows at increasing offsets and link each node to the smallest in its component."""
    _, bucket_sizes = np.unique(buckets, return_counts=True)
    # Sort by bucket size so the rows that still need comparing at a given offset form a suffix.
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    order = np.argsort(bucket_sizes, kind="stable")
    bucket_sizes = bucket_sizes[order]
    fingerprints = fingerprints[order].view(np.uint64)
    node_ids, node_indices = np.unique(nodes[order], return_inverse=True)
    parents = np.arange(len(node_ids))
    for offset in range(1, bucket_sizes[-1]):
        start = np.searchsorted(bucket_sizes, offset, "right")
        distances = np.bitwise_count(
            fingerprints[start:-offset] ^ fingerprints[start + offset :]
        )
        match_indices = start + np.flatnonzero(distances <= max_distance)
        _union_pairs(
            parents, node_indices[np.stack([match_indices, match_indices + offset])]
        )
    roots = node_ids[_find_roots(parents, np.arange(len(node_ids)))]
    return pa.record_batch({"node": node_ids, "neighbour": roots}).filter(
        roots != node_ids
    )


def _find_roots(parents: np.ndarray, node_indices: np.ndarray) -> np.ndarray:
    while ((roots := parents[node_indices]) != parents[roots]).any():
        parents[node_indices] = parents[roots]
    return roots


def _union_pairs(parents: np.ndarray, pairs: np.ndarray) -> None:
    while pairs.size:
        pairs = _find_roots(parents, pairs)
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
