"""Near-duplicate detection with 64-bit SimHash fingerprints.

Documents are grouped by fingerprint and only distinct fingerprints are compared, so exact
duplicates add no comparisons. :mod:`faultline.llm.hamming_join` builds the similarity edges, and
each connected component is a cluster of near-duplicates.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from faultline.llm.hamming_join import build_similarity_edges
from faultline.llm.tables import store, sanitize_text, with_row_key, join_summary
from faultline.operators.components import connected_components
from faultline.operators.joins import skew_safe_join

_SEED = 42
_CHUNK_BYTES = 1 << 18
_WHITESPACE_OR_END = re.compile(rb"\s|\Z")


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words``
    words is joined by spaces and hashed with XXH64, seed 42; a shorter text is one shingle. A bit
    is set if it is set in over half of the hashes, so null texts and texts without words get zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_compute_simhash_bits(text.as_py(), shingle_words) for text in texts], bool
        )
        return pa.array(np.packbits(bits).view("<i8"))

    return simhash(sanitize_text(text_column).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag per input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and one row with that id is kept.

    Null texts and texts without words have fingerprint zero and are matched like any other. Texts
    are never truncated. Rows with duplicate ids are separate documents, and null ids sort last.
    Other columns are ignored, and empty input gives empty output.
    """
    keyed_docs, row_key = with_row_key(docs, id_column)
    fingerprints = keyed_docs.select(
        row_key, id_column, fingerprint(text_column, shingle_words)
    )
    return _cluster_fingerprints(fingerprints, max_distance).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    keyed_docs, row_key = with_row_key(docs, id_column)
    fingerprints = keyed_docs.select(
        row_key, id_column, fingerprint(text_column, shingle_words)
    )
    duplicates = (
        _cluster_fingerprints(fingerprints, max_distance)
        .filter("NOT kept")
        .select(col("row").alias(row_key))
    )
    return keyed_docs.join(store(duplicates), row_key, "anti").drop(row_key)


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = store(fingerprints.toDF("row", "doc_id", "fingerprint"))
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("count"),
            F.min("row").alias("node"),
            F.min("doc_id").alias("id"),
        )
    )
    roots = connected_components(build_similarity_edges(nodes, max_distance))
    roots_with_ids = skew_safe_join(
        roots, nodes.selectExpr("node AS root", "id AS root_id"), "root"
    )
    representatives = (
        nodes.join(roots_with_ids, "node", "left")
        .filter("count > 1 OR root IS NOT NULL")
        .selectExpr(
            "fingerprint AS key",
            "count",
            "nvl(root, node) AS row",
            "nvl(root_id, id) AS id",
        )
    )
    return join_summary(
        fingerprints, col("fingerprint"), store(representatives), "leader"
    ).select(
        *fingerprints.columns,
        coalesce("leader.id", "doc_id").alias("component_id"),
        (coalesce("leader.row", "row") == col("row")).alias("kept"),
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles in chunks, to avoid splitting a long text into words all at once."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        stop = _WHITESPACE_OR_END.search(text, start + _CHUNK_BYTES).start()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:stop].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        start = stop
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
