"""Packing documents into fixed-length training sequences by concatenating and splitting tokens.

The first pass tokenizes each partition without a shuffle and materializes the tokens in runs of
whole documents, each with its offset in the partition. Prefix sums over the partition totals make
those offsets global. The second pass splits each run at multiples of the sequence length. Only the
fragments at either end of a run, which share a sequence with an adjacent run, are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from faultline.llm.batches import to_binary_array, lengths_to_offsets
from faultline.llm.tables import store, sanitize_text
from faultline.llm.tokens import Vocabulary, encode_documents

ID_BYTES = 4
_RUN_SCHEMA = "part int, place long, n_tokens long, doc_ids array<long>, offsets array<long>, ids binary"
_BOUNDARY_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_FRAGMENT_SCHEMA = (
    "sequence_id long, offset long, n_tokens long, input_ids binary, "
    f"boundaries array<struct<{', '.join(f'{name}: long' for name in _BOUNDARY_FIELDS)}>>"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pad_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``sequence_id`` (from 0), ``n_tokens``, ``input_ids`` and ``boundaries`` per sequence.

    ``input_ids`` holds little-endian uint32 token ids. All sequences are full except the last,
    which is padded unless its length is a power of two. ``boundaries`` has one record per document
    segment: its ``doc_id``, its ``start`` in the document, its ``length``, the document's total
    ``doc_tokens`` and the segment's ``offset`` in the sequence.

    Documents are packed in input order; sort or shuffle ``docs`` to change it. Every row is packed,
    including rows with null or duplicate ids. A null or empty text yields only the end-of-document
    token, and a long text spans as many sequences as it needs. Other columns are ignored, and
    empty input gives no sequences.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    runs = store(
        texts.mapInArrow(partial(_encode_runs, vocabulary=vocabulary), _RUN_SCHEMA)
    )
    split_runs = partial(
        _split_runs_into_windows,
        starts=_compute_partition_offsets(runs),
        dtype=vocabulary.dtype,
        window=sequence_length,
    )
    full_sequences = runs.mapInArrow(
        partial(split_runs, full=True), _FRAGMENT_SCHEMA
    ).drop("offset")
    fragments = runs.mapInArrow(partial(split_runs, full=False), _FRAGMENT_SCHEMA)
    return full_sequences.unionByName(
        _merge_fragments(fragments, sequence_length, pad_id)
    )


def _encode_runs(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    run_offset = 0
    for doc_ids, token_ids, doc_offsets in encode_documents(batches, vocabulary):
        yield pa.record_batch(
            {
                "part": partition_id,
                "place": [run_offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "offsets": [doc_offsets],
                "ids": [token_ids.tobytes()],
            }
        )
        run_offset += len(token_ids)


def _compute_partition_offsets(runs: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, collecting only one total per partition."""
    partition_ids, token_counts = (
        c.to_numpy() for c in runs.groupBy("part").sum("n_tokens").toArrow().columns
    )
    totals = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    totals[partition_ids] = token_counts
    return lengths_to_offsets(totals)


def _split_runs_into_windows(
    batches: Iterator[pa.RecordBatch],
    starts: np.ndarray,
    dtype: np.dtype,
    window: int,
    full: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each run's complete windows if ``full`` is true, otherwise its partial windows."""
    for batch in batches:
        for partition_id, run_offset, _, doc_ids, doc_offsets, token_bytes in zip(
            *batch.columns
        ):
            doc_starts = (
                starts[partition_id.as_py()]
                + run_offset.as_py()
                + doc_offsets.values.to_numpy()
            )
            tokens = np.frombuffer(token_bytes.as_buffer(), dtype).astype("<u4")
            fragments = _split_run_into_windows(
                doc_ids.values, doc_starts, tokens, window
            )
            yield fragments.filter((fragments["n_tokens"].to_numpy() == window) == full)


def _split_run_into_windows(
    doc_ids: pa.Array, doc_starts: np.ndarray, tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return one row per window that overlaps the run. ``doc_starts`` are global offsets."""
    run_start, run_end = doc_starts[0], doc_starts[-1]
    window_bounds = np.clip(
        np.arange(run_start - run_start % window, run_end + window, window),
        run_start,
        run_end,
    )
    segment_bounds = np.union1d(window_bounds, doc_starts)
    doc_indices = np.searchsorted(doc_starts, segment_bounds[:-1], "right") - 1
    fields = [
        doc_ids.take(doc_indices),
        segment_bounds[:-1] - doc_starts[doc_indices],
        np.diff(segment_bounds),
        np.diff(doc_starts)[doc_indices],
        segment_bounds[:-1] % window,
    ]
    segments = pa.StructArray.from_arrays(fields, _BOUNDARY_FIELDS)
    return pa.record_batch(
        {
            "sequence_id": window_bounds[:-1] // window,
            "offset": window_bounds[:-1] % window,
            "n_tokens": np.diff(window_bounds),
            "input_ids": to_binary_array(tokens, window_bounds - run_start).cast(
                pa.binary()
            ),
            "boundaries": pa.ListArray.from_arrays(
                np.searchsorted(segment_bounds, window_bounds), segments
            ),
        }
    )


def _merge_fragments(fragments: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Merge partial windows into sequences. Each group holds at most ``window`` tokens."""
    fragment = struct("offset", "input_ids", "boundaries")
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(fragment)).alias("parts"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    input_ids = aggregate("parts.input_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(input_ids, (padded_length * ID_BYTES).cast("int"), padding).alias(
            "input_ids"
        ),
        flatten("parts.boundaries").alias("boundaries"),
    )
