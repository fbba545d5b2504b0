"""Moving between Arrow arrays and NumPy inside tasks, a bounded slice at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Divide items into runs whose lengths add up to ``budget`` at most, or that hold one item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Divide whole texts into runs of at most ``max_bytes``; a longer text is a run of its own."""
    return iter_batch_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and their offsets. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between ``offsets`` as binary values. The data is not copied."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
