"""Text columns as flat UTF-8 buffers, for work on whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes handled at once; bounds memory whatever the length of a document.
SEGMENT = 1 << 21


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; row i is ``bytes[offsets[i]:offsets[i + 1]]``.

    NULL reads as empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets if len(offsets) else np.zeros(1, np.int64)


def segments(offsets: np.ndarray, size: int = SEGMENT):
    """Ranges (low, high) of at most ``size`` bytes that cover all rows' bytes in order."""
    for low in range(int(offsets[0]), int(offsets[-1]), size):
        yield low, min(low + size, int(offsets[-1]))


def sum_by_row(values: np.ndarray, offsets: np.ndarray, low: int, totals: np.ndarray) -> None:
    """Add ``values`` (one for each byte from ``low`` on) to the totals of the rows they lie in."""
    high = low + len(values)
    first = int(np.searchsorted(offsets, low, "right")) - 1
    last = int(np.searchsorted(offsets, high, "left"))
    starts = np.maximum(offsets[first:last], low) - low
    ends = np.minimum(offsets[first + 1:last + 1], high) - low
    full = np.flatnonzero(ends > starts)
    if len(full):
        totals[first + full] += np.add.reduceat(values, starts[full], dtype=np.float64)
