"""Document fingerprints from the improbable features of a text.

A feature is a window of 32 bytes. How likely a feature is to recur by chance
shows in its entropy: windows whose entropy is rare in the corpus are the telling
ones. Around every position the rarest window is picked, and windows picked often
enough are kept. Their hashes go into a chain of Bloom filters of fixed size, the
fingerprint. Two fingerprints are alike as far as their filters share more bits
than chance explains.

Texts shorter than a window, NULL and empty ones among them, are one feature as a
whole. Equal texts have equal fingerprints under the same rarity table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm import utf8

WINDOW = 32
PICKS = 8
SEGMENT = 1 << 17
LEVELS = 1024
FILTER_BITS = 2048
HASHES = 5
FEATURES = 160

_SCALE = 1 << 20


# n log n for every count of a byte in a window, as whole numbers so that sums are exact.
_COUNT = np.arange(WINDOW + 1)
_N_LOG_N = np.rint(_COUNT * np.log2(np.maximum(_COUNT, 1)) * _SCALE).astype(np.int64)
_STEP = np.diff(_N_LOG_N, prepend=0)


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, from 0 to 1023.

    Sliding by one byte only changes the counts of the byte that leaves and the one
    that enters, so all windows follow from two counts for each position.
    """
    n = len(data)
    before = np.ones(n, np.uint8)  # copies of this byte in the window that ends here
    after = np.ones(n, np.uint8)  # copies in the window that starts here
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        after[:-step] += same
    total = np.empty(n - WINDOW + 1, np.int64)
    total[0] = _N_LOG_N[np.bincount(data[:WINDOW])].sum()
    total[1:] = _STEP[before[WINDOW:]] - _STEP[after[:n - WINDOW]]
    np.cumsum(total, out=total)
    level = (_N_LOG_N[-1] - total) * (LEVELS - 1) // _N_LOG_N[-1]
    return np.clip(level, 0, LEVELS - 1).astype(np.int16)


def _inside(offsets: np.ndarray, low: int, n: int) -> np.ndarray:
    """Which of the ``n`` windows from ``low`` on lie within one text."""
    ends = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, low + n + WINDOW)] - low
    across = np.zeros(n + 1, np.int32)
    np.add.at(across, np.clip(ends - WINDOW + 1, 0, n), 1)
    np.add.at(across, np.clip(ends, 0, n), -1)
    return np.cumsum(across)[:n] == 0


def rarity_table(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level by how rare it is over all windows of all texts; rarest first.

    1,024 sums reach the driver, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            data, offsets = utf8.flat(batch.column(0))
            for low, high in utf8.segments(offsets, SEGMENT):
                part = data[low:min(high + WINDOW - 1, offsets[-1])]
                if len(part) >= WINDOW:
                    levels = window_levels(part)
                    total += np.bincount(levels[_inside(offsets, low, len(levels))], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    for level, n in (docs.select(text_col).mapInArrow(count, "level long, n long")
                     .groupBy("level").agg(F.sum("n").alias("n")).collect()):
        counts[level] = n
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def _mix(words: np.ndarray) -> np.ndarray:
    """One well-mixed number for each row of eight 8-byte words."""
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def picked_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each byte, how many neighbourhoods pick the window that starts there.

    A neighbourhood is as many windows in a row as a window has bytes, of one text;
    it picks its rarest, the first of equals.
    """
    picks = np.zeros(int(offsets[-1]) + 1, np.uint8)
    for low, high in utf8.segments(offsets, SEGMENT):
        part = data[low:min(high + 2 * WINDOW - 2, offsets[-1])]
        if len(part) < WINDOW:
            continue
        levels = window_levels(part)
        inside = _inside(offsets, low, len(levels))
        key = np.where(inside, ranks[levels], LEVELS) << 32 | np.arange(len(levels))
        key = np.concatenate([key, np.full(WINDOW - 1, np.iinfo(np.int64).max)])
        span = 1
        while span < WINDOW:
            key = np.minimum(key[:-span], key[span:])
            span *= 2
        own = key[:high - low][inside[:high - low]] & 0xFFFFFFFF
        count = np.bincount(own, minlength=1)
        picks[low:low + len(count)] += count.astype(np.uint8)
    return picks


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text; a filter takes up to 160 different features."""
    data, offsets = utf8.flat(texts)
    picks = picked_windows(data, offsets, ranks)
    place = np.flatnonzero(picks >= PICKS)
    place = place[place + WINDOW <= offsets[-1]]
    hashes = np.concatenate([_mix(data[block[:, None] + np.arange(WINDOW)].view(np.uint64))
                             for block in np.array_split(place, len(place) // SEGMENT + 1)])
    firsts = np.searchsorted(place, offsets)
    marks = []
    for i, (low, high) in enumerate(zip(offsets, offsets[1:])):
        own = hashes[firsts[i]:firsts[i + 1]]
        if not len(own):  # too short for a window to be picked often: the most picked one, or all of the text
            start = low + int(picks[low:high].argmax()) if high - low >= WINDOW else low
            window = np.zeros(WINDOW, np.uint8)
            window[:min(high - start, WINDOW)] = data[start:min(high, start + WINDOW)]
            own = _mix(window.view(np.uint64).reshape(1, -1))
        marks.append(_filters(own))
    return marks


def _filters(hashes: np.ndarray) -> bytes:
    if len(hashes) > FEATURES:
        hashes = hashes[np.sort(np.unique(hashes, return_index=True)[1])]
    bits = np.zeros((-(-len(hashes) // FEATURES), FILTER_BITS), np.uint8)
    chain = np.arange(len(hashes)) // FEATURES
    for i in range(HASHES):
        bits[chain, (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = 1
    return np.packbits(bits).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Mean over the shorter chain of each filter's best overlap with the other's, 0 to 1.

    The overlap of two filters is the shared bits beyond those expected by chance,
    as a part of the most that could be shared beyond them.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other))
    if (len(b), other) < (len(a), one):
        a, b = b, a
    size_a, size_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    shared = np.stack([np.bitwise_count(row & b).sum(1, dtype=np.int64) for row in a])
    chance = size_a[:, None] * size_b / FILTER_BITS
    chance += 2 * np.sqrt(chance)
    score = (shared - chance) / np.maximum(np.minimum(size_a[:, None], size_b) - chance, 1)
    return float(np.minimum(np.maximum(score.max(1), 0), 1).mean())


def fingerprint_column(ranks: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to its fingerprint."""
    @F.arrow_udf("binary")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, ranks), pa.binary())

    return compute
