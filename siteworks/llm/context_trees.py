"""Byte context trees of order two with escape probabilities.

Prediction by partial matching: a byte is coded in the longest context seen in
training; a byte that this context has never shown costs an escape and is coded
in the next shorter one, without the bytes already ruled out. Once training has
ended the statistics are frozen, so the code length of a byte depends only on
itself and the two before it, and a whole tree becomes one table of code
lengths, looked up for a batch of documents at once.

Bytes are folded to 64 classes: the letters a-z without case, the UTF-8 bytes of
other letters without case, and one class for everything else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.llm import utf8

CLASSES = 64
CONTEXTS = CLASSES ** 3


def _byte_classes() -> np.ndarray:
    byte = np.arange(256)
    classes = np.zeros(256, np.int32)
    letters = ((byte | 32) >= ord("a")) & ((byte | 32) <= ord("z")) & (byte < 128)
    classes[letters] = (byte[letters] | 32) - ord("a") + 1
    continuation = (byte >= 0x80) & (byte < 0xC0)
    classes[continuation] = 27 + (byte[continuation] & 31)
    for i, low in enumerate((0xC0, 0xC4, 0xD0, 0xE0, 0xF0)):
        classes[low:] = 59 + i
    return classes


BYTE_CLASS = _byte_classes()


def context_codes(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> np.ndarray:
    """For each byte in [low, high): its class and those of the two before it in its row."""
    pad = min(low, 2)
    classes = BYTE_CLASS[data[low - pad:high]]
    classes = np.concatenate([np.zeros(2 - pad, np.int32), classes])
    before, before2 = classes[1:-1].copy(), classes[:-2].copy()
    starts = offsets[np.searchsorted(offsets, low - 1):np.searchsorted(offsets, high)] - low
    before[starts[starts >= 0]] = 0
    before2[starts[starts >= 0]] = 0
    after = starts + 1
    before2[after[(after >= 0) & (after < len(before2))]] = 0
    return (before2 << 12) | (before << 6) | classes[2:]


def count_contexts(docs: DataFrame, text_col: str, label: "F.Column | None" = None) -> DataFrame:
    """(label, code, n): how often each coded context occurs, over the whole text of every row.

    Each task adds up its rows in one table for each label, so what is shuffled is
    bounded by tasks x labels x contexts in use, not by the text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, texts = batch.columns
            for value in labels.unique().drop_null():
                data, offsets = utf8.flat(texts.filter(pc.equal(labels, value)))
                table = totals.setdefault(value.as_py(), np.zeros(CONTEXTS, np.int64))
                for low, high in utf8.segments(offsets):
                    table += np.bincount(context_codes(data, offsets, low, high), minlength=CONTEXTS)
        for value, table in totals.items():
            used = np.flatnonzero(table)
            yield pa.record_batch([pa.array([value] * len(used), pa.string()),
                                   pa.array(used, pa.int64()), pa.array(table[used])],
                                  names=["label", "code", "n"])

    label = F.lit("") if label is None else label
    return (docs.select(label.cast("string"), text_col)
            .mapInArrow(count, "label string, code long, n long")
            .groupBy("label", "code").agg(F.sum("n").alias("n")))


def _escape_to(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis: counted ones first, the rest by escape to ``shorter``."""
    seen = counts > 0
    distinct = seen.sum(-1, keepdims=True)
    total = counts.sum(-1, keepdims=True)
    rest = np.where(seen, 0.0, shorter)
    left = rest.sum(-1, keepdims=True)
    escape = np.where(left > 0, distinct, 0)
    weight = np.where(total > 0, escape / np.maximum(total + escape, 1), 1.0)
    return np.where(seen, counts / np.maximum(total + escape, 1),
                    weight * rest / np.where(left > 0, left, 1.0))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each coded context, from how often each occurred in training.

    Runs of bytes that are no letters cost nothing after the first.
    """
    tree = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
    order0 = _escape_to(np.full(CLASSES, 1 / CLASSES), tree.sum((0, 1)))
    order1 = _escape_to(order0, tree.sum(0))
    order2 = _escape_to(order1, tree)
    bits = -np.log2(order2)
    bits[:, 0, 0] = 0
    return bits.reshape(-1).astype(np.float32)


def unseen_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each coded context if the occurrence at hand had not been in training.

    Weighted with ``counts`` they tell what new text of the same kind costs, also
    after little training. They are slightly too long, as escapes rule out no bytes.
    """
    tree = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
    share = np.full(CLASSES, 1 / CLASSES)
    for seen in (tree.sum((0, 1)), tree.sum(0), tree):
        others = np.maximum(seen.sum(-1, keepdims=True) - 1, 0)
        distinct = (seen > 0).sum(-1, keepdims=True)
        escape = np.where(others > 0, np.maximum(distinct - 1, 0.5) / np.maximum(others + distinct - 1, 1), 1.0)
        share = np.where(seen > 1, (seen - 1) / np.maximum(others + distinct, 1), escape * share)
    bits = -np.log2(share)
    bits[:, 0, 0] = 0
    return bits.reshape(-1)


def count_tables(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Labels and one row of counts for each, from ``count_contexts``.

    At most 262,144 rows a label come to the driver, whatever the corpus.
    """
    rows = counts.toPandas()
    labels = sorted(rows["label"].dropna().unique())
    tables = np.zeros((len(labels), CONTEXTS))
    for i, label in enumerate(labels):
        own = rows[rows["label"] == label]
        tables[i, own["code"].to_numpy()] = own["n"].to_numpy()
    return labels, tables


def train(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Labels and one row of code lengths for each, from ``count_contexts``."""
    labels, tables = count_tables(counts)
    return labels, np.array([code_lengths(table) for table in tables], np.float32).reshape(-1, CONTEXTS)
