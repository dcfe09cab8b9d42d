"""Spelling variants: words that differ from each other by one letter.

Words are compared through a bit-sliced position index: for each (position,
letter) a bitset says which words have that letter there. A word then meets all
indexed words at once. Going through its letters, one bitset holds the words that
agree so far, and three more, read at the same, the previous or the next
position, hold those that differ by a replaced, a missing or an extra letter.

Two words one letter apart share their first half or their last half, so words
are indexed in groups that share one of them. A group with very many words is cut
into blocks, and every two blocks meet on their own.

NULL texts have no words. Repeated rows count each time. An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.session import materialize

MIN_LETTERS = 7
# Different words a task counts before it hands them on.
HELD = 1 << 18
# Rows times letters that are indexed together, and words of one group in one block.
BLOCK_LETTERS = 1 << 14
GROUP_WORDS = 1 << 13

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)


def words_of(text: str | None) -> list[str]:
    """Words of at least seven letters; only A to Z are made lower case."""
    return [run.encode().translate(_LOWER).decode() for run in _RUN.findall(text or "")]


def count_words(docs: DataFrame, text_col: str = "text", at_least: int = 2) -> DataFrame:
    """(word, n) for every word that occurs ``at_least`` times over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > HELD:
                    yield rows()
        yield rows()

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)


def _bitsets(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one position: (row of each letter, bitset of the words that have it there); row 0 is empty."""
    present = np.unique(letters)
    rows = np.zeros(256, np.int64)
    rows[present] = np.arange(1, len(present) + 1)
    sets = np.zeros((len(present) + 1, -(-len(letters) // 64) * 8), np.uint8)
    sets[1:, :-(-len(letters) // 8)] = np.packbits(letters == present[:, None], axis=1, bitorder="little")
    return rows, sets.view(np.uint64)


def one_letter_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that differ by one replaced, missing or extra letter.

    Both are matrices of Latin-1 codes, one word a row, filled up with zeros.
    """
    lengths, sizes = (queries > 0).sum(1), (words > 0).sum(1)
    table = [_bitsets(words[:, p]) for p in range(words.shape[1])]
    nothing = np.zeros((1, -(-len(words) // 64)), np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def having(position: int, letters: np.ndarray) -> np.ndarray:
        if not 0 <= position < len(table):
            return nothing
        rows, sets = table[position]
        return sets[rows[letters]]

    for m in np.unique(lengths):
        mine = np.flatnonzero(lengths == m)
        same = np.full((len(mine), nothing.shape[1]), ~np.uint64(0))
        replaced, missing, extra = np.zeros_like(same), np.zeros_like(same), same.copy()
        for i in range(m):
            letters = queries[mine, i]
            here = having(i, letters)
            replaced = (replaced & here) | (same & ~here)
            missing = (missing & having(i - 1, letters)) | same
            same = same & here
            extra = (extra & having(i + 1, letters)) | same
        for hits, size in ((replaced, m), (missing, m - 1), (extra, m + 1)):
            fits = np.flatnonzero(sizes == size)
            if len(fits):
                bits = np.unpackbits(hits.view(np.uint8), axis=1, count=len(words), bitorder="little")
                query, word = np.nonzero(bits[:, fits])
                found.append((mine[query], fits[word]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _matrix(words: list[bytes]) -> np.ndarray:
    return np.array(words, f"S{max(map(len, words))}").view(np.uint8).reshape(len(words), -1)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows sorted by group: whole groups are indexed together, many small ones at a time."""
    held: list[tuple] = []

    def pairs() -> pa.RecordBatch:
        group, shorter, by_end, word, n, asks, indexed = zip(*held)
        letters = _matrix([w.encode("latin-1") for w in word])
        asks, index = np.flatnonzero(asks), np.flatnonzero(indexed)
        group, counts = np.array(group), np.array(n)
        query, near = one_letter_apart(letters[asks], letters[index])
        query, near = asks[query], index[near]
        shorter, by_end, size = np.array(shorter), np.array(by_end), np.array([len(w) for w in word])
        # A pair is taken once: in the group of its shorter length, by the last half only if the first differs.
        keep = (group[query] == group[near]) & (np.minimum(size[query], size[near]) == shorter[query])
        query, near = query[keep], near[keep]
        half = shorter[query] // 2
        keep = np.array([not e or word[a][:h] != word[b][:h] for a, b, h, e in zip(query, near, half, by_end[query])], bool)
        query, near = query[keep], near[keep]
        return pa.record_batch([pa.array([word[i] for i in query], pa.string()), pa.array([word[i] for i in near], pa.string()),
                                pa.array(counts[near], pa.int64())], ["word", "near", "near_n"])

    longest, last = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[0] != last and len(held) * max(longest, len(row[3])) > BLOCK_LETTERS:
                yield pairs()
                held, longest = [], 0
            held.append(row)
            longest, last = max(longest, len(row[3])), row[0]
    if held:
        yield pairs()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one letter apart, in both directions.

    Words hold Latin letters only (up to U+00FF) and are different from each other.
    """
    size = F.length("word")
    # Pairs of lengths (s, s) and (s, s + 1) meet in the groups of s.
    grouped = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("shorter"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    grouped = grouped.select("word", "n", "shorter", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"),
                             half.alias("_half"))
    part = F.when(F.col("by_end"), F.substr("word", size - (F.col("shorter") - F.col("_half")) + 1)).otherwise(
        F.substr("word", F.lit(1), F.col("_half")))
    grouped = materialize(grouped.select(
        F.xxhash64("shorter", "by_end", part).alias("group"), "shorter", "by_end", "word", "n"))
    many = grouped.groupBy("group").agg(F.count("*").alias("_size"))
    # Alone in its group, a word has no near one there.
    many = many.where("_size > 1").select("group", F.ceil(F.col("_size") / GROUP_WORDS).cast("int").alias("_blocks"))
    own, blocks = F.pmod(F.xxhash64("word"), F.col("_blocks")).cast("int"), F.sequence(F.lit(0), F.col("_blocks") - 1)
    # Each pair of blocks meets on its own: the first one's words ask, the second one's are indexed.
    meetings = F.array_distinct(F.concat(F.transform(blocks, lambda b: F.struct(own.alias("asking"), b.alias("asked"))),
                                         F.transform(blocks, lambda b: F.struct(b.alias("asking"), own.alias("asked")))))
    placed = grouped.join(many, "group").select("*", own.alias("_own"), F.explode(meetings).alias("_at"))
    placed = placed.select(F.xxhash64("group", "_at").alias("group"), "shorter", "by_end", "word", "n",
                           (F.col("_at.asking") == F.col("_own")).alias("asks"), (F.col("_at.asked") == F.col("_own")).alias("indexed"))
    return placed.repartition("group").sortWithinPartitions("shorter", "group").mapInArrow(_meet, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with its commonest near word, if ``times`` as common, and the last form that chain leads to.

    Returns (word, form, root, n, n_near, form_n). Equally common near words
    rank in code-point order.
    """
    words = materialize(words)
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * times, F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n"))).alias("form")))
    # Each step is to a commoner word, so chains end; following pointers of pointers takes few rounds.
    roots = materialize(known.where("form is not null").select("word", F.col("form.word").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                       F.col("_next").isNotNull().alias("_moved")))
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return known.join(roots.drop("_moved"), "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))
