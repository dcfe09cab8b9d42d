"""Phrases whose words occur together more often than each other's company explains.

All phrases of two to four words are counted without loss in counting quotient
filters. Every common word has a 32-bit id, so a phrase packs into one or two
64-bit numbers. These are mixed by an invertible permutation, which spreads
phrases evenly and can be undone. The first bits choose the part of the filter, the
next 16 are the quotient, kept only as a run length, and what remains is stored in
full beside the counter. Filters of different text blocks merge as sorted lists.

Words too rare to be in a counted phrase are left out first. Longer phrases are
only counted where both phrases of one word less within them are common, which a
bitmap of fixed size tells: it may let a rare phrase through, to be counted for
nothing, but misses none.

NULL and empty texts have no words, a NULL language counts as 'und', repeated rows
count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.session import materialize

LONGEST = 4
UNKNOWN = "und"
# Text characters in one block of words, and phrase places in one part of a filter.
BLOCK_CHARS = 1 << 22
PART_PHRASES = 1 << 18
QUOTIENT_BITS = 12
# Groups of word ids, each with room for 2^20 words.
ID_GROUPS = 1 << 12
BITMAP_BITS = 26

_TO_WORDS = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BREAK = b"\n"

BLOCK_TYPE = "block long, word_ids binary, words array<struct<lang: string, word: binary, n: long>>"
FILTER_TYPE = "part int, runs binary, remainders binary, more binary, counts binary"


class _Numbers(dict):
    """Numbers for words in order of appearance, shared by the languages of a block."""

    def __init__(self, words: list[bytes], lang: str):
        super().__init__({_BREAK: 0, b"": -1})
        self.words, self.lang = words, lang

    def __missing__(self, word: bytes) -> int:
        self.words.append((self.lang, word))
        self[word] = number = len(self.words)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as arrays of word numbers, 0 between pieces, with each block's own word list."""
    task, made = TaskContext.get().partitionId(), 0
    words, numbers, parts, chars = [], {}, [], 0

    def block() -> pa.RecordBatch:
        ids = np.concatenate([*parts, np.zeros(1, np.int32)])
        counts = np.bincount(ids, minlength=len(words) + 1)[1:]
        row = {"block": (task << 32) + made, "word_ids": ids.tobytes(),
               "words": [{"lang": lang, "word": word, "n": int(n)} for (lang, word), n in zip(words, counts)]}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.int64()), ("word_ids", pa.large_binary()),
            ("words", pa.list_(pa.struct([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])))]))

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang, text = lang.as_py() or UNKNOWN, text.as_py() or ""
            tokens = text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).replace(b"\n", b" \n ").split(b" ")
            if lang not in numbers:
                numbers[lang] = _Numbers(words, lang)
            ids = np.fromiter(map(numbers[lang].__getitem__, tokens), np.int32, len(tokens))
            parts += [ids[ids >= 0], np.zeros(1, np.int32)]
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield block()
                made += 1
                words, numbers, parts, chars = [], {}, [], 0
    if parts:
        yield block()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix 128 bits so that ``restore`` gives them back."""
    for _ in range(2):
        high = high ^ _mix(low + np.uint64(1))
        low = low ^ _mix(high)
    return high, low


def restore(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``permute`` mixed."""
    for _ in range(2):
        low = low ^ _mix(high)
        high = high ^ _mix(low + np.uint64(1))
    return high, low


def _summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sorted distinct numbers and how often each occurs."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)])
    total = np.diff(np.append(first, len(high))) if counts is None else (
        np.add.reduceat(counts[order], first) if len(first) else np.zeros(0, np.int64))
    return high[first], low[first], total.astype(np.int64)


def _shift(part_bits: int) -> np.uint64:
    return np.uint64(64 - part_bits - QUOTIENT_BITS)


def to_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, part_bits: int) -> list[dict]:
    """Sorted counters as the parts of a quotient filter."""
    part = (high >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(high), np.int64)
    rows = []
    for p in np.unique(part):
        mine = slice(*np.searchsorted(part, [p, p + 1]))
        quotient = (high[mine] >> _shift(part_bits)) & np.uint64((1 << QUOTIENT_BITS) - 1)
        rest = np.ascontiguousarray((high[mine] & np.uint64((1 << int(_shift(part_bits))) - 1)).astype("<u8"))
        rows.append({"part": int(p), "runs": np.bincount(quotient.astype(np.int64), minlength=1 << QUOTIENT_BITS).astype("<u4").tobytes(),
                     "remainders": rest.view(np.uint8).reshape(-1, 8)[:, :7].tobytes(), "more": low[mine].astype("<u8").tobytes(),
                     "counts": counts[mine].astype("<i8").tobytes()})
    return rows


def from_filter(row: dict, part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters that a part of a filter holds."""
    runs = np.frombuffer(row["runs"], "<u4")
    rest = np.zeros((int(runs.sum()), 8), np.uint8)
    rest[:, :7] = np.frombuffer(row["remainders"], np.uint8).reshape(-1, 7)
    high = rest.view("<u8")[:, 0] | (np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << _shift(part_bits))
    if part_bits:
        high |= np.uint64(row["part"]) << np.uint64(64 - part_bits)
    return high, np.frombuffer(row["more"], "<u8"), np.frombuffer(row["counts"], "<i8")


def _phrases(ids: np.ndarray, words: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Packed phrases of ``words`` known words (``shorter``: bitmap that both their phrases of one word less must be in)."""
    places = len(ids) - words + 1
    known = np.ones(max(places, 0), bool)
    if places <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for i in range(words):
        known &= ids[i:i + places] > 0
    if shorter is not None:
        bit = phrase_bit([ids[i:i + places + 1] for i in range(words - 1)])
        common = (shorter[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
        known &= common[:-1] & common[1:]
    at = np.flatnonzero(known)
    packed = [ids[at + i] if i < words else np.zeros(len(at), np.uint64) for i in range(LONGEST)]
    return (packed[0] << np.uint64(32)) | packed[1], (packed[2] << np.uint64(32)) | packed[3]


def phrase_bit(ids: list[np.ndarray]) -> np.ndarray:
    """The bit of a phrase in the bitmap of common phrases, from the ids of its first, second and further words."""
    mixed = _mix(ids[0])
    for following in ids[1:]:
        mixed = _mix(mixed ^ following)
    return mixed >> np.uint64(64 - BITMAP_BITS)


def _count(blocks: DataFrame, length: int, places: int, at_least: int, shorter: np.ndarray | None = None) -> DataFrame:
    """(ids array<long>, n) for all phrases of ``length`` words that occur ``at_least`` times."""
    part_bits = max(0, (places // PART_PHRASES).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                ids = np.frombuffer(data.as_py(), "<u4").astype(np.uint64)
                packed = permute(*_phrases(ids, length, shorter))
                yield pa.RecordBatch.from_pylist(to_filter(*_summed(*packed), part_bits), schema)

    def merge(table: pa.Table) -> pa.Table:
        held = [from_filter(row, part_bits) for row in table.to_pylist()]
        high, low, n = _summed(*(np.concatenate(side) for side in zip(*held)))
        common = n >= at_least
        high, low = restore(high[common], low[common])
        ids = np.stack([high >> np.uint64(32), high & np.uint64(2**32 - 1), low >> np.uint64(32), low & np.uint64(2**32 - 1)], 1)
        used = (ids > 0).sum(1)
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used)), pa.int32()),
                                                         pa.array(ids[ids > 0].astype(np.int64))), "n": n[common]})

    schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("runs", "remainders", "more", "counts")]])
    filters = blocks.select("ids").mapInArrow(build, FILTER_TYPE)
    return filters.groupBy("part").applyInArrow(merge, "ids array<long>, n long")


def _bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the given phrases of ``length`` words. It has 2^26 bits whatever the corpus."""
    @F.arrow_udf("long")
    def bit(ids: pa.Array) -> pa.Array:
        words = np.asarray(ids.flatten()).astype(np.uint64).reshape(-1, length)
        return pa.array(phrase_bit(list(words.T)).astype(np.int64))

    bits = phrases.select(bit("ids").alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits")).toPandas()
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def count_phrases(docs: DataFrame, at_least: int = 30, lang_col: str = "lang", text_col: str = "text"
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``at_least`` times in a language.

    Returns (ids array<long>, n) for phrases, (id, lang, word) for their words, and
    (lang, n) with the number of all word occurrences.
    """
    blocks = materialize(docs.select(lang_col, text_col).mapInArrow(_blocks, BLOCK_TYPE))
    listed = blocks.select("block", F.posexplode("words").alias("at", "w")).select("block", "at", "w.*")
    seen = materialize(listed.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = seen.groupBy("lang").agg(F.sum("n").alias("n"))
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word"))
    words = materialize(seen.where(F.col("n") >= at_least).withColumn("group", group)
                        .select("lang", "word", "n", (F.col("group") * (1 << 20) + place).alias("id")))
    mapping = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list("at").alias("at"), F.collect_list("id").alias("id"))

    @F.arrow_udf("binary")
    def renumber(ids: pa.Array, at: pa.Array, new: pa.Array) -> pa.Array:
        out = []
        for i in range(len(ids)):
            local = np.frombuffer(ids[i].as_py(), np.int32)
            table = np.zeros(int(local.max()) + 1, "<u4")
            table[np.asarray(at[i].values) + 1] = np.asarray(new[i].values)
            out.append(table[local].tobytes())
        return pa.array(out, pa.binary())

    numbered = materialize(blocks.select("block", "word_ids").join(mapping, "block").select(renumber("word_ids", "at", "id").alias("ids")))
    places = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    single = words.select(F.array("id").alias("ids"), "n")
    counted, shorter = [single], None
    for length in range(2, LONGEST + 1):
        counted.append(materialize(_count(numbered, length, places, at_least, shorter)))
        shorter = _bitmap(counted[-1], length) if length < LONGEST else None
    return materialize(reduce(DataFrame.unionByName, counted)), words.select("id", "lang", "word"), totals


def _inner(longest: int) -> Column:
    """All shorter phrases of at least two words within ``ids``, for phrases of up to ``longest`` words."""
    within = [F.when(F.size("ids") >= i + n + (i == 0), F.slice("ids", i + 1, n))
              for n in range(2, longest) for i in range(longest - n + 1)]
    return F.explode(F.array_distinct(F.array_compact(F.array(*within))))


def collocations(docs: DataFrame, at_least: int = 30, first: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``first`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, where
    2,000,000 a / (l + r), rounded down, is least. Phrases that mostly occur within a
    longer one are left out.
    """
    phrases, words, totals = count_phrases(docs, at_least, lang_col, text_col)
    long = phrases.where(F.size("ids") > 1)
    cuts = long.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"_l": F.slice("ids", F.lit(1), F.col("k")), "_r": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    cuts = cuts.join(phrases.toDF("_l", "l"), "_l").join(phrases.toDF("_r", "r"), "_r")
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (cast(l as decimal(38,0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = long.where(F.size("ids") > 2).select(_inner(LONGEST).alias("ids"), "n").groupBy("ids").agg(F.max("n").alias("within"))
    kept = weakest.join(inner, "ids", "left").where(
        F.col("within").isNull() | (F.col("within").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * 80))
    spelt = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(words, "id").groupBy("ids").agg(
        F.first("lang").alias("lang"),
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"].cast("string"))).alias("phrase"))
    named = kept.select("ids", "a", "cut.*").join(spelt, "ids")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = named.withColumn("rank", rank).where(F.col("rank") <= first)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
