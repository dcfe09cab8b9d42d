"""MinHash near-duplicates: documents linked by the share of word shingles they have in common.

A document's shingles are dealt over 192 buckets by hash. Each bucket keeps its
smallest hash in one byte: the number of leading zeros and the first bits after
them. An empty bucket borrows from a full one, chosen by a fixed random order, so
short texts fill all buckets too. Bands of six bytes find candidates. Their equal
bytes, less those expected to agree by chance, estimate how alike they are, and
the likely ones are verified on their full shingle sets.

Texts with equal shingle sets are compared once. Candidates do not meet all others
of their band. Each puts its shingles in one common order, those that fewest
candidates have first. Two texts alike enough must share one of their first
shingles, and its places in both bound how much they can share at all. Under each
such shingle all meet one member first, and only those that are not yet in one group
and may still link meet further ones. A large group of near copies thus costs a few
comparisons for each member, and no candidate between different groups is left out.

NULL texts and texts without words have no shingles and link to nothing. Texts
with fewer words than a shingle are one shingle. Rows that repeat an id each belong
to the group of their own text. Rows without an id link to nothing and have no
group. An empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.operators.components import connected_components
from siteworks.session import materialize

BUCKETS = 192
BAND = 6
# A byte holds up to 15 leading zeros and the 4 bits after the first one.
ZEROS, MANTISSA = 15, 4
# How far an estimate may lie below the threshold; six standard deviations.
SLACK = 0.15
# Members under a shingle that the others meet in the first round, and how much more in each next one.
FIRST, GROWTH = 1, 64
# Bits of the map that drops most rows without a match before a join, and bits in one row of it.
MAP_BITS, ROW_BITS = 1 << 26, 1 << 15

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BORROW = np.array([np.random.default_rng(bucket).permutation(BUCKETS) for bucket in range(BUCKETS)])
_ODD = np.random.default_rng(7).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Words(dict):
    """64-bit hash of every word seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str | None, size: int, known: _Words | None = None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    known = _Words() if known is None else known
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i:len(hashes) - size + 1 + i] * _ODD[i % len(_ODD)]
    return np.unique(_mix(total))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bucket in one byte each."""
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    order = np.lexsort((rank := _mix(hashes), bucket))
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    lowest = rank[order[first]]
    zeros = np.minimum(64 - np.frexp(lowest.astype(np.float64))[1], ZEROS).astype(np.uint64)
    after = (lowest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    full = np.zeros(BUCKETS, bool)
    full[bucket[order[first]]] = True
    out = np.zeros(BUCKETS, np.uint8)
    out[full] = (zeros << np.uint64(MANTISSA)) | after
    return out[_BORROW[np.arange(BUCKETS), full[_BORROW].argmax(1)]] if not full.all() else out


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Likeness of documents from their registers (one a row) and set sizes, corrected for chance."""
    level = np.arange(ZEROS + 1)
    above = 0.5 ** level
    below = np.where(level == ZEROS, 0.0, above / 2)

    def share(n: np.ndarray) -> np.ndarray:
        load = np.maximum(n / BUCKETS, 1)[:, None]
        return (1 - below) ** load - (1 - above) ** load

    chance = (share(n_a) * share(n_b)).sum(1) / 2 ** MANTISSA
    equal = (a == b).mean(1)
    return (equal - chance) / (1 - chance)


def _sketch(size: int):
    @F.arrow_udf("digest binary, n long, registers binary")
    def sketch(texts: pa.Array) -> pa.Array:
        known, rows = _Words(), []
        for text in texts:
            found = shingles(text.as_py(), size, known)
            rows.append({"digest": blake2b(found.tobytes(), digest_size=16).digest(), "n": len(found),
                         "registers": registers(found).tobytes() if len(found) else None})
        return pa.array(rows, pa.struct([("digest", pa.binary()), ("n", pa.int64()), ("registers", pa.binary())]))

    return sketch


def _likeness():
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, BUCKETS) for side in (a, b)]
        return pa.array(estimate(*rows, np.asarray(n_a), np.asarray(n_b)))

    return compare


def _hashes(size: int):
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        known = _Words()
        return pa.array([shingles(text.as_py(), size, known).view(np.int64) for text in texts], pa.list_(pa.int64()))

    return hashes


def _narrowed(rows: DataFrame, keys: DataFrame, *cols: str) -> DataFrame:
    """``rows`` without most of those whose ``cols`` are not in ``keys``, so that a join need not shuffle them."""
    place = F.pmod(F.xxhash64(*cols), F.lit(MAP_BITS))
    bit = place % ROW_BITS
    bits = keys.groupBy(F.floor(place / ROW_BITS).alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), (F.floor(place / ROW_BITS) == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
                     ).select(*rows.columns)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Nodes that share a band with another."""
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substr("registers", i * BAND + 1, F.lit(BAND))))).alias("band"))
    shared = materialize(bands.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1").select("band"))
    found = materialize(_narrowed(bands, shared, "band").join(shared, "band", "left_semi").select("node").distinct())
    return materialize(_narrowed(nodes, found, "node").join(found, "node", "left_semi"))


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n, place) for the shingles of which linked sets share at least one, rarest first."""
    held = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = held.withColumn("holders", F.count("*").over(Window.partitionBy("shingle")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle")) - 1
    return (held.withColumn("place", place).where((F.col("holders") > 1) & (F.col("place") * 100 <= F.col("n") * (100 - percent)))
            .select("shingle", "node", "n", "place"))


def _links(nodes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) for every node that links to another; ``rows`` has the text of each (doc_id, text_hash)."""
    def may_link(common: Column, both: Column) -> Column:
        return common * 100 >= (both - common) * percent

    # A set links to a different one only if it may have one shingle less.
    candidates = _candidates(nodes.where(may_link(F.col("n"), 2 * F.col("n") + 1)))
    wanted = candidates.select("doc_id", "text_hash", "node")
    texts = (_narrowed(rows, wanted, "doc_id", "text_hash").join(wanted, ["doc_id", "text_hash"])
             .dropDuplicates(["doc_id", "text_hash"]))
    sets = materialize(texts.select("node", _hashes(size)("text").alias("shingles")))
    facts = candidates.select("node", F.struct("n", "registers").alias("facts"))
    waiting = materialize(_first_shingles(sets, percent).withColumn("root", F.col("node")).withColumn("main", F.lit(None).cast("long")))
    likeness = _likeness()
    # Members with the fewest rarer shingles come first, as most others may link to them.
    rank = F.row_number().over(Window.partitionBy("shingle").orderBy(F.col("place") / F.col("n"), F.xxhash64("node"), "node"))
    links, roots, met = None, None, FIRST
    while True:
        # Members of a shingle's largest group need not be met: the others meet them.
        chosen = materialize(waiting.where("main is null or root <> main").withColumn("_rank", rank)
                             .where(F.col("_rank") <= met).select("shingle", "node", "n", "place", "root"))
        pivots = chosen.toDF("shingle", "pivot", "pivot_n", "pivot_place", "pivot_root")
        common = F.least(F.col("n") - F.col("place"), F.col("pivot_n") - F.col("pivot_place"))
        pairs = waiting.join(pivots, "shingle").where(
            (F.col("root") != F.col("pivot_root")) & may_link(common, F.col("n") + F.col("pivot_n")))
        pairs = materialize(pairs.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
        compared = pairs
        for side in "ab":
            compared = compared.join(_narrowed(facts.toDF(side, f"f{side}"), pairs, side), side)
        likely = materialize(compared.where(
            likeness("fa.registers", "fb.registers", "fa.n", "fb.n") >= percent / 100 - SLACK).select("a", "b"))
        checked = likely
        for side in "ab":
            checked = checked.join(_narrowed(sets.toDF(side, f"s{side}"), likely, side), side)
        found = materialize(checked.where(may_link(F.size(F.array_intersect("sa", "sb")), F.size("sa") + F.size("sb"))).select("a", "b"))
        links = found if links is None else links.unionByName(found)
        if roots is None or not found.isEmpty():
            roots = connected_components(links)
        # Members that all others have met are done, and so are shingles whose members are in one group.
        rest = waiting.drop("root", "main").join(chosen.select("node", "shingle"), ["node", "shingle"], "left_anti")
        rest = materialize(rest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        mixed = (rest.groupBy("shingle", "root").agg(F.count("*").alias("_n"), F.min("n").alias("least"))
                 .groupBy("shingle").agg(F.count("*").alias("_groups"), F.max_by("root", F.struct("_n", "root")).alias("main"),
                                         F.min("least").alias("least")).where("_groups > 1").drop("_groups"))
        # The best match for a set has just the shingles that both may share, or is the smallest one left.
        common = F.col("n") - F.col("place")
        waiting = materialize(rest.join(mixed, "shingle").where(may_link(common, F.col("n") + F.greatest("least", common))).drop("least"))
        if waiting.where("root <> main").isEmpty():
            return roots
        met *= GROWTH


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Texts are linked if their sets of ``shingle``-word shingles share at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id
    reachable over links, the row's own included.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketch(shingle)("text").alias("s"))
                         .select("doc_id", "text_hash", "s.*"))
    named = signed.where("doc_id is not null and n > 0")
    nodes = materialize(named.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash", "n", "registers")).alias("first"))
                        .select("digest", "first.*", F.monotonically_increasing_id().alias("node")))
    roots = _links(nodes, rows.withColumn("text_hash", F.xxhash64("text")), shingle, percent)
    grouped = materialize(nodes.join(roots, "node", "left").select("digest", "doc_id", F.coalesce("root", "node").alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = materialize(grouped.join(lowest, "root").select("digest", "component_id"))
    return signed.join(groups, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
