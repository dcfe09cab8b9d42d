"""SimHash near-duplicates: 64-bit fingerprints linked within a few differing bits.

Fingerprints are compared by a generalised pigeonhole rule. Bits that tend to be
set together share a partition, and each partition gets its own radius, chosen
so that any pair within the allowed distance is within the radius of at least
one partition while the expected work is least. A fingerprint probes the
partition keys within that radius; every hit is verified on all 64 bits.

Equal texts share a fingerprint, so the search runs once for each different
fingerprint, however many copies a document has.

NULL and empty texts have fingerprint zero, which links like any other. Rows
that repeat an id are kept as they are. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.operators.components import connected_components
from siteworks.session import materialize

BITS = 64
SEED = 42
BLOCK = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits over the hashes of a text's word shingles, as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, n, BLOCK):
        part = words[low:min(low + BLOCK, n) + size - 1]
        hashes = np.array([digest(b" ".join(window), SEED)
                           for window in zip(*(part[i:] for i in range(size)))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def fingerprint_column(shingle: int = 3):
    """A column function: text to fingerprint, as a signed long."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return compute


@dataclass
class Partition:
    """Bits that are probed together, and how many of them may differ (-1: not probed)."""

    bits: list[int]
    radius: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[int]:
        """All changes of at most ``radius`` bits."""
        return [sum(1 << b for b in chosen) for r in range(self.radius + 1)
                for chosen in combinations(self.bits, r)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bits(column: pa.Array) -> np.ndarray:
    """One row for each fingerprint, one 0/1 column for each bit, lowest first."""
    values = np.asarray(column).astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(values, axis=1, bitorder="little")


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0)).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(total.reshape(-1).astype(np.int64))],
                              names=["pair", "n"])

    rows = prints.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for pair, n in rows:
        together[pair] = n
    return together.reshape(BITS, BITS)


def group_bits(together: np.ndarray, total: int, width: int = 8) -> list[list[int]]:
    """Blocks of ``width`` bits, each grown from one bit by its most correlated free ones."""
    rate = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    tie = np.abs((together / max(total, 1) - np.outer(rate, rate)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, blocks = set(range(BITS)), []
    while free:
        block = [max(sorted(free), key=lambda b: tie[b, sorted(free)].sum())]
        free.discard(block[0])
        while len(block) < width:
            block.append(max(sorted(free), key=lambda b: tie[b, block].sum()))
            free.discard(block[-1])
        blocks.append(block)
    return blocks


def _block_values(prints: DataFrame, blocks: list[list[int]]) -> np.ndarray:
    """How often each value of each 8-bit block occurs (blocks x 256)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(blocks), 256), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0))
            for i, block in enumerate(blocks):
                total[i] += np.bincount(np.packbits(bits[:, block], axis=1)[:, 0], minlength=256)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["value", "n"])

    found = np.zeros(len(blocks) * 256)
    for value, n in (prints.mapInArrow(count, "value long, n long")
                     .groupBy("value").agg(F.sum("n").alias("n")).collect()):
        found[value] = n
    return found.reshape(len(blocks), 256)


def plan_partitions(blocks: list[list[int]], values: np.ndarray, total: int, distance: int) -> list[Partition]:
    """Partitions and radii that find every pair within ``distance`` for the least expected work.

    By the pigeonhole rule m partitions suffice when their radii add up to
    ``distance - m + 1``. The work of a partition is its probes plus the pairs
    expected within its radius, estimated from the distances inside its blocks
    as if blocks were independent. Radii are shared out by dynamic programming.
    """
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])
    near = []
    for row in values:
        share = row / max(row.sum(), 1)
        near.append(np.bincount(apart.reshape(-1), np.outer(share, share).reshape(-1), minlength=9))
    best: tuple[float, list[Partition]] = (float("inf"), [])
    for parts in (2, 4):
        size = len(blocks) // parts
        allowed = distance - parts + 1
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for p in range(parts):
            chance = np.ones(1)
            for k in range(p * size, (p + 1) * size):
                chance = np.convolve(chance, near[k])
            width = sum(len(blocks[k]) for k in range(p * size, (p + 1) * size))
            work = {-1: 0.0}
            for r in range(distance + 1):
                probes = sum(comb(width, i) for i in range(r + 1))
                work[r] = total * probes + float(total) ** 2 * chance[:r + 1].sum() / 2
            step: dict[int, tuple[float, list[int]]] = {}
            for (used, (cost, radii)), r in product(reach.items(), work):
                new = (cost + work[r], [*radii, r])
                if used + r not in step or new < step[used + r]:
                    step[used + r] = new
            reach = step
        cost, radii = reach.get(allowed, (float("inf"), []))
        if cost < best[0]:
            bits = [sum(blocks[p * size:(p + 1) * size], []) for p in range(parts)]
            best = cost, [Partition(b, r) for b, r in zip(bits, radii)]
    return best[1]


def similar_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b) with a < b for all fingerprints within ``distance`` bits.

    ``prints`` holds each fingerprint once, in the column ``print``.
    """
    total = prints.count()
    blocks = group_bits(_bit_pairs(prints), total)
    parts = [p for p in plan_partitions(blocks, _block_values(prints, blocks), total, distance) if p.radius >= 0]

    def keyed(name: str, flips: list[tuple[int, int, int]]) -> DataFrame:
        steps = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(_signed(mask)).cast("long").alias("mask"),
                                   F.lit(_signed(flip)).cast("long").alias("flip")) for part, mask, flip in flips])
        key = F.col("print").bitwiseAND(F.col("step.mask")).bitwiseXOR(F.col("step.flip"))
        return (prints.select("print", F.explode(steps).alias("step"))
                .select(F.col("print").alias(name), "step.part", key.alias("key")))

    left = keyed("a", [(i, part.mask, flip) for i, part in enumerate(parts) for flip in part.flips()])
    right = keyed("b", [(i, part.mask, 0) for i, part in enumerate(parts)])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, ["part", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.
    """
    signed = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprint_column(shingle)(F.col(text_col)).alias("print")))
    nodes = materialize(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    root = connected_components(similar_pairs(nodes.select("print"), distance))
    rooted = materialize(nodes.join(root, nodes["print"] == root["node"], "left")
                         .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    lowest = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = materialize(rooted.join(lowest, "root").select("print", "component_id"))
    return signed.join(named, "print").select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-duplicates, with all their columns.

    The row with the group's smallest id stays; of rows that repeat an id, one.
    Rows without an id belong to no group: one of each text stays.
    """
    named = docs.where(F.col(id_col).isNotNull())
    groups = near_duplicates(named, id_col, text_col, shingle, distance)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    unnamed = docs.where(F.col(id_col).isNull()).dropDuplicates([text_col])
    return named.join(keep, id_col, "left_semi").dropDuplicates([id_col]).unionByName(unnamed)
