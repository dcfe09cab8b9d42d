"""Packing token pieces into fixed-length training sequences.

The plan is made from the piece lengths alone. How many pieces have each length
is a table of at most ``capacity`` numbers, whatever the corpus, so the best fit
is searched over all pieces at once without moving any.

First the instance is shrunk by dominance (Martello and Toth): a set that holds a
piece and fits at least as well as every other set with that piece is part of
some best packing and is fixed for good, for example a piece with the one that
fills its sequence exactly. The rest is packed by best fit, longest first. Each
piece is then numbered among those of its length and looks up its place.

NULL lengths and those outside 1 to ``capacity`` are not packed and not returned.
Rows that repeat are packed like any other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.llm.byte_bpe import Vocabulary, encode_text
from siteworks.session import materialize


@dataclass
class Filling:
    """``count`` sequences that are filled alike: ``parts`` lists (length, copies) in order."""

    count: int
    parts: tuple[tuple[int, int], ...]


def fix_dominant(counts: list[int], capacity: int) -> list[Filling]:
    """Fix dominating sets and take their pieces out of ``counts`` (pieces by length)."""
    fixed: list[Filling] = []
    for long in range(capacity, 0, -1):
        while counts[long]:
            room = capacity - long
            counts[long] -= 1
            lengths = [n for n in range(1, room + 1) if counts[n]]
            counts[long] += 1
            if not lengths:
                fixed.append(Filling(counts[long], ((long, 1),)))
                counts[long] = 0
                break
            partner = lengths[-1]
            smallest = [n for n in lengths[:3] for _ in range(min(counts[n], 3))][:3]
            if partner < room and sum(smallest[:2]) <= room and len(smallest) > 1:
                if len(smallest) > 2 and sum(smallest) <= room:
                    break
                if _largest_pair(np.array(lengths), room) > partner:
                    break
            times = counts[long] // 2 if partner == long else min(counts[long], counts[partner])
            if not times:
                break
            counts[long] -= times
            counts[partner] -= times
            fixed.append(Filling(times, ((long, 1), (partner, 1))))
    return fixed


def _largest_pair(lengths: np.ndarray, room: int) -> int:
    """Largest sum of two lengths that is at most ``room`` (a length may be taken twice)."""
    other = np.searchsorted(lengths, room - lengths, "right") - 1
    return int((lengths + lengths[other])[other >= 0].max(initial=0))


def best_fit(counts: list[int], capacity: int) -> list[Filling]:
    """Put each piece, longest first, into the fullest sequence that still takes it.

    Sequences filled alike are handled together, so the work grows with the
    number of lengths, not of pieces.
    """
    open_by_room: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = counts[length]
        for room in range(length, capacity):
            while left and open_by_room.get(room):
                group = open_by_room[room].pop()
                left = _fill(group, room, length, left, open_by_room)
        if left:
            _fill(Filling(left, ()), capacity, length, left, open_by_room)
    return [group for groups in open_by_room.values() for group in groups if group.parts]


def _fill(group: Filling, room: int, length: int, left: int, open_by_room: dict[int, list[Filling]]) -> int:
    """Fill the sequences of ``group`` one after another; returns how many pieces remain."""
    each = room // length
    full, rest = divmod(min(left, each * group.count), each)
    for count, copies in ((full, each), (1 if rest else 0, rest), (group.count - full - bool(rest), 0)):
        if count:
            parts = group.parts + (((length, copies),) if copies else ())
            open_by_room.setdefault(room - copies * length, []).append(Filling(count, parts))
    return left - full * each - rest


def plan(counts: list[int], capacity: int) -> pd.DataFrame:
    """Places by length: pieces ``low`` to ``high`` of a length fill ``copies`` places in each sequence.

    Columns: length, low, high, copies, sequence (the first), offset (of the first copy).
    """
    counts = list(counts)
    used = [0] * (capacity + 1)
    rows, sequence = [], 0
    for group in [*fix_dominant(counts, capacity), *best_fit(counts, capacity)]:
        offset = 0
        for length, copies in group.parts:
            high = used[length] + group.count * copies
            rows.append((length, used[length], high, copies, sequence, offset))
            used[length] = high
            offset += length * copies
        sequence += group.count
    return pd.DataFrame(rows, columns=["length", "low", "high", "copies", "sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: int, keys: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``keys`` name the columns that tell pieces apart.

    Pieces of a length are numbered in many groups at once (by a hash of their
    keys), so a common length is no bottleneck.
    """
    named = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = materialize(pieces.where(F.col(length_col).between(1, capacity))
                       .select(F.struct(*named).alias("piece"), F.struct(*keys).alias("key"),
                               F.col(length_col).cast("long").alias("length")))
    groups = max(16, rows.count() // 200_000)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
    sizes = materialize(rows.groupBy("length", "group").agg(F.count("*").alias("n")))
    counts = [0] * (capacity + 1)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = plan(counts, capacity).sort_values(["length", "low"])
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("key")) - 1
    numbered = (rows.withColumn("rank", rank).join(starts, ["length", "group"])
                .select("piece", "length", (F.col("rank") + F.col("start")).alias("number")))
    base = places["length"].to_numpy() << 40 | places["low"].to_numpy()
    columns = {c: places[c].to_numpy() for c in ("low", "copies", "sequence", "offset")}

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, number in lengths:
            row = np.searchsorted(base, length.to_numpy().astype("int64") << 40 | number.to_numpy(), "right") - 1
            nth = number.to_numpy() - columns["low"][row]
            copies = columns["copies"][row]
            yield pd.DataFrame({"sequence_id": columns["sequence"][row] + nth // copies,
                                "offset": columns["offset"][row] + nth % copies * length.to_numpy()})

    return numbered.select("piece", place("length", "number").alias("at")).select("piece.*", "at.*")


def token_pieces(vocabulary: Vocabulary, capacity: int, end_id: int = 0) -> Callable[[Column], Column]:
    """A column function: text to its pieces of at most ``capacity`` tokens.

    The ids of a text are followed by ``end_id``. Longer texts are cut so that all
    pieces but the first are full. A piece holds its number, its place in the
    document's ids, its length, and a checksum of its ids as 32-bit little-endian
    numbers.
    """
    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64())]))
        for column in texts:
            rows = []
            for text in column:
                ids = np.append(encode_text(text.as_py() or "", encoder), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows.append([{"piece": k, "start": low, "length": high - low, "ids_crc32": crc32(ids[low:high])}
                             for k, (low, high) in enumerate(zip(edges, edges[1:]))])
            yield pa.array(rows, kind)

    return cut
