"""Byte-level BPE encoding and decoding of whole documents.

Documents of up to ``CHUNK`` characters are encoded where they lie. Longer ones
are cut into overlapping chunks that are split into words in parallel. A word
boundary depends only on the text after the word's start, so two neighbouring
chunks agree from the first boundary they share inside their overlap on. The
text is cut there, the pieces are encoded in parallel and their ids joined.
Where two chunks share no boundary (one word or run longer than the overlap),
the rest of the document stays one piece. Decoding joins the bytes of the ids.

NULL and empty texts have no ids. Equal long texts are encoded once. Special
tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tiktoken.registry
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.session import materialize

# Split pattern of the vocabulary: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 15, 1 << 10


@dataclass(frozen=True)
class Vocabulary:
    """A rank file's content; workers build the encoder from it once."""

    name: str
    ranks: bytes

    def encoder(self) -> tiktoken.Encoding:
        known = tiktoken.registry.ENCODINGS
        if self.name not in known:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            known[self.name] = tiktoken.Encoding(self.name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return known[self.name]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (one base64 token and its rank a line) on the driver."""
    with open(path, "rb") as file:
        return Vocabulary(path, file.read())


def encode_text(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """Ids of one text."""
    try:
        return encoder.encode_to_numpy(text, disallowed_special=())
    except ValueError:  # a white-space run too long for the library's own splitting
        return np.array([i for word in regex.findall(PATTERN, text) for i in encoder._encode_single_piece(word)],
                        np.uint32)


def id_lists(texts: pa.Array, encoder: tiktoken.Encoding, rows: int = 500) -> pa.Array:
    """Ids of many texts as one Arrow list column, built a few rows at a time to hold little twice."""
    parts = [pa.array([], pa.list_(pa.int32()))]
    for low in range(0, len(texts), rows):
        ids = [encode_text(text.as_py() or "", encoder) for text in texts.slice(low, rows)]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).view(np.int32))))
    return pa.concat_arrays(parts)


def encode(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: text to array of ids, each text in one go."""
    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for column in texts:
            yield id_lists(column, encoder)

    return ids


def decode(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function: array of ids to the bytes they stand for."""
    @F.arrow_udf("binary")
    def text_bytes(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for column in ids:
            parts = [pa.array([], pa.binary())]
            for low in range(0, len(column), 500):
                parts.append(pa.array([encoder.decode_bytes(row.values.to_numpy()) if row.is_valid else b""
                                       for row in column.slice(low, 500)], pa.binary()))
            yield pa.concat_arrays(parts)

    return text_bytes


def safe_cuts(text: str) -> list[int]:
    """Word starts of a chunk where the text can be cut.

    A white-space run is split differently when the text ends with it, so a cut
    must follow another character. The chunk's own end is not known to be a boundary.
    """
    starts = (match.start() for match in regex.finditer(PATTERN, text))
    return [start for start in starts if start and not text[start - 1].isspace()]


def seams(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(key, cuts): the places where each long text (key, text) can be cut without changing its ids."""
    last = F.ceil(F.length("text") / chunk).cast("int") - 1
    chunks = (texts.select("key", "text", F.explode(F.sequence(F.lit(0), last)).alias("k"))
              .select("key", "k", F.substr("text", F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("part"))
              .repartition("key", "k"))

    @F.arrow_udf("struct<heads:array<int>,tails:array<int>>")
    def boundaries(parts: pa.Array) -> pa.Array:
        starts = [safe_cuts(part) for part in parts.to_pylist()]
        return pa.array([{"heads": [s for s in x if s < overlap], "tails": [s - chunk for s in x if s >= chunk]}
                         for x in starts], pa.struct([("heads", pa.list_(pa.int32())), ("tails", pa.list_(pa.int32()))]))

    order = Window.partitionBy("key").orderBy("k")
    shared = F.array_min(F.array_intersect("at.tails", F.lead("at.heads").over(order)))
    found = (chunks.select("key", "k", boundaries("part").alias("at"))
             .select("key", "k", shared.alias("cut"), F.lead("k").over(order).alias("next")).where("next is not null")
             .withColumn("sure", F.min(F.col("cut").isNotNull()).over(order)).where("sure"))
    return found.groupBy("key").agg(F.array_sort(F.collect_list(F.col("next") * chunk + F.col("cut"))).alias("cuts"))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    short = docs.where(~is_long).select("doc_id", encode(vocabulary)("text").alias("ids"))
    keyed = docs.where(is_long).select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("key"), "text")
    texts = materialize(keyed.select("key", "text").dropDuplicates(["key"]))
    cuts = F.coalesce("cuts", F.array().cast("array<int>"))
    pieces = (texts.join(materialize(seams(texts, chunk, overlap)), "key", "left")
              .select("key", "text", F.arrays_zip(F.concat(F.array(F.lit(0)), cuts).alias("low"),
                                                  F.concat(cuts, F.array(F.length("text"))).alias("high")).alias("spans"))
              .select("key", "text", F.posexplode("spans").alias("k", "span"))
              .select("key", "k", F.substr("text", F.col("span.low") + 1, F.col("span.high") - F.col("span.low")).alias("piece"))
              .repartition("key", "k").select("key", "k", encode(vocabulary)("piece").alias("ids")))
    joined = pieces.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    whole = joined.select("key", F.flatten("parts.ids").alias("ids"))
    return short.unionByName(keyed.select("doc_id", "key").join(whole, "key").select("doc_id", "ids"))
