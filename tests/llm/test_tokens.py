"""Byte-level BPE and sequence packing."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteworks.llm import byte_bpe, packing


@pytest.fixture(scope="module")
def words():
    return byte_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


TEXTS = ["Hello world, it's fine.", "", None, "naïve café 日本語 🙂  x", "a" * 5000, " " * 3000 + "end", "<|endoftext|> 12'll",
         "tab\t\tand\n\n\nlines  ", "word " * 2000, "  x\x85y"]


def test_ids_equal_those_of_the_public_tokenizer(words):
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    for text in TEXTS:
        assert byte_bpe.encode_text(text or "", words.encoder()).tolist() == public.encode(
            text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk,overlap", [(16, 8), (100, 40), (1 << 15, 1 << 10)])
def test_stitched_chunks_give_the_same_ids_and_bytes(spark, words, chunk, overlap):
    draw = random.Random(chunk)
    mixed = ["".join(draw.choice(["ab", " ", "  ", "'s", "7", "é", "\n", "!?"]) for _ in range(300)) for _ in range(20)]
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, *mixed, mixed[0]])] + [(None, "x y", 1), (0, TEXTS[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    coded = byte_bpe.encode_documents(docs, words, chunk=chunk, overlap=overlap)
    found = coded.withColumn("bytes", byte_bpe.decode(words)("ids")).collect()
    texts = {i: t or "" for i, t, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        assert row.ids == words.encoder().encode_ordinary(texts[row.doc_id])
        assert bytes(row.bytes).decode() == texts[row.doc_id]


def test_white_space_too_long_for_the_library(words):
    ids = byte_bpe.encode_text(" " * 1_000_000 + "x", words.encoder())
    assert words.encoder().decode(ids.tolist()) == " " * 1_000_000 + "x"


def test_dominant_sets_lose_no_sequence():
    draw = random.Random(1)
    for _ in range(300):
        capacity = draw.randint(5, 12)
        counts = [0] + [draw.choice([0, 0, 1, 1, 2]) for _ in range(capacity)]
        places = packing.plan(counts, capacity)
        used = int((places["sequence"] + (places["high"] - places["low"]) // places["copies"].clip(lower=1)).max()) if len(places) else 0
        assert used <= _fewest(counts, capacity) + 1
        left = list(counts)
        fixed = packing.fix_dominant(left, capacity)
        assert sum(f.count for f in fixed) + _fewest(left, capacity) == _fewest(counts, capacity)


def _fewest(counts, capacity):
    """Fewest sequences, by trying all sets for the longest piece."""
    memo = {}

    def solve(state):
        if not any(state):
            return 0
        if state not in memo:
            first = max(i for i, n in enumerate(state) if n)
            left = list(state)
            left[first] -= 1
            memo[state] = 1 + min(solve(rest) for rest in fillings(tuple(left), capacity - first, first))
        return memo[state]

    def fillings(state, room, largest):
        best = [state]
        for size in range(min(room, largest), 0, -1):
            if state[size]:
                left = list(state)
                left[size] -= 1
                best += fillings(tuple(left), room - size, size)
        return set(best)

    return solve(tuple(counts))


def test_pieces_fill_sequences_without_gaps(spark, words):
    draw = random.Random(4)
    rows = [(i, "tok " * draw.choice([1, 5, 9, 30, 64, 100, 250]), "x") for i in range(300)]
    rows += [(5, rows[5][1], "x"), (None, "no id", None), (301, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    cut = docs.select("doc_id", F.explode(packing.token_pieces(words, 64)("text")).alias("at")).select("doc_id", "at.*")
    packed = packing.pack(cut, 64, ["doc_id", "piece"]).toPandas()
    assert packed["length"].sum() == cut.agg(F.sum("length")).first()[0]
    for _, sequence in packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 64) + 1
    long = packed[packed["doc_id"] == next(i for i, t, _ in rows if len(t) > 900)].sort_values("piece")
    assert (long["length"][1:] == 64).all()
    ids = np.append(byte_bpe.encode_text(rows[0][1], words.encoder()), 0).astype("<u4")
    first = packed[packed["doc_id"] == 0].sort_values("piece").iloc[-1]
    assert first["ids_crc32"] == crc32(ids[-int(first["length"]):].tobytes())
    assert packing.pack(cut.limit(0), 64, ["doc_id", "piece"]).count() == 0
