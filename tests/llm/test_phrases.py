"""Phrase counts and scores against plain counting, and the filter's round trip."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from siteworks.llm import phrases


def expected(docs, at_least, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        common = {p: n for p, n in f.items() if n >= at_least and len(p) > 1}
        held = Counter()
        for p, n in common.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i:i + k]] = max(held[p[i:i + k]], n)
        found = []
        for p, a in common.items():
            if 100 * held[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(rows)


@pytest.mark.parametrize("first, block_chars, part_phrases", [(1000, 1 << 22, 1 << 18), (5, 500, 64)])
def test_phrases_equal_plain_counts(spark, monkeypatch, first, block_chars, part_phrases):
    monkeypatch.setattr(phrases, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(phrases, "PART_PHRASES", part_phrases)
    draw = random.Random(4)
    words = ["The", "sea", "é", "\xa0", "x\x1f", "big", "of", "and", "red-hot", "𝛼"]
    docs = [(draw.choice(["fr", "en", None]), "".join(draw.choices(words, range(10, 0, -1))[0] + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n", "!"])
                                                    for _ in range(draw.randint(0, 120)))) for _ in range(150)]
    docs += [("en", "once upon a time"), ("fr", None), (None, ""), ("de", "...")] * 6
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, ids int").repartition(3)
    found = phrases.collocations(table, at_least=6, first=first).collect()
    assert sorted(tuple(r) for r in found) == expected(docs, 6, first)


def test_filter_gives_back_its_counters():
    draw = np.random.default_rng(0)
    high, low = (draw.integers(0, 2**64, 5000, np.uint64, endpoint=False) for _ in range(2))
    assert all((a == b).all() for a, b in zip(phrases.restore(*phrases.permute(high, low)), (high, low)))
    for part_bits in (0, 5, 16):
        kept = phrases._summed(high, low, draw.integers(1, 2**40, 5000))
        parts = [phrases.from_filter(row, part_bits) for row in phrases.to_filter(*kept, part_bits)]
        assert all((np.concatenate(side) == want).all() for side, want in zip(zip(*parts), kept))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_longer_phrases_are_counted_only_where_both_shorter_ones_are_common():
    ids = np.array([1, 2, 3, 4, 0, 1, 2, 3, 5], np.uint64)
    common = np.zeros(1 << (phrases.BITMAP_BITS - 6), np.uint64)
    for triple in ([1, 2, 3], [2, 3, 4]):
        bit = int(phrases.phrase_bit([np.array([i], np.uint64) for i in triple])[0])
        common[bit >> 6] |= np.uint64(1 << (bit & 63))
    high, low = phrases._phrases(ids, 4, common)
    assert list(high) == [1 << 32 | 2] and list(low) == [3 << 32 | 4]
