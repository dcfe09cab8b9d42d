"""MinHash groups against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np

from siteworks.llm import minhash


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for size in (12, 40, 90, 300, 2500):
        for _ in range(6):
            base = [f"w{draw.randrange(2000)}" for _ in range(size)]
            texts += [" ".join(edited(draw, base, draw.randint(0, max(1, size // 40)))) for _ in range(8)]
            texts.append(" ".join(base[:-1]))
            texts.append(" ".join(base + base[:size // 8]))
    texts += [None, "", " \n", "one", "ONE", "one\xa0two", "one two three", "one  two\nthree", "é" * 5, texts[0].upper()]
    docs = list(enumerate(texts, 10))
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(10, i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    shuffled = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, node int").repartition(5)
    found = minhash.near_duplicates(shuffled).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), top(i)) for i, s in sets.items()}
    assert len(found) == len(docs)


def test_texts_that_differ_in_a_few_words_are_not_all_compared(spark, monkeypatch):
    # Made-up texts of 184 words. Four words vary, each value is in three texts, and no two texts share two of them.
    texts = []
    for u in range(53):
        for v in range(3):
            words = [f"w{i}" for i in range(184)]
            for k in range(4):
                words[20 + 40 * k] = f"new{k}_{(u + k * v) % 53}"
            texts.append(" ".join(words))
    compared, write = [], minhash.materialize

    def counted(frame):
        written = write(frame)
        if written.columns == ["a", "b"]:
            compared.append(written.count())
        return written

    monkeypatch.setattr(minhash, "materialize", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in minhash.near_duplicates(docs).collect())
    assert compared and max(compared) < 5 * len(texts)


def test_estimate_is_right_on_average():
    draw = np.random.default_rng(1)
    for size, alike in ((20, 0.5), (300, 0.0), (300, 0.8), (20_000, 0.3)):
        errors = []
        for _ in range(40):
            common = draw.integers(0, 2**63, round(2 * size * alike / (1 + alike)), np.uint64)
            a, b = (np.concatenate([common, draw.integers(0, 2**63, size - len(common), np.uint64)]) for _ in range(2))
            n = np.array([size])
            errors.append(minhash.estimate(minhash.registers(a)[None], minhash.registers(b)[None], n, n)[0]
                          - len(common) / (2 * size - len(common)))
        assert abs(np.mean(errors)) < 0.03
        assert max(map(abs, errors)) < 0.4


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (None, None), (5, "a b c d e f"), (5, "a b c d e f"), (5, "other text"), (7, "A b c d e f")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 2, 0), (5, 1, 5), (5, 2, 5), (5, 2, 5), (7, 2, 5)]
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).isEmpty()
