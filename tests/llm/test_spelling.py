"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from siteworks.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def made_up_words(count, seed=1):
    draw = random.Random(seed)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 11))) for _ in range(count)}
    return sorted(words)


@pytest.mark.parametrize("group_words, block_letters", [(spelling.GROUP_WORDS, spelling.BLOCK_LETTERS), (5, 60)])
def test_forms_equal_all_pairs(spark, monkeypatch, group_words, block_letters):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    draw = random.Random(2)
    counts = {w: draw.choice([2, 3, 25, 30, 400, 5000]) for w in made_up_words(400)} | {"x" * 5000: 2, "x" * 5001: 20}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straßenbahn STRASSENBAHN, Éléphant; éléphants x1abcdefgh " * 9, "kurz", None, "", "a" * 40 + "Ā" + "b" * 7]
    want = Counter()
    for run in re.findall("[A-Za-zÀ-ÿ]{7,}", " ".join(t or "" for t in texts * 20)):
        want[re.sub("[A-Z]", lambda m: m.group().lower(), run)] += 1
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts * 20)], "doc_id long, text string, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.count_words(docs)).isEmpty()


def test_one_pair_of_words():
    words = np.array([b"abcdefg", b"abcdefgh"]).view(np.uint8).reshape(2, -1)
    assert [list(map(int, side)) for side in spelling.one_letter_apart(words, words)] == [[0, 1], [1, 0]]
