"""SimHash groups and document fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest

from siteworks.llm import fingerprints, simhash


def _groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _texts(count=120):
    draw = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(draw.choice(words) for _ in range(draw.randint(80, 300))) for _ in range(count // 3)]
    edited = []
    for text in base:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "changed"
        edited.append(" ".join(parts))
    return base + edited + base[:count // 3]


@pytest.mark.parametrize("distance", [3, 6])
def test_groups_equal_all_pairs_comparison(spark, distance):
    texts = [*_texts(), None, "", " \n", "one", "ONE", "two words"]
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = [simhash.fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    expected = {n + 10: r + 10 for n, r in _groups(links, range(len(prints))).items()}
    found = simhash.near_duplicates(docs, distance=distance).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r["print"] % 2**64 for r in found} == {i + 10: p for i, p in enumerate(prints)}


def test_radii_cover_the_distance():
    values = np.random.default_rng(2).integers(0, 50, (8, 256))
    blocks = [list(range(8 * i, 8 * i + 8)) for i in range(8)]
    for total in (10, 10**5, 10**9):
        parts = simhash.plan_partitions(blocks, values, total, 3)
        assert sum(p.radius for p in parts) == 3 - len(parts) + 1
        assert sorted(b for p in parts for b in p.bits) == list(range(64))


def test_one_row_stays_of_each_group_with_all_columns(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "a"), (2, text, "b"), (2, text, "b"), (3, "something else entirely here", "c"),
            (3, "something else entirely here", "c"), (None, "no id", "d"), (None, "no id", "e"), (4, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None"]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_entropy_levels_equal_direct_counts():
    data = np.frombuffer(_texts()[0].encode(), np.uint8)
    levels = fingerprints.window_levels(data)
    for at in range(0, len(levels), 37):
        share = np.bincount(data[at:at + fingerprints.WINDOW])
        share = share[share > 0] / fingerprints.WINDOW
        assert abs(levels[at] + (share * np.log2(share)).sum() / 5 * 1023) <= 1.5


def test_fingerprints_do_not_depend_on_neighbouring_texts():
    texts = [*_texts(), "", "short", "x" * 300_000, None]
    ranks = np.arange(fingerprints.LEVELS, dtype=np.int64)
    together = fingerprints.fingerprints(pa.array(texts), ranks)
    assert together == [fingerprints.fingerprints(pa.array([t], pa.string()), ranks)[0] for t in texts]
    base, edited, other = together[0], together[40], together[1]
    assert fingerprints.likeness(base, base) == 1
    assert fingerprints.likeness(base, edited) > 0.6 > 0.2 > fingerprints.likeness(base, other)


def test_likeness_and_rarity_of_one_text_and_of_none(spark):
    docs = spark.createDataFrame([(1, "alone")], "doc_id long, text string")
    prints = fingerprints.fingerprint_column(fingerprints.rarity_table(docs))
    one = docs.select(prints("text").alias("print")).first()["print"]
    assert fingerprints.likeness(one, one) == 1
    none = docs.limit(0)
    assert none.select(fingerprints.fingerprint_column(fingerprints.rarity_table(none))("text")).count() == 0
