"""Names found in texts, against a search for every name in every text."""

import random
import unicodedata

from pyspark.sql import functions as F

from siteworks.operators.mentions import _filed, _likely, name_mentions
from siteworks.session import staging


def mentioned(text, name):
    """Whether ``name`` stands in ``text`` on its own, by looking at every place."""
    text, name = (" ".join(s.split()).casefold() for s in (text or "", name or ""))

    def joins(char):
        return char != "" and (unicodedata.category(char)[0] in "LM" or unicodedata.category(char) == "Nd")

    places = [i for i in range(len(text)) if name and text.startswith(name, i)]
    return any(not joins(text[i - 1:i] if i else "") and not joins(text[i + len(name):][:1]) for i in places)


def found(spark, texts, names):
    rows = spark.createDataFrame([("note", i, t) for i, t in enumerate(texts)], "origine string, origine_id bigint, texte string")
    known = spark.createDataFrame([("nom", i, n) for i, n in enumerate(names)], "entite string, entite_id bigint, nom string")
    with staging(spark):
        got = sorted((r.origine_id, r.entite_id) for r in name_mentions(rows, known).collect())
    want = sorted((i, j) for i, t in enumerate(texts) for j, n in enumerate(names) if mentioned(t, n))
    return got, want


def test_names_by_hand(spark):
    texts = ["Voir LOT 1, puis lot 12.", "lot \n 1", "xlot 1", "lot 1́", "École (Nord) - lot 3*", "ecole (nord)",
             "a-12 b", "-12", "", None, "--- ***", "lot-1"]
    names = ["Lot 1", "lot 12", "École (Nord)", "lot 3*", "-12", "***", " ", None, "lot  1", "\\E.*", "."]
    got, want = found(spark, texts, names)
    assert got == want
    assert (0, 0) in got and (0, 8) in got and (2, 0) not in got and (3, 0) not in got and (6, 4) not in got


def test_any_texts_and_names(spark):
    rng = random.Random(5)

    def text(most):
        return "".join(rng.choice("ab1é.- \t$(") for _ in range(rng.randint(0, most)))

    got, want = found(spark, [text(40) for _ in range(150)], [text(5) for _ in range(150)])
    assert got == want and len(got) > 500


def test_no_texts_or_names(spark):
    assert found(spark, [], ["a"])[0] == [] and found(spark, ["a"], [])[0] == []


def test_names_that_share_their_words_are_looked_up_together(spark):
    names = [(f"x{i} nord y{j}", [f"x{i}", " nord", f" y{j}"]) for i in range(12) for j in range(12)]
    filed = _filed(spark.createDataFrame(names, "cherche string, parties array<string>"))
    assert filed.count() <= 24
    got, want = found(spark, ["voir x3  NORD y7", "x3 nord y77", "x1 nord y2 nord y3"], [name for name, _ in names])
    assert got == want and len(got) == 2


def test_places_that_no_name_is_filed_under_are_dropped_before_the_join(spark):
    held = spark.range(20000).select("id", F.xxhash64("id").alias("paire"))
    filed = held.where("id % 100 = 7").select("paire")
    kept = {r.id for r in _likely(held, filed).collect()}
    assert set(range(7, 20000, 100)) <= kept and len(kept) < 220
    assert _likely(held, filed.limit(0)).isEmpty()
    # Every bit of a row of the map is told apart, the sign of a number too.
    numbers = spark.range(-64, 64).select(F.col("id").alias("paire"))
    assert all(_likely(numbers, numbers.where(F.col("paire") == n)).collect() == [(n,)] for n in (-64, -1, 0, 63))


def test_texts_that_share_an_id_or_have_none(spark):
    texts = spark.createDataFrame([("note", 1, "voir lot 1"), ("note", 1, "voir lot 1"), ("note", 1, "puis lot 2"), ("mot", 1, "lot 3"), ("note", None, "lot 1")],
                                  "origine string, origine_id bigint, texte string")
    names = spark.createDataFrame([("nom", i, f"lot {i}") for i in (1, 2, 2, 3)] + [("nom", None, "voir lot")], "entite string, entite_id bigint, nom string")
    with staging(spark):
        got = [tuple(r) for r in name_mentions(texts, names).collect()]
    assert sorted(got, key=repr) == sorted([("note", 1, "nom", None), ("note", 1, "nom", 1), ("note", 1, "nom", 2), ("note", 1, "nom", 2), ("mot", 1, "nom", 3)], key=repr)
