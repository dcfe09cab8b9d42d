"""Context trees, language identification and toxicity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from siteworks.llm import language_id, queries, toxicity, utf8
from siteworks.llm.context_trees import CLASSES, CONTEXTS, code_lengths, context_codes, count_contexts

ENGLISH = "the quick brown fox jumps over the lazy dog and then it sleeps under the old oak tree"
GERMAN = "der schnelle braune fuchs springt ueber den faulen hund und schläft dann unter der alten eiche"


def test_every_context_codes_all_bytes_with_total_probability_one():
    counts = np.random.default_rng(1).poisson(0.02, CONTEXTS)
    share = np.exp2(-code_lengths(counts).astype(float)).reshape(CLASSES, CLASSES, CLASSES)
    np.testing.assert_allclose(share[1:, 1:].sum(-1), 1, atol=1e-4)


def test_contexts_do_not_cross_texts_whatever_the_segment():
    data, offsets = utf8.flat(pa.array(["ab", None, "", "é1c", "x" * 9]))
    whole = context_codes(data, offsets, 0, len(data))
    assert whole[:2].tolist() == [1, 1 << 6 | 2]
    assert whole[2] >> 6 == 0
    for size in (1, 2, 3, 5):
        parts = [context_codes(data, offsets, low, high) for low, high in utf8.segments(offsets, size)]
        assert np.concatenate(parts).tolist() == whole.tolist()


def test_counts_equal_the_number_of_bytes(spark):
    docs = spark.createDataFrame([("a", "text one"), ("b", "zwei"), (None, "x")], "lang string, text string")
    rows = count_contexts(docs, "text", F.col("lang")).groupBy("label").agg(F.sum("n")).collect()
    assert dict(rows) == {"a": 8, "b": 4}


def test_language_of_clear_odd_and_missing_texts(spark):
    docs = spark.createDataFrame([("en", ENGLISH), ("de", GERMAN), (None, "free"), ("en", None)], "lang string, text string")
    model = language_id.train_languages(docs)
    texts = ["the old dog sleeps", "unter der eiche schläft", None, "", "123 !?", "Fox " * 300_000]
    asked = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, lang_pred string")
    found = {r.id: r.found for r in asked.select("id", language_id.language_of(model)(F.col("text")).alias("found")).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert found[2].score == 0 and 0.5 < found[0].score <= 1
    kept = language_id.in_known_language(asked, model)
    assert kept.columns == asked.columns and {r.id for r in kept.collect()} == {0, 1, 5}


def test_texts_in_other_languages_are_not_known(spark):
    # Made-up sentences from a few words of each learned language.
    draw = np.random.default_rng(7)
    docs = spark.createDataFrame([(lang, " ".join(draw.choice(words.split(), 40))) for lang, words in
                                  (("en", ENGLISH), ("de", GERMAN)) for _ in range(50)], "lang string, text string")
    model = language_id.train_languages(docs)
    known = ["the old dog sleeps", "unter der eiche schläft", "The lazy fox jumps. Der faule hund springt dann.", "dog",
             "the key is 9dd3c80004c73dc9e548fee51 and then it sleeps", "the dog " * 50_000]
    foreign = ["Questa mattina sono andato al mercato e ho comprato del pane fresco.", "qxzv kjwp trfg mnbl zxcq wpoj vkdh gqzt",
               "Dzisiaj rano poszedłem na targ i kupiłem świeży chleb.", "Tänä aamuna kävin torilla ja ostin tuoretta leipää.",
               "Этим утром я пошёл на рынок"]
    asked = spark.createDataFrame([(t,) for t in known + foreign], "text string")
    assert {r.text for r in language_id.in_known_language(asked, model).collect()} == set(known)
    assert language_id.in_known_language(asked, language_id.train_languages(docs.limit(0))).count() == 0


def test_language_without_any_label(spark):
    docs = spark.createDataFrame([(None, "text")], "lang string, text string")
    model = language_id.train_languages(docs)
    assert docs.select(language_id.language_of(model)("text").alias("f")).first().f.lang_pred == "und"


def _toxicity_tables(spark):
    # Made-up labelled texts; the mild insult stands for toxic wording.
    filler = ["window garden river", "market paper stone", "silver winter ladder", "bottle forest candle"]
    rows = [(i, f"{filler[i % 4]} {'you idiot' if i % 5 == 0 else 'you friend'} {filler[(i + 1) % 4]} number{i}")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    return docs, labels


def test_disguised_insults_are_found_and_clean_texts_left_alone(spark):
    model = toxicity.train_toxicity(*_toxicity_tables(spark))
    texts = ["what an IDIOT", "what an 1d10t", "such an i d i o t here", "idiooooot!!!", "an id.iot",
             "my friend in the garden", "a1 b2 c3 3e5cb3f918", "", None, "a " * 100_000]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    score = {r.id: r.s for r in asked.select("id", toxicity.toxicity_of(model)("text").alias("s")).collect()}
    assert all(score[i] > 0.5 for i in range(5)), score
    assert all(score[i] < 0.3 for i in range(5, 10)), score


def test_every_kind_of_disguise_is_undone(spark):
    # Made-up insults; the tables below stand for a corpus that holds them in plain writing.
    insults = ["loser", "idiot", "stupid", "scum", "asshole"]
    docs, _ = _toxicity_tables(spark)
    docs = docs.withColumn("text", F.concat("text", F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit(" you "), F.element_at(
        F.array(*map(F.lit, insults)), (F.col("doc_id") / 2 % 5 + 1).cast("int")))).otherwise(" letter book summer")))
    labels = docs.select("doc_id", F.col("text").rlike("|".join(insults)).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    disguised = ["1053r", "10$er", "idi07", "stuupid", "iiddiioott", "s c u m.", "i  d  i  o  t", "(i d i o t)", "i\nd\ni\no\nt",
                 "a55hole", "assh0le", "$tupid", "l0$er$$", "sscuum", "i, d, i, o, t", "$ c u m"]
    clean = ["letter", "book 24 summer!", "a b c", "1 2 3 4 5", "100$", "garden_window.txt"]
    asked = spark.createDataFrame([(t, f"the {t} there") for t in disguised + clean], "word string, text string")
    score = {r.word: r.s for r in asked.select("word", toxicity.toxicity_of(model)("text").alias("s")).collect()}
    assert [w for w in disguised if score[w] < 0.5] == [] and [w for w in clean if score[w] >= 0.3] == []


def test_readings_keep_their_firm_letters():
    bits = np.random.default_rng(4).uniform(1, 9, CONTEXTS).astype(np.float32)
    draw = np.random.default_rng(5)
    for _ in range(500):
        token = "".join(draw.choice(list("abstl15$7*-.é²0ss"), 8))
        for word in toxicity.readings(token, bits):
            assert toxicity.firm_letters(word) == toxicity.firm_letters(token), (token, word)


def test_toxicity_with_null_repeated_and_missing_labels(spark):
    docs, labels = _toxicity_tables(spark)
    odd = labels.unionByName(labels).unionByName(spark.createDataFrame([(None, 1), (3, None)], labels.schema))
    assert toxicity.train_toxicity(docs, odd).marks == toxicity.train_toxicity(docs, labels).marks
    assert toxicity.train_toxicity(docs, labels.limit(0)).marks == {}
    assert toxicity.train_toxicity(docs.limit(0), labels).marks == {}


def test_few_or_mostly_toxic_labels_reject_no_unmarked_text(spark):
    # Made-up labelled texts without a word in common.
    docs = spark.createDataFrame([(i, chr(97 + i) * 2 + "x" + chr(98 + i) * 2) for i in range(12)], "doc_id long, text string")
    for n, toxic in ((3, 1), (12, 11)):
        model = toxicity.train_toxicity(docs, docs.where(f"doc_id < {n}").selectExpr("doc_id", f"int(doc_id < {toxic}) toxic"))
        scores = [r.s for r in docs.select(toxicity.toxicity_of(model)("text").alias("s")).collect()]
        assert model.marks == {} and 0 < max(scores) < queries.TOXIC_SCORE


def test_marks_of_copies_are_not_chosen_beside_the_shared_mark():
    shown = [["1 idio", "1 copied"]] * 20 + [["1 idio", f"1 own{i}"] for i in range(20)]
    marks, left = toxicity.choose_marks(shown, {}, [0] * 20 + list(range(20, 40)))
    assert list(marks) == ["1 idio"] and left == 0


def test_every_common_insult_is_a_mark_even_if_others_explain_the_texts():
    shown = [["1 idio", "1 moro"]] * 15 + [["1 idio"]] * 15
    marks, _ = toxicity.choose_marks(shown, {}, list(range(30)))
    assert set(marks) == {"1 idio", "1 moro"}
