"""Quality rules, sharding, licence scans and main text of pages."""

import time
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteworks.llm import license_scan, main_text, page_layouts, quality_rules, sharding
from siteworks.llm.dom import node_features, parse
from siteworks.llm.license_templates import NOTICES, PHRASES


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip("\x20\t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", " ", "  ", "\n", "é#", "c\t", "\x0b", " "]) for _ in range(draw.randint(0, 200)))
             for _ in range(150)] + [None, "", " \n ", "one", "a b", "a a a a", "a b c " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, words int")
    for row in quality_rules.measure(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == _measured(texts[row.doc.id] or ""), texts[row.doc.id]


def test_hosts_are_judged_by_adjusted_rates(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(f"good{h}", good) for h in range(8) for _ in range(20)] + [("bad", "too short")] * 30 + [("bad", good)]
    rows += [("new", "too short"), ("new", good), (None, good), (None, None)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = {(r.doc.source, r.base_failed): r.kept for r in quality_rules.judge(docs).collect()}
    assert kept["good1", False] and kept["new", False] and kept[None, False]
    assert not kept["bad", False] and not kept["bad", True] and not kept[None, True]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_slots_are_shared_evenly_and_move_little():
    names = [f"shard-{i}" for i in range(20)]
    table = sharding.fill_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer))
    assert moved < 1009 * 0.2
    with pytest.raises(ValueError):
        sharding.fill_table([])


def test_rows_are_placed_by_their_first_key(spark):
    rows = [(1, "a", 5), (1, "b", 6), (None, "a", 7), (None, "a", 8), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    placed = {r.doc.slot: r for r in sharding.place(docs, ["x", "y", "z"], "doc_id", "text", size=101).collect()}
    assert len(placed) == 5 and placed[5].slot == placed[6].slot and placed[7].shard == placed[8].shard
    assert placed[9].slot == 0
    assert sharding.place(docs.limit(0), ["x"], "doc_id").count() == 0


def test_phrases_equal_a_plain_search_and_notices_are_found(spark):
    draw = random.Random(6)
    vocabulary = sorted({w for p in PHRASES for w in p.split()}) + ["the", "license", "gnu", "Über"]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(60)) for _ in range(200)]
    texts += [f"filler words {notice} more words" for _, notice in NOTICES] + [None, "", "CC-BY", "cc"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, labels string")
    for row in docs.select("id", license_scan.find_licenses()("text").alias("found")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.id] or "").replace("Ü", "\0Ü\0").lower().replace("\0ü\0", "Ü"))
        expected = [(label, i) for i in range(len(words)) for phrase, label in PHRASES.items()
                    if words[i:i + len(phrase.split())] == phrase.split()]
        assert sorted((p.label, p.first_word) for p in row.found.phrases) == sorted(expected)
        assert row.found.n_words == len(words)
        if 200 <= row.id < 200 + len(NOTICES):
            assert NOTICES[row.id - 200][0] in {n.label for n in row.found.notices}


def test_a_notice_with_small_changes_is_chained(spark):
    automaton = license_scan.NoticeAutomaton(NOTICES, PHRASES)
    label, text = max(NOTICES, key=lambda n: len(n[1]))
    words = license_scan.words_of(text.encode())
    changed = [b"intro"] * 5 + words[:30] + [b"inserted"] + words[30:60] + words[61:] + [b"the", b"end"]
    _, spans = license_scan.scan(changed, automaton)
    assert (label, 5) in {(s[0], s[1]) for s in spans}
    assert license_scan.scan(words[:30], automaton)[1] == []


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.train_main_text(spark)


# Made-up pages with layouts of their own.
PAGES = [
    ("<html><body><header id=top><a href=/>Site</a><p>All the news you need.</p></header><div class='cookie-banner'>We use "
     "cookies to make this site work. By staying you agree.</div><main><h1>Bridge opens</h1><p>The new bridge&nbsp;was opened"
     "\n today by the mayor, after two years of work.</p><div class=ad>Buy shoes now, cheap and good.</div><p>Traffic can cross "
     "it from <b>Mon</b>day on, the town said.</p></main><section id=comments><div class=comment><p>Great news, I have waited for "
     "this for years and years.</p></div></section><footer>&copy; Site, all rights reserved.</footer></body></html>",
     "Bridge opens The new bridge was opened today by the mayor, after two years of work. Traffic can cross it from Monday "
     "on, the town said."),
    ("<body><ul class=menu><li><a href=a>Home</a><li><a href=b>About</a></ul><div class=post-content><h2>Soup</h2><p>Cut the "
     "leeks, and fry them in butter for five minutes.<p>Add water &amp; salt, then cook until soft.<script>if (a<b) x('</p>')"
     "</script></div><aside class=sidebar><h3>More recipes</h3><p>Bread that always works, even for beginners.</p></aside>"
     "<form class=newsletter><label>Mail</label><input><p>Get our recipes each week.</p></form>",
     "Soup Cut the leeks, and fry them in butter for five minutes. Add water & salt, then cook until soft."),
]


def test_main_text_of_unseen_layouts(trees):
    assert main_text.extract([html for html, _ in PAGES], trees) == [text for _, text in PAGES]


def test_main_text_of_held_out_made_up_pages(trees):
    pages = [page_layouts.page(seed) for seed in range(100_000, 100_200)]
    right = total = 0
    for html, text in zip(pages, main_text.extract([p.replace(page_layouts.MARK, "") for p in pages], trees)):
        page = parse(html)
        wanted = Counter(w for t in page.texts if page_layouts.MARK in t for w in t.replace(page_layouts.MARK, "").split())
        right += 2 * (wanted & Counter(text.split())).total()
        total += wanted.total() + len(text.split())
    assert right / total > 0.95


def test_odd_pages_do_not_fail(spark, trees):
    pages = [None, "", "<", "<p", "text only", "<b>" * 3000 + "deep", "<!-- open", "<script>never closed", "</p></p>",
             "<p>" + "long " * 200_000]
    docs = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "id int, html string, text string")
    found = {r.id: r.t for r in docs.select("id", main_text.main_text(trees)("html").alias("t")).collect()}
    assert found[0] == found[1] == found[6] == found[7] == "" and None not in found.values()


def test_decoding_takes_the_likeliest_consistent_choice():
    draw = np.random.default_rng(3)
    for _ in range(50):
        parent = np.array([0] + [draw.integers(0, i) for i in range(1, 9)])
        depth = np.zeros(9, int)
        for i in range(1, 9):
            depth[i] = depth[parent[i]] + 1
        odds = draw.normal(size=9)
        choices = [c for c in range(1 << 9) if all(not c >> i & 1 or c >> parent[i] & 1 for i in range(1, 9))]
        best = max(choices, key=lambda c: sum(odds[i] for i in range(9) if c >> i & 1))
        assert main_text.decode(odds, parent, depth).tolist() == [bool(best >> i & 1) for i in range(9)]


def test_trees_equal_the_fitted_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors

    draw = np.random.default_rng(5)
    rows = draw.normal(size=(300, 3)).astype(np.float32).astype(float)
    data = spark.createDataFrame([(Vectors.dense(r), float(r[0] * r[1] > 0)) for r in rows], ["features", "label"])
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(data)
    trees = main_text.read_trees(model.toDebugString, model.treeWeights)
    margin = sum(t.predict(rows) for t in trees)
    expected = [r.p for r in model.transform(data).select(F.col("prediction").alias("p")).collect()]
    assert [float(m > 0) for m in margin] == expected


def test_a_self_closed_drawing_hides_nothing_behind_it(trees):
    html, text = PAGES[0]
    html = html.replace("<header id=top>", '<header id=top><svg class="icon"/>').replace("<footer>", "<footer><svg><text>x</text></svg>")
    assert main_text.extract([html], trees) == [text]
    assert parse("<svg/>one<svg><text>two</text></svg><script src='a'/>three</script>four").texts[1:] == ["one", "four"]


def test_node_tables_know_their_subtrees():
    page = parse("<div><p>one<p>two</div><p>three")
    assert page.texts[1:] == ["", "", "one", "", "two", "", "three"] and page.ends[1] == 6
    _, _, _, chars = node_features([page, parse("<i>x</i>")])
    assert chars[0] == 11 and chars[1] == 6 and chars[-1] == 1


@pytest.mark.parametrize("html, text", [
    ("foo<img src=a>bar", "foobar"), ("see <data value=1>one</data>, two", "see one, two"), ("a<br>b<p>c</p>d", "a b c d"),
    ("<ruby>kan<rt>x</rt></ruby>ji <x-own>a</x-own>b", "kanxji ab"), ("<td>1</td><td>2</td>", "1 2"),
    ("un<script>x</script>broken <b>b</b> <i>i</i>", "unbroken b i"), ("<p title='x>open quote</p> end", "open quote end"),
])
def test_only_blocks_part_words(html, text):
    page = parse(html)
    assert main_text.kept_text(page, np.ones(len(page.tags), bool)) == text


@pytest.mark.parametrize("part, end", [("<a b ", '"'), ("<svg>", ""), ("<b>", "</i>" * 200_000), ("<p><div><b>", "<h1></h1>" * 100_000),
                                       ("</b> ", ""), ("<!--", ""), ("<a href='", "")])
def test_broken_pages_are_read_in_linear_time(part, end):
    start = time.process_time()
    parse("text" + part * (1_000_000 // len(part)) + end)
    assert time.process_time() - start < 20
