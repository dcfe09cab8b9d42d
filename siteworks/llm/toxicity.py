"""Toxicity of a text after undoing disguises such as ``1d10t``, ``i d i o t`` or ``idiooot``.

A disguised word is read as the output of a noisy channel. Every character offers
the letters it may stand for; separators may stand for nothing and stretched
letters for one or two. The path through that lattice that is cheapest under the
channel and a character language model of the corpus is taken as the intended
word (Viterbi). A doubled letter may be meant or be a disguise, so words with one
are read both ways. Words without a look-alike sign or a doubled letter are left
alone, and so are numbers.

Restored words are scored by marks: word beginnings and whole words that tell
toxic texts from others. Marks are learned from labelled texts one at a time, the
one that explains most toxic texts not yet explained first, so that what merely
recurs in copies of one text is not picked. Signs that many toxic texts share which
are no copies of each other are marks as well. A mark's weight is the lower bound
of the share of toxic texts among those that show it; a text gets the weight of
its strongest mark.

NULL and empty texts get the score of texts without a mark. Without labels every
text scores 0. Rows with a NULL label are not learned from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.context_trees import BYTE_CLASS, count_contexts, train
from siteworks.llm.simhash import fingerprint
from siteworks.session import materialize

# Letters that a character is used for, and what may be left out.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
    "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
LEFT_OUT = set("*#%.-_~'")
SUBSTITUTION_BITS, OMISSION_BITS, WORD_BREAK_BITS = 1.0, 1.0, 4.0

_LETTERS = re.compile(r"[^\W\d_]+")
_SIGN = re.compile(r"[\d@$!|+€*#%._~\-]|([^\W\d_])\1\1")
_DOUBLED = re.compile(r"([^\W_]|[@$!|+€])\1")
_STRETCHED, _REPEATED = re.compile(r"(.)\1{2,}", re.S), re.compile(r"(.)\1+", re.S)
_GAP = r"[\s.,\-_*~/]"
_SPELLED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[@$!|+€])(?:{_GAP}++(?:[^\W_]|[@$!|+€])){{2,}}(?![^\W_])")
_GAPS = re.compile(f"{_GAP}+")
_EDGE = "\"'()[]{}<>,.;:?!*#%&$-_~…“”„«»¡¿"
_PLAIN_EDGE = "".join(c for c in _EDGE if c not in STANDS_FOR)
# Only the letters that no look-alike leaves open: those that share one are dropped, as are all that "*" may stand for.
_OPEN = {x for letters in STANDS_FOR.values() if len(letters) > 1 for x in letters}
_FIRM = str.maketrans({x: "" for x in _OPEN} | {c: "" if x[0] in _OPEN else x for c, x in STANDS_FOR.items()})

MARK_LENGTHS = (4, 5, 6, 7, 8)
MARK_WORDS = 3
SUPPORT, LEAST_SHARE = 4, 0.5
# A text without a mark scores no higher, however many toxic texts are left unexplained: only a mark speaks against a text.
MOST_UNMARKED = 0.25
# A sign is common when it shows in this part of the toxic texts, copies counted once, and hardly elsewhere.
COMMON_PART, COMMON_SHARE, COMMON_CLEAN = 0.02, 0.7, 0.02
COPY_BITS = 10
MEMO = 400_000


def restore(token: str, bits: np.ndarray, spelled: bool = False, doubled: bool = False) -> str:
    """The likeliest word behind a disguised token; several, separated by spaces, if ``spelled``.

    Three equal characters or more count as stretched, with ``doubled`` two as well.
    """
    steps: list[list[tuple[str, float]]] = []
    at = 0
    while at < len(token):
        run = (_REPEATED if doubled else _STRETCHED).match(token, at)
        char = token[at]
        at = run.end() if run else at + 1
        options = [(x, SUBSTITUTION_BITS) for x in STANDS_FOR.get(char, "")]
        if char.isalpha():
            options.append((char, 0.0))
        if run:
            options += [(x * 2, cost + OMISSION_BITS) for x, cost in options]
        if char in LEFT_OUT or not options:
            options.append(("", OMISSION_BITS))
        if spelled:
            options += [(" " + x, cost + WORD_BREAK_BITS) for x, cost in options if x]
        steps.append(options)
    # Cheapest way to each pair of last bytes: its cost, and its letters as a chain from the last to the first.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in [*steps, [(" ", 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        coded = [(letters, extra, BYTE_CLASS[list(letters.encode())].tolist() if letters else [])
                 for letters, extra in options]
        for (first, second), (cost, chain) in best.items():
            for letters, extra, classes in coded:
                a, b, total = first, second, cost + extra
                for c in classes:
                    total += bits.item(a << 12 | b << 6 | c)
                    a, b = b, c
                if (a, b) not in reached or total < reached[a, b][0]:
                    reached[a, b] = total, (letters, chain)
        best = reached
    chain, parts = min(best.values(), key=lambda way: way[0])[1], []
    while chain:
        letters, chain = chain
        parts.append(letters)
    return "".join(reversed(parts)).strip()


def firm_letters(word: str) -> str:
    """What all readings of a word have in common: its letters that can't be another's disguise, repeats once."""
    return _REPEATED.sub(r"\1", "".join(filter(str.isalpha, word.translate(_FIRM))))


def readings(word: str, bits: np.ndarray, spelled: bool = False) -> list[str]:
    """A disguised word restored with its doubled letters and, if it has any, without."""
    found = [restore(word, bits, spelled)] if spelled or _SIGN.search(word) else []
    return found + [restore(word, bits, spelled, doubled=True)] if _DOUBLED.search(word) else found


def restored_words(token: str, bits: np.ndarray, starts: tuple[str, ...] = ("",)) -> list[str]:
    """Words of one token: its letters as written, and what a disguise stands for.

    Signs at its edges are read as punctuation and as letters. Readings whose firm
    letters begin with none of ``starts`` are not worked out.
    """
    words = _LETTERS.findall(token)
    if words and (_SIGN.search(token) or _DOUBLED.search(token)):
        for core in {token.rstrip(_EDGE).lstrip("\"'([{<*#%&-_~.,"): 0, token.strip(_PLAIN_EDGE): 0}:
            if firm_letters(core).startswith(starts):
                words += readings(core, bits)
    return words


def spelled_words(text: str, bits: np.ndarray) -> list[str]:
    """Words written letter by letter."""
    return [word for run in set(_SPELLED.findall(text)) if _LETTERS.search(run)
            for reading in readings(_GAPS.sub("", run), bits, spelled=True) for word in reading.split()]


class _Words(dict):
    """Words of each token, worked out once for each different token."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def __missing__(self, token: str) -> list[str]:
        if len(self) > MEMO:
            self.clear()
        self[token] = words = restored_words(token, self.bits)
        return words


def _signs(word: str) -> Iterable[str]:
    yield f"{word}."
    for n in MARK_LENGTHS:
        if len(word) >= n:
            yield word[:n]


def signs_of(words: Iterable[str]) -> set[str]:
    """Signs of a text's different words, each with how many words show it at least: ``2 idio``."""
    count = Counter(sign for word in words for sign in _signs(word))
    return {f"{k} {sign}" for sign, n in count.items() for k in range(1, min(n, MARK_WORDS) + 1)}


@dataclass
class ToxicityModel:
    """Character language model, weight of each mark, and the score of a text without any."""

    bits: np.ndarray
    marks: dict[str, float]
    base: float


def lower_share(hits: int, total: int, z: float = 2.0) -> float:
    """Lower end of the Wilson interval of ``hits`` in ``total``."""
    share = hits / total
    middle = share + z * z / (2 * total)
    return (middle - z * sqrt(share * (1 - share) / total + z * z / (4 * total * total))) / (1 + z * z / total)


def copy_groups(prints: list[int]) -> list[int]:
    """For each SimHash fingerprint, the place of the first one that is close to it."""
    values = np.array(prints, np.uint64)
    return [int((np.bitwise_count(values ^ value) <= COPY_BITS).argmax()) for value in values]


def choose_marks(shown: list[list[str]], clean: dict[str, int], groups: list[int], support: int = SUPPORT,
                 least: float = LEAST_SHARE) -> tuple[dict[str, float], int]:
    """Marks that explain the toxic texts, and how many texts they leave unexplained.

    ``shown`` holds the signs of each toxic text, ``groups`` a number shared by its
    copies, ``clean`` how many other texts show a sign. Among equals the shorter sign wins, then the alphabet.
    """
    having: dict[str, set[int]] = {}
    for i, signs in enumerate(shown):
        for sign in signs:
            having.setdefault(sign, set()).add(i)
    weight = {s: lower_share(len(t), len(t) + clean.get(s, 0)) for s, t in having.items() if len(t) >= support}
    having = {s: set(having[s]) for s, w in weight.items() if w >= least}
    common = max(2 * support, COMMON_PART * len(set(groups)))
    spread = {s: len({groups[i] for i in t}) for s, t in having.items()}
    shared = {s: w for s, n in spread.items() if n >= common and clean.get(s, 0) <= COMMON_CLEAN * n
              and (w := lower_share(n, n + clean.get(s, 0))) >= COMMON_SHARE}
    marks, open_texts = {}, set(range(len(shown)))
    while having:
        sign = min(having, key=lambda s: (-len(having[s]) * weight[s], len(s), s))
        texts = having[sign]
        if len(texts) < support:
            break
        marks[sign] = weight[sign]
        open_texts -= texts
        done = set(texts)
        having = {s: left for s, t in having.items() if len(left := t - done) >= support}
    return shared | marks, len(open_texts)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn the language model from every text and the marks from labelled ones.

    ``labels`` has doc_id and toxic. At most about ``sample_rows`` labelled texts
    are learned from, drawn by a hash of their id; this bounds what reaches the
    driver. Repeated labels count as toxic if one of them says so.
    """
    _, tables = train(count_contexts(docs, "text"))
    bits = tables[0] if len(tables) else np.zeros(1 << 18, np.float32)
    labels = (labels.where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = sample_rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select("text", F.col("toxic").cast("long").alias("toxic")).distinct())

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, set[str]]]:
        words = _Words(bits)
        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or "").lower()
                found = {w for t in set(text.split()) for w in words[t]} | set(spelled_words(text, bits))
                yield text, signs_of(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for _, found in signs(batches):
            total.update(found)
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                              names=["sign", "n"])

    toxic = sample.where("toxic = 1")
    frequent = {r.sign: r.n for r in toxic.mapInArrow(count, "sign string, n long").groupBy("sign")
                .agg(F.sum("n").alias("n")).where(F.col("n") >= SUPPORT).toLocalIterator()}

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for _, found in signs(batches):
            total.update(found & frequent.keys())
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                              names=["sign", "n"])

    clean = {r.sign: r.n for r in sample.where("toxic = 0").mapInArrow(count_frequent, "sign string, n long")
             .groupBy("sign").agg(F.sum("n").alias("n")).toLocalIterator()}
    telling = {s for s, n in frequent.items() if lower_share(n, n + clean.get(s, 0)) >= LEAST_SHARE}

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, found in signs(batches):
            yield pa.record_batch([pa.array([sorted(found & telling)], pa.list_(pa.string())),
                                   pa.array([str(fingerprint(text))])], names=["signs", "print"])

    rows = list(toxic.mapInArrow(show, "signs array<string>, print string").toLocalIterator())
    shown = [row.signs for row in rows]
    marks, left = choose_marks(shown, clean, copy_groups([int(row["print"]) for row in rows]))
    return ToxicityModel(bits, marks, min(left / max(sample.count(), 1), MOST_UNMARKED))


def toxicity_of(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: text to its score between 0 and 1."""
    marked = {mark.partition(" ")[2] for mark in model.marks}
    starts = tuple({firm_letters(sign) for sign in marked})

    def telling(words: Iterable[str]) -> tuple[str, ...]:
        return tuple(w for w in words if not marked.isdisjoint(_signs(w)))

    class Telling(dict):
        def __missing__(self, token: str) -> tuple[str, ...]:
            if len(self) > MEMO:
                self.clear()
            self[token] = words = telling(restored_words(token, model.bits, starts))
            return words

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Telling()
        for column in texts:
            scores = []
            for text in column:
                text = (text.as_py() or "").lower()
                words = {w for found in map(memo.__getitem__, text.split()) if found for w in found}
                words.update(telling(spelled_words(text, model.bits)))
                scores.append(max((model.marks.get(s, 0.0) for s in signs_of(words)), default=0.0) or model.base)
            yield pa.array(scores, pa.float64())

    return score
