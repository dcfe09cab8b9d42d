"""Licence notices in texts, found by one automaton of all their wordings.

The suffix automaton of the known notices knows every run of words that occurs in
any of them. A text is streamed through it once; at each word it gives the longest
run ending there that some notice contains. Runs that cannot be extended are laid
against each notice that has them, and those that follow one another in both the
text and the notice are chained into a span. A notice that is covered far enough
gives its label. Phrases that name a licence are part of the same automaton.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. NULL and empty texts have no words and no label.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from siteworks.llm import utf8
from siteworks.llm.license_templates import NOTICES, PHRASES

COVERED = 0.85
GAP = 10

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class NoticeAutomaton:
    """Suffix automaton over the words of all notices and phrases.

    Notices are told apart by separators that no text contains, so a run never
    reaches over the end of one. ``ends`` lists where in the notices a state's
    runs end.
    """

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        wordings = [(label, words_of(text.encode())) for label, text in [*notices, *((v, k) for k, v in phrases.items())]]
        self.labels = [label for label, _ in wordings]
        self.lengths = [len(words) for _, words in wordings]
        self.ids = {w: i + 1 for i, w in enumerate(sorted({w for _, words in wordings for w in words}))}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        last = 0
        for n, (_, words) in enumerate(wordings):
            for at, word in enumerate(words):
                last = self._extend(last, self.ids[word], (n, at + 1))
            last = self._extend(last, -n - 1, None)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]
        # Phrases that end wherever a state's longest run does.
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.link]
        for label, words in wordings[len(notices):]:
            whole = 0
            for word in words:
                whole = self.steps[whole][self.ids[word]]
            for state in range(1, len(self.link)):
                above = state
                while above > 0 and above != whole:
                    above = self.link[above]
                if above == whole:
                    self.phrases[state].append((label, len(words)))
        # Pairs of words that follow each other in a notice; runs of one word are not looked at.
        size = len(self.ids) + 1
        self.pairs = np.zeros(size * size, bool)
        for _, words in wordings:
            for a, b in zip(words, words[1:]):
                self.pairs[self.ids[a] * size + self.ids[b]] = True

    def _extend(self, last: int, word: int, end: tuple[int, int] | None) -> int:
        new = self._add(self.length[last] + 1, {}, [end] if end else [])
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
            return new
        target = self.steps[state][word]
        if self.length[target] > self.length[state] + 1:
            twin = self._add(self.length[state] + 1, dict(self.steps[target]), [])
            self.link[twin], self.link[target] = self.link[target], twin
            while state >= 0 and self.steps[state].get(word) == target:
                self.steps[state][word] = twin
                state = self.link[state]
            target = twin
        self.link[new] = target
        return new

    def _add(self, length: int, steps: dict[int, int], ends: list[tuple[int, int]]) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.ends.append(ends)
        self.link.append(0)
        return len(self.length) - 1

    def stream(self, words: list[bytes]) -> tuple[list[tuple[str, int]], dict[int, list[tuple[int, int, int]]]]:
        """Phrases (label, first word), and by notice the runs (start in text, start in notice, length).

        Only runs of two words or more that the next word does not extend are listed.
        """
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int64, len(words))
        paired = np.concatenate([[False], self.pairs[ids[:-1] * (len(self.ids) + 1) + ids[1:]], [False]])
        phrases: list[tuple[str, int]] = []
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for low, high in np.flatnonzero(paired[1:] != paired[:-1]).reshape(-1, 2).tolist():
            state = size = 0
            for at, word in enumerate([*ids[low:high + 1].tolist(), 0], low):
                if word not in self.steps[state]:
                    if size > 1:
                        for notice, end in self.ends[state]:
                            runs.setdefault(notice, []).append((at - size, end - size, size))
                    while state and word not in self.steps[state]:
                        state = self.link[state]
                    size = self.length[state]
                state = self.steps[state].get(word, 0)
                size = size + 1 if state else 0
                phrases += [(label, at + 1 - n) for label, n in self.phrases[state] if size >= n]
        return phrases, runs


def _chain(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """Most notice words covered by runs in order, at most ``GAP`` text words apart: (words, start, end)."""
    best = (0, 0, 0)
    chains: list[tuple[int, int, int, int]] = []  # text end, notice end, covered, start
    for start, at, size in sorted(runs):
        covered, first = size, start
        for end, notice_end, words, chain_start in reversed(chains):
            if end < start - GAP - size:
                break
            skip = max(end - start, notice_end - at, 0)
            if start - end <= GAP and skip < size and words + size - skip > covered:
                covered, first = words + size - skip, chain_start
        chains.append((start + size, at + size, covered, first))
        best = max(best, (covered, first, start + size), key=lambda x: (x[0], -x[1]))
    return best


def scan(words: list[bytes], automaton: NoticeAutomaton) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
    """Phrases (label, first word), and notices (label, first word, word after the last, share covered)."""
    phrases, runs = automaton.stream(words)
    spans = []
    for notice, found in runs.items():
        if sum(size for _, _, size in found) >= COVERED * automaton.lengths[notice]:
            covered, start, end = _chain(found)
            if covered >= COVERED * automaton.lengths[notice]:
                spans.append((automaton.labels[notice], start, end, covered / automaton.lengths[notice]))
    return phrases, sorted(spans)


RESULT = ("struct<n_words:long,phrases:array<struct<label:string,first_word:long>>,"
          "notices:array<struct<label:string,first_word:long,end_word:long,covered:double>>>")


def find_licenses() -> Callable[[Column], Column]:
    """A column function: text to its word count, licence phrases and licence notices."""
    automaton = NoticeAutomaton(NOTICES, PHRASES)

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        data, offsets = utf8.flat(texts)
        rows = []
        for low, high in zip(offsets, offsets[1:]):
            words = words_of(data[low:high].tobytes())
            phrases, spans = scan(words, automaton)
            rows.append({"n_words": len(words),
                         "phrases": [{"label": a, "first_word": b} for a, b in phrases],
                         "notices": [{"label": a, "first_word": b, "end_word": c, "covered": d} for a, b, c, d in spans]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                            ("end_word", pa.int64()), ("covered", pa.float64())])))]))

    return find
