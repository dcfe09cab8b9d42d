"""Language identification by code length under one context tree for each language.

A document gets the language whose tree needs the fewest bits for its whole
text. The score is that language's share of belief when every language is
equally likely beforehand.

NULL and texts without a letter give ``und`` with score 0. Ties go to the
language that sorts first. Without any labelled text every answer is ``und``.

The share only compares the learned languages: text in another one still gets the
least bad of them. Whether a text is in a learned language at all shows in its bits
per letter, which in foreign text lie far above those of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm import utf8
from siteworks.llm.context_trees import (BYTE_CLASS, CLASSES, CONTEXTS, code_lengths, context_codes, count_contexts,
                                         count_tables, unseen_code_lengths)

UNKNOWN = "und"
# Bits per letter that a text may lie above its language's mean, and standard errors
# on top, which widen the limit for short texts.
EXCESS_BITS, EXCESS_ERRORS = 1.0, 4.0
_LETTER = np.arange(CONTEXTS) % CLASSES > 0


@dataclass
class LanguageModel:
    """Languages, the code lengths of their trees, and mean and deviation of the bits per letter, one row each."""

    languages: list[str]
    bits: np.ndarray
    typical: np.ndarray


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the contexts of every labelled text and freeze one tree for each language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    languages, counts = count_tables(count_contexts(labelled, text_col, F.col(lang_col)))
    bits = np.array([code_lengths(table) for table in counts], np.float32).reshape(-1, CONTEXTS)
    typical = np.zeros((len(languages), 2))
    for i, table in enumerate(counts):
        cost = np.minimum(unseen_code_lengths(table), np.delete(bits, i, 0).min(0, initial=np.inf))
        letters = max(table[_LETTER].sum(), 1)
        mean = table @ cost / letters
        typical[i] = mean, np.sqrt(max(table @ cost ** 2 / letters - mean ** 2, 0))
    return LanguageModel(languages, bits, typical)


def classify(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of an Arrow column."""
    data, offsets = utf8.flat(column)
    n = len(column)
    bits = np.zeros((len(model.languages), n))
    letters = np.zeros(n)
    for low, high in utf8.segments(offsets):
        codes = context_codes(data, offsets, low, high)
        plain = BYTE_CLASS[data[low:high]]
        utf8.sum_by_row((plain > 0) & (plain < 27), offsets, low, letters)
        for i, table in enumerate(model.bits):
            utf8.sum_by_row(table[codes], offsets, low, bits[i])
    for i in np.flatnonzero(letters == 0):
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
        letters[i] = any(c.isalpha() for c in text)
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n)
    best = bits.argmin(0)
    share = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
    known = letters > 0
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
    return names, np.where(known, share, 0.0)


def language_of(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: text to struct(lang_pred, score)."""
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = classify(column, model)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return predict


def is_familiar(column: pa.Array, names: list[str], model: LanguageModel) -> np.ndarray:
    """Whether each text costs about as many bits per letter as labelled texts of the language in ``names``.

    Each byte counts with the tree that suits it best, so texts that mix learned
    languages pass. Words with digits, such as keys and addresses, do not count.
    """
    data, offsets = utf8.flat(pc.replace_substring_regex(column, r"\S*[0-9]\S*", " "))
    bits, letters = np.zeros(len(column)), np.zeros(len(column))
    cheapest = model.bits.min(0, initial=np.inf)
    for low, high in utf8.segments(offsets):
        codes = context_codes(data, offsets, low, high)
        utf8.sum_by_row(cheapest[codes], offsets, low, bits)
        utf8.sum_by_row(_LETTER[codes], offsets, low, letters)
    typical = dict(zip(model.languages, model.typical))
    mean, deviation = np.array([typical.get(name, (0.0, 0.0)) for name in names]).reshape(-1, 2).T
    return bits <= letters * (mean + EXCESS_BITS) + EXCESS_ERRORS * deviation * np.sqrt(letters) + (letters == 0) * bits


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, with all their columns.

    Rejected are texts without a letter, those whose best language holds less than
    ``min_score`` of the belief, and those that are foreign to all languages.
    """
    @F.arrow_udf("boolean")
    def known(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = classify(column, model)
            yield pa.array((np.array(names) != UNKNOWN) & (scores >= min_score) & is_familiar(column, names, model))

    return docs.where(known(F.col(text_col)))
