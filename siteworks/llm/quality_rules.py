"""Text quality rules judged by document and by host, in plain SQL expressions.

Each document is measured and held against the base rules and two rules on its
make-up. Failures are then counted for each host. A small host's failure rate
says little, so it is pulled towards the rate of all hosts: the hosts' rates give
a beta distribution (method of moments) whose two parameters act as failures and
passes that every host starts with. Documents of a host whose adjusted rate is
too high are dropped together with those that fail the base rules.

NULL and empty texts have no words and fail. Documents without a host count as
one host of their own. Repeated rows are judged like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.session import materialize

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOL_SHARE = 0.3
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_HOST_FAILURE_RATE = 0.5


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, as struct ``doc``, and what was counted in each text.

    Repeated words are those inside a window of three words that occurs twice or
    more in the text. Windows are sorted by hash within the row, so a text of n
    words costs n log n and no shuffle.
    """
    rest = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split = docs.select(
        F.struct(*rest).alias("doc"), words.alias("words"), lines.alias("lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    last = F.size("words") - 2
    window = F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        F.xxhash64(F.get("words", i - 1), F.get("words", i), F.get("words", i + 1)).alias("hash"), i.alias("at"))))
    counted = split.select(
        "doc", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_sort(F.coalesce(window, F.array().cast("array<struct<hash:bigint,at:int>>"))).alias("windows"))
    again = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"])
                     | (w["hash"] == F.get("windows", i + 1)["hash"]))
    covered = F.flatten(F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return counted.select("doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                          F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))


def fails_base() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def fails_any() -> Column:
    """The base rules, too many symbols, or too many repeated lines."""
    return (fails_base() | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """(host, failure_rate, host_kept) from documents with ``host`` and ``failed``."""
    hosts = materialize(measured.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad")))
    moments = hosts.agg(F.avg(F.col("bad") / F.col("n")).alias("mean"), F.var_pop(F.col("bad") / F.col("n")).alias("spread"))
    # One failure and one pass in all where rates don't differ enough to tell.
    weight = F.greatest(F.lit(2.0), F.coalesce(
        F.try_divide(F.col("mean") * (1 - F.col("mean")), "spread") - 1, F.lit(2.0)))
    prior = moments.select(F.struct(F.col("mean").alias("mean"), weight.alias("weight")).alias("prior"))
    rate = ((F.col("bad") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("n") + F.col("prior.weight")))
    return (hosts.withColumn("prior", prior.scalar()).select("host", rate.alias("failure_rate"))
            .withColumn("host_kept", F.col("failure_rate") <= MAX_HOST_FAILURE_RATE))


def judge(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Struct ``doc`` (all columns but the text), the counts, ``base_failed``, ``failure_rate`` and ``kept``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = materialize(measure(docs, text_col).select(
        "doc", *counts, F.coalesce(F.col("doc")[host_col].cast("string"), F.lit("")).alias("host"),
        fails_base().alias("base_failed"), fails_any().alias("failed")))
    return (measured.join(materialize(host_verdicts(measured)), "host")
            .select("doc", *counts, "base_failed", "failure_rate",
                    (~F.col("base_failed") & F.col("host_kept")).alias("kept")))
