"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteworks.model import TOTAL

# Every Unicode white space and separator, plus the byte-order mark: what the
# service's trim removes, and what makes a text blank.
WHITE = r"[\s\p{Z}\x{FEFF}]"


def js_trim(c: Column) -> Column:
    """Trim every Unicode white space and separator from both ends."""
    return F.regexp_replace(c, rf"^{WHITE}+|{WHITE}+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space (NULL stays NULL)."""
    return F.regexp_replace(c, rf"{WHITE}+", "") == F.lit("")


@cache
def _accented_letters() -> tuple[str, str]:
    """Lower-case characters that decompose into one letter and marks, and those letters, in the same order."""
    accented, plain = [], []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = unicodedata.decomposition(char)
        if parts and not parts.startswith("<") and char == char.lower():
            letters = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
            if len(letters) == 1:
                accented.append(char)
                plain.append(letters[0])
    return "".join(accented), "".join(plain)


def plain_text(c: Column) -> Column:
    """Lower case without accents; outer white space removed, inner runs of it made one space."""
    letters = F.regexp_replace(F.translate(F.lower(c), *_accented_letters()), r"\p{M}+", "")
    # The service's own trim keeps U+0085, which is white space in Unicode all the same.
    return F.trim(F.regexp_replace(letters, rf"(?:{WHITE}|\x{{85}})+", " "))


@cache
def _folded_letters() -> tuple[str, str]:
    """Characters that differ from their simple case folding, and those foldings, in the same order."""
    folds = {}
    for char in map(chr, range(sys.maxunicode + 1)):
        folded = next((f for f in (char.casefold(), char.lower()) if len(f) == 1), char)
        if folded != char:
            folds[char] = folded
    return "".join(folds), "".join(folds.values())


# Characters that Unicode counts as white space.
SPACES = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def fold_case_and_spaces(c: Column) -> Column:
    """Simple Unicode case folding, and each white space made a plain space, in one pass over the text."""
    letters, folded = _folded_letters()
    return F.translate(c, letters + SPACES, folded + " " * len(SPACES))


def newest_first(c: str | Column) -> Column:
    """Descending order with NULL first, as the tracking service's database sorts."""
    return F.col(c).desc_nulls_first() if isinstance(c, str) else c.desc_nulls_first()


def oldest_first(c: str | Column) -> Column:
    """Ascending order with NULL last."""
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c.asc_nulls_last()


def sum_or_zero(c: Column) -> Column:
    """Sum where NULL amounts add 0 and an empty group gives 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def percent_half_away(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals, exactly.

    Works in whole hundredths of a percent on integers, so no intermediate
    quotient is rounded first: with U and A in cents,
    ``round(10000 U / A) = sign(U) * floor((20000 |U| + A) / (2 A))``.
    The result is 0 when ``whole <= 0``.
    """
    u = (part * 100).cast("decimal(38,0)")
    a = (whole * 100).cast("decimal(38,0)")
    num = F.abs(u) * 20000 + a
    den = a * 2
    quotient = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    hundredths = F.when(u < 0, -quotient).otherwise(quotient)
    return F.when(whole > 0, (hundredths / 100).cast(TOTAL)).otherwise(F.lit(0).cast(TOTAL))


def distinct_by(df: DataFrame, key: str | list[str], *cols: str) -> DataFrame:
    """One row per key of a table whose rows sharing that key are identical copies.

    The projection to the key and ``cols`` comes first, so only the needed
    columns are shuffled. Because copies are identical, a plain ``distinct`` of
    the projection keeps exactly one row per key; it plans as a hash aggregate
    with map-side partial de-duplication (``dropDuplicates`` on a key would
    keep ``first`` values of text columns and fall back to a sort-based
    aggregate).
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = list(dict.fromkeys(keys + list(cols))) if cols else df.columns
    return df.select(*wanted).distinct()


SALTS = 64


def first_rows(df: DataFrame, n: int, order: list[Column], keys: list[str] | None = None) -> DataFrame:
    """Candidates for the first ``n`` different rows of each group of ``keys`` (of all rows if None).

    Rows are ranked in ``SALTS`` random parts of each group, equal rows sharing a
    rank, so every map task drops all but its first ``n`` before the shuffle and
    no group or often repeated row meets in one task. The few rows that remain
    are different from each other and hold every row wanted.
    """
    part = Window.partitionBy(*(keys or []), "_salt").orderBy(*order)
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    return salted.withColumn("_place", F.dense_rank().over(part)).where(F.col("_place") <= n).select(*df.columns).distinct()


def empty_like(df: DataFrame) -> DataFrame:
    """A typed empty frame with the schema of ``df``."""
    return df.where(F.lit(False))


def restrict(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids``: all rows for None, an ``isin``
    filter (pushed to the scan) for a list, a left semi join for a DataFrame
    whose first column holds the keys.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("_key")).distinct()
        return df.join(keys, df[column] == keys["_key"], "left_semi")
    return df.where(F.col(column).isin(list(ids)))


NULL_BUCKETS = 4096


def left_join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, with NULL keys spread out.

    A left outer join keeps rows whose key is NULL, and a shuffled join would
    send them all to the partition of the NULL key. Here the join also compares
    a spreading column: a hash bucket of the row for NULL keys, 0 otherwise (and
    0 on the right). NULL-key rows then hash over many partitions and still
    never match. The output has the columns of ``left`` followed by those of
    ``right`` (without ``right_key`` when it has the same name as ``left_key``).
    """
    hashable = [f.name for f in left.schema.fields if not isinstance(f.dataType, (T.VariantType, T.MapType))]
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in hashable]), F.lit(NULL_BUCKETS))
    lft = left.withColumn("_js", F.when(F.col(left_key).isNull(), spread).otherwise(F.lit(0).cast("bigint")))
    # Always 0, but computed from the key: a literal (or a NULL test the
    # optimizer can decide from the join's non-NULL constraint) would be folded
    # into the join condition, and the shuffle would hash on the key alone again.
    rgt = right.withColumn("_rjs", F.pmod(F.xxhash64(F.col(right_key)), F.lit(1)))
    joined = lft.join(rgt, (lft[left_key] == rgt[right_key]) & (lft["_js"] == rgt["_rjs"]), "left")
    keep_right = [c for c in right.columns if not (c == right_key and right_key == left_key)]
    return joined.select(*[lft[c] for c in left.columns], *[rgt[c] for c in keep_right])


def one_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Put the columns of single-row frames (global aggregates) side by side.

    ``first`` gives the row; each other frame is added as a scalar subquery, so
    no join of any kind is planned.
    """
    packed = [
        df.select(F.struct(*[F.col(c) for c in df.columns]).alias("v")).scalar().alias(f"_part{i}")
        for i, df in enumerate(others)
    ]
    row = first.select("*", *packed)
    return row.select(
        *first.columns,
        *[F.col(f"_part{i}")[c].alias(c) for i, df in enumerate(others) for c in df.columns],
    )
