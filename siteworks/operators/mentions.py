"""Names mentioned in free texts, all names searched for at once.

A name occurs in a text as the same run of words and signs. Each name is filed under
one pair of neighbouring words, the one that the fewest names share. Where a text has
such a pair, it is cut out as long as the names filed there are, and the cut is looked
up among the names. However many names share a pair, a place in a text is looked up
once for each length they have, so no text is compared with one name after another.
Most pairs in texts have no name filed under them. A small map tells, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import fold_case_and_spaces
from siteworks.session import materialize

# What may not stand directly before or after a name: letters, combining marks and digits.
WORD = r"\p{L}\p{M}\p{Nd}"
# A whole word, or a single sign between words, with one of the spaces before it.
PART = rf" *?( ?(?:[{WORD}]+|[^{WORD} ]))"
# Rows of 64 bits in the map of the filed pairs. It takes at most some 10 MB, however many names there are.
MAP_ROWS = 1 << 18


def _parts(text: Column) -> Column:
    """The parts of a text; joined, they give it back with white space and case made even."""
    return F.regexp_extract_all(fold_case_and_spaces(text), F.lit(PART), 1)


def _keys(rows: DataFrame, *cols: str) -> DataFrame:
    """A row for each of the ``parties`` of a row: its place ``ici``, and hashes of it with the next part and of it alone.

    ``paire`` is NULL for the last part.
    """
    after = F.get("parties", F.col("ici") + 1)
    return rows.select(*cols, "parties", F.posexplode("parties").alias("ici", "_part")).select(
        *cols, "ici", F.when(after.isNotNull(), F.xxhash64(F.ltrim("_part"), after)).alias("paire"), F.xxhash64(F.ltrim("_part")).alias("seule"))


def _filed(names: DataFrame) -> DataFrame:
    """The pairs to look for, each with its place in the names filed under it and their lengths.

    A name has the rarest of its pairs; a name of one part has that part.
    """
    own = F.when(F.col("taille") > 1, F.col("paire")).otherwise(F.col("seule"))
    filed = _keys(names.select("cherche", "parties", F.size("parties").alias("taille")).distinct(), "cherche", "taille").select(
        "cherche", "taille", F.col("ici").alias("place"), own.alias("paire")).where("paire is not null")
    shared = filed.groupBy("paire").agg(F.count(F.lit(1)).alias("noms"))
    rarest = filed.join(shared, "paire").groupBy("cherche", "taille").agg(F.min(F.struct("noms", "paire", "place")).alias("rare"))
    return rarest.select("rare.paire", "rare.place", "taille").distinct()


def _likely(held: DataFrame, filed: DataFrame) -> DataFrame:
    """``held`` without most of the rows whose ``paire`` is not in ``filed``.

    Each filed pair, which is a hash, sets one bit of the map. A pair may share its bit with
    another one, so some rows stay that match nothing, but none that matches is dropped.
    """
    row, bit = F.pmod(F.shiftright("paire", 6), F.lit(MAP_ROWS)), F.pmod("paire", F.lit(64)).cast("int")
    bits = filed.groupBy(row.alias("_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    return held.join(F.broadcast(bits), (row == F.col("_row")) & (F.getbit("_bits", bit) == 1)).select(*held.columns)


def name_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Every entity whose name occurs in a text.

    ``texts`` has (origine, origine_id, texte), one row per text, and ``names`` has
    (entite, entite_id, nom). White space counts as one space and case is ignored;
    accents matter. A name inside a longer word or number is no mention. Blank and NULL
    names are never mentioned, NULL texts mention nothing, and namesakes each get a row.
    The parts of the texts and the filed pairs are staged, so call this within ``staging``.
    """
    texts = materialize(texts.select("origine", "origine_id", _parts(F.col("texte")).alias("parties")))
    names = names.select("entite", "entite_id", _parts(F.col("nom")).alias("parties")).where(F.size("parties") > 0).withColumn(
        "cherche", F.ltrim(F.array_join("parties", "")))
    filed, places = materialize(_filed(names)), _keys(texts, "origine", "origine_id")
    held = places.select("origine", "origine_id", "ici", "paire").where("paire is not null")
    if not names.where(F.size("parties") == 1).isEmpty():
        held = held.unionByName(places.select("origine", "origine_id", "ici", F.col("seule").alias("paire")))
    cuts = _likely(held, filed).join(filed, "paire").select("origine", "origine_id", (F.col("ici") - F.col("place")).alias("debut"), "taille")
    first, end = F.col("debut"), F.col("debut") + F.col("taille")
    # A word that touches the cut makes it a part of something longer.
    joined = (~F.startswith(F.get("parties", first), F.lit(" ")) & F.regexp_like(F.get("parties", first - 1), F.lit(rf"[{WORD}]$"))
              ) | F.regexp_like(F.get("parties", end), F.lit(rf"^[{WORD}]"))
    # The id comes first in the join, as rows sort faster by a number that differs than by a word that seldom does.
    found = cuts.join(texts, ["origine_id", "origine"]).where((first >= 0) & ~F.coalesce(joined, F.lit(False))).select(
        "origine", "origine_id", F.ltrim(F.array_join(F.slice("parties", first + 1, F.col("taille")), "")).alias("cherche"))
    return found.distinct().join(names, "cherche").select("origine", "origine_id", "entite", "entite_id")
