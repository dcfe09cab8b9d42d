"""Constraint report over the tracking tables.

Every declared or assumed rule is checked for all rows at once: required
columns, text lengths, allowed values, repeated keys and dangling references.

One count over all tables tells, for every id, how many rows hold it and whether
any row refers to it; repeated keys and dangling references both follow from it.
The rows behind dangling references are then looked up by those ids, which are few
in sound data. Rules of single rows are checked in one scan of each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.model import ALLOWED, MAX_LENGTH, REFERENCES, REQUIRED, SCHEMAS
from siteworks.session import materialize
from siteworks.sources.tables import Tables

LINK_TABLE = "etape_intervenants"


def _keys(table: str) -> tuple[Column, Column]:
    if table == LINK_TABLE:
        return F.col("etape_id").alias("id"), F.col("intervenant_id").alias("id2")
    return F.col("id").alias("id"), F.lit(None).cast("bigint").alias("id2")


def _references(table: str) -> list[tuple[str, str]]:
    return [(col, target) for (source, col), target in REFERENCES.items() if source == table]


def _ids(df: DataFrame, table: str) -> DataFrame:
    """Every id that the rows of ``table`` hold (``held`` 1) or refer to (``held`` 0)."""
    ids = [F.struct(F.lit(table).alias("table"), *_keys(table), F.lit(1).alias("held"))]
    ids += [F.struct(F.lit(target).alias("table"), F.col(col).alias("id"), F.lit(None).cast("bigint").alias("id2"),
                     F.lit(0).alias("held")) for col, target in _references(table)]
    return df.select(F.inline(F.array(*ids))).where("held = 1 or id is not null")


def _broken_rules(df: DataFrame, table: str) -> DataFrame:
    """One row for each rule that a row of ``table`` breaks by itself."""
    rules = [(F.col(c).isNull(), "requis", c) for c in REQUIRED.get(table, ())]
    rules += [(F.length(c) > n, "longueur", c) for c, n in MAX_LENGTH.get(table, {}).items()]
    rules += [(~F.col(c).isin(*v), "valeur", c) for c, v in ALLOWED.get(table, {}).items()]
    hits = F.array(*[F.when(cond, F.struct(F.lit(regle).alias("regle"), F.lit(col).alias("colonne")))
                     for cond, regle, col in rules])
    return df.select(F.lit(table).alias("table"), *_keys(table), F.inline(F.array_compact(hits)))


def _referring(df: DataFrame, table: str) -> DataFrame:
    """The references of ``table``: its row, the column, and the ``target`` table and id (``ref``) named."""
    refs = F.array(*[F.struct(F.lit("reference").alias("regle"), F.lit(col).alias("colonne"),
                              F.lit(target).alias("target"), F.col(col).alias("ref")) for col, target in _references(table)])
    return df.select(F.lit(table).alias("table"), *_keys(table), F.inline(refs))


def validate_constraints(t: Tables) -> DataFrame:
    """Every row that breaks a rule: requis, longueur, valeur, doublon or reference.

    NULL passes value and reference rules. One row per (table, id, id2, rule, column).
    """
    names = [name for name in SCHEMAS if name != "api_requests"]
    ids = reduce(DataFrame.unionByName, [_ids(t.get(name), name) for name in names])
    odd = materialize(ids.groupBy("table", "id", "id2").agg(F.sum("held").alias("rows")).where("rows <> 1"))
    repeated = odd.where("rows > 1").select("table", "id", "id2", F.lit("doublon").alias("regle"), F.lit("id").alias("colonne"))
    dangling = odd.where("rows = 0").select(F.col("table").alias("target"), F.col("id").alias("ref"))
    report = ["table", "id", "id2", "regle", "colonne"]
    broken = [_broken_rules(t.get(n), n) for n in names if n in REQUIRED or n in MAX_LENGTH or n in ALLOWED]
    referring = reduce(DataFrame.unionByName, [_referring(t.get(n), n) for n in names if _references(n)])
    lost = referring.join(dangling, ["target", "ref"]).select(*report)
    return reduce(DataFrame.unionByName, [*broken, lost, repeated]).distinct()
