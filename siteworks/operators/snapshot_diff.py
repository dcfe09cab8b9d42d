"""What changed between two snapshots of a table, and which rules the changes break.

Both snapshots are first reduced to one sum of row hashes for each short range of ids.
Only rows of ranges whose sums differ are shuffled and compared, so two large snapshots
that differ in few places cost little more than reading them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.model import REFERENCES, REQUIRED
from siteworks.session import materialize
from siteworks.sources.tables import Tables

# Ids share a range when they agree in all but this many low bits.
RANGE_BITS = 10


def _range(key: str) -> Column:
    return F.shiftright(key, RANGE_BITS)


def differing_ranges(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """The ranges of ids whose rows are not the same in both snapshots (column ``plage``).

    Hashes of the old rows are added and those of the new ones taken away, in two halves
    so that no sum overflows. Repeated rows count as often as they occur.
    """
    def hashed(df: DataFrame, sign: int) -> DataFrame:
        # NULL leaves a hash as it is, so the places of NULLs are hashed as well.
        row = F.xxhash64(*old.columns, *[F.isnull(c) for c in old.columns])
        return df.select(_range(key).alias("plage"), F.lit(sign).cast("long").alias("n"), row.alias("h")).select(
            "plage", "n", (F.shiftright("h", 32) * F.col("n")).alias("haut"),
            (F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)) * F.col("n")).alias("bas"))

    sums = hashed(old, 1).unionByName(hashed(new, -1)).groupBy("plage").agg(*[F.sum(c).alias(c) for c in ("n", "haut", "bas")])
    return sums.where("n <> 0 or haut <> 0 or bas <> 0").select("plage")


def changed_rows(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows that differ, as (key, ``ancien``, ``nouveau``): the row's values in each snapshot, NULL where it is absent.

    Rows sharing a key within a snapshot must be copies and count as one.
    """
    values = F.struct(*[c for c in old.columns if c != key])

    def side(df: DataFrame, name: str, other: str) -> DataFrame:
        row = df.select(key, values.alias(name))
        return row.withColumn(other, F.lit(None).cast(row.schema[name].dataType)).select(key, "ancien", "nouveau")

    both = side(old, "ancien", "nouveau").unionByName(side(new, "nouveau", "ancien"))
    both = both.withColumn("plage", _range(key)).join(differing_ranges(old, new, key), "plage", "left_semi")
    met = both.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("ancien", "nouveau")])
    return met.where(~F.col("ancien").eqNullSafe(F.col("nouveau")))


def _dangling(changed: DataFrame, t: Tables, table: str) -> DataFrame:
    """References of changed rows that name no row, as (id, colonne, ``neuf``: in the new snapshot)."""
    columns = [(c, target) for (source, c), target in REFERENCES.items() if source == table]
    refs = changed.select("id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("colonne"), F.lit(target).alias("cible"), F.col(f"{side}.{c}").alias("ref"),
                 F.lit(side == "nouveau").alias("neuf"))
        for c, target in columns for side in ("ancien", "nouveau")]))).where("ref is not null")
    known = reduce(DataFrame.unionByName, [t.get(target).select(F.lit(target).alias("cible"), F.col("id").alias("ref"))
                                           for target in sorted({target for _, target in columns})])
    lost = refs.select("cible", "ref").distinct().join(known, ["cible", "ref"], "left_anti")
    return refs.join(lost, ["cible", "ref"], "left_semi").select("id", "colonne", "neuf")


def compare_snapshots(old: DataFrame, new: DataFrame, t: Tables, table: str) -> DataFrame:
    """Added, removed and changed rows between two snapshots of ``table``, with the faults they bring.

    ``changement`` is 'ajout', 'retrait' or 'modification'; ``colonnes`` lists the columns
    of a changed row that differ, NULL being equal to NULL. ``fautes`` lists the columns
    that are missing though required, or name no row of ``t``, in the new snapshot and were
    sound under the same id in the old one. Changes are staged: call this within ``staging``.
    """
    changed = materialize(changed_rows(old, new))
    columns = sorted(c for c in old.columns if c != "id")
    added, removed = F.col("ancien").isNull(), F.col("nouveau").isNull()

    def listed(hits: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*[F.when(hit, F.lit(c)) for c, hit in hits.items()]))

    differing = listed({c: ~F.col(f"ancien.{c}").eqNullSafe(F.col(f"nouveau.{c}")) for c in columns})
    lost = _dangling(changed, t, table).groupBy("id").agg(*[
        F.collect_set(F.when(F.col("neuf") == neuf, F.col("colonne"))).alias(name)
        for name, neuf in (("perdues", True), ("deja_perdues", False))])
    none = F.array().cast("array<string>")

    def missing(side: str) -> Column:
        row = F.col(side)
        return F.when(row.isNotNull(), listed({c: row[c].isNull() for c in REQUIRED.get(table, ())})).otherwise(none)

    now = F.array_union(missing("nouveau"), F.coalesce("perdues", none))
    before = F.array_union(missing("ancien"), F.coalesce("deja_perdues", none))
    return changed.join(lost, "id", "left").select(
        "id", F.when(added, "ajout").when(removed, "retrait").otherwise("modification").alias("changement"),
        F.when(added | removed, none).otherwise(differing).alias("colonnes"),
        F.array_sort(F.array_except(now, before)).alias("fautes"))
