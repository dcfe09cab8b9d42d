"""Contractors: their workload over time, and people entered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import plain_text
from siteworks.operators.changes import ChangeSet
from siteworks.operators.components import connected_components
from siteworks.session import materialize
from siteworks.sources.tables import Tables


def crew_calendar(t: Tables) -> DataFrame:
    """For each contractor, the runs of days with the same number of stages and projects that need them.

    Only days on which a number changes are kept, never one row for every day.
    Starts and ends are added up by day first, so a contractor has at most one row
    for each day of the calendar, however many stages they work on.
    """
    stages = t.etapes.where("date_debut <= date_fin").select(
        F.col("id").alias("etape_id"), "chantier_id", "date_debut", "date_fin")
    known = t.intervenants.select(F.col("id").alias("intervenant_id"))
    links = t.etape_intervenants.distinct().join(stages, "etape_id").join(known, "intervenant_id", "left_semi")
    ends = F.array(F.struct(F.col("date_debut").alias("du"), F.lit(1).alias("n")),
                   F.struct(F.date_add("date_fin", 1).alias("du"), F.lit(-1).alias("n")))
    by_project = (links.select("intervenant_id", "chantier_id", F.explode(ends).alias("end"))
                  .groupBy("intervenant_id", "chantier_id", F.col("end.du").alias("du")).agg(F.sum("end.n").alias("stages")))
    in_project = Window.partitionBy("intervenant_id", "chantier_id").orderBy("du")
    now = F.sum("stages").over(in_project)
    projects = F.when(F.col("chantier_id").isNotNull(), (now > 0).cast("int") - (now - F.col("stages") > 0).cast("int"))
    changes = (by_project.withColumn("projects", projects).groupBy("intervenant_id", "du")
               .agg(F.sum("stages").alias("stages"), F.coalesce(F.sum("projects"), F.lit(0)).alias("projects"))
               .where("stages <> 0 or projects <> 0"))
    in_time = Window.partitionBy("intervenant_id").orderBy("du")
    return changes.select(
        "intervenant_id", "du", F.date_sub(F.lead("du").over(in_time), 1).alias("au"),
        F.sum("stages").over(in_time).alias("nb_etapes"), F.sum("projects").over(in_time).alias("nb_chantiers"),
    ).where("nb_etapes > 0")


def merge_contractors(t: Tables) -> ChangeSet:
    """Give every contractor the lowest id of their person, and move crew links there.

    Entries are one person when both names agree and so does an email, telephone or
    company, directly or through further entries. Case, accents and extra spaces do
    not count. Each entry is linked to the lowest id that shares a detail with it, so
    no pairs are listed within a group.
    """
    names = [plain_text(F.col(c)).alias(c) for c in ("nom", "prenom")]
    details = F.array(*[F.struct(F.lit(c).alias("kind"), plain_text(F.col(c)).alias("value"))
                        for c in ("email", "telephone", "entreprise")])
    marks = t.intervenants.select("id", *names, F.explode(details).alias("detail")).select(
        "id", "nom", "prenom", "detail.*").where("value <> '' and nom is not null and prenom is not null")
    shared = ["nom", "prenom", "kind", "value"]
    lowest = marks.groupBy(*shared).agg(F.min("id").alias("b"), F.max("id").alias("_last")).where("b < _last")
    person = connected_components(marks.join(lowest, shared).select(F.col("id").alias("a"), "b"))
    kept = materialize(t.intervenants.select("id").join(person, F.col("id") == F.col("node"), "left")
                       .select("id", F.coalesce("root", "id").alias("id_retenu")))
    sizes = kept.groupBy("id_retenu").agg(F.count("*").alias("nb_fiches"))
    result = kept.join(sizes, "id_retenu").select("id", "id_retenu", "nb_fiches")
    people = t.intervenants.join(kept.where("id = id_retenu").select("id"), "id", "left_semi")
    moved = t.etape_intervenants.join(kept.withColumnRenamed("id", "intervenant_id"), "intervenant_id", "left")
    links = moved.select("etape_id", F.coalesce("id_retenu", "intervenant_id").alias("intervenant_id")).distinct()
    return ChangeSet(result, {"intervenants": people, "etape_intervenants": links})


def contractor_sheets(t: Tables) -> DataFrame:
    """Each contractor's full record with the stages and projects they are assigned to, earliest first."""
    projects = t.chantiers.select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier"))
    stages = t.etapes.select(F.col("id").alias("etape_id"), "titre", "statut", "date_debut", "date_fin", "chantier_id")
    work = t.etape_intervenants.distinct().join(stages, "etape_id").join(projects, "chantier_id", "left")
    place = F.struct(F.col("date_debut").isNull().alias("undated"), "date_debut", "etape_id").alias("place")
    stage = F.struct("etape_id", "titre", "statut", "date_debut", "date_fin", "chantier_id", "chantier").alias("stage")
    lists = work.groupBy(F.col("intervenant_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(place, stage))), lambda s: s["stage"]).alias("affectations"))
    return t.intervenants.join(lists, "id", "left").withColumn("affectations", F.coalesce("affectations", F.array()))
