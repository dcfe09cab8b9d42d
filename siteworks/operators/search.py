"""Substring search over projects, stages and contractors.

The term becomes ``%term%``; ``%`` and ``_`` inside it stay wildcards and it is
not trimmed. Matching ignores case. Each entity returns at most ``limit`` matches,
those with the smallest ids: a per-partition top-k merged on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import empty_like
from siteworks.sources.tables import Tables

LIMIT = 10
MIN_TERM = 2


def like_pattern(q: str) -> str:
    """``%q%`` with backslash escapes as the service's database reads them.

    A backslash before ``%``, ``_`` or another backslash escapes it; before any
    other character it is dropped (that character is then literal). One at the end
    of the term escapes the closing ``%``.
    """
    term, out, i = f"%{q}%", [], 0
    while i < len(term):
        if term[i] == "\\":
            i += 1
            out.append("\\" + term[i] if term[i] in "%_\\" else term[i])
        else:
            out.append(term[i])
        i += 1
    return "".join(out)


def _usable(q) -> bool:
    return q is not None and len(q) >= MIN_TERM


def _matches(columns: list[str], q: str) -> Column:
    pattern = like_pattern(q)
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in columns])


def search_projects(t: Tables, q, limit: int = LIMIT) -> DataFrame:
    """Projects whose nom, adresse or description contains ``q``: id, nom, adresse, statut."""
    projects = t.chantiers.select("id", "nom", "adresse", "description", "statut")
    if not _usable(q):
        return empty_like(projects.select("id", "nom", "adresse", "statut"))
    return (
        projects.where(_matches(["nom", "adresse", "description"], q))
        .select("id", "nom", "adresse", "statut")
        .orderBy("id")
        .limit(limit)
    )


def search_stages(t: Tables, q, limit: int = LIMIT) -> DataFrame:
    """Stages of existing projects whose titre or description contains ``q``."""
    stages = t.etapes.select("id", "titre", "description", "statut", "chantier_id")
    names = t.chantiers.select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier_nom"))
    cols = ["id", "titre", "statut", "chantier_nom", "chantier_id"]
    if not _usable(q):
        return empty_like(stages.join(names, "chantier_id").select(*cols))
    return (
        stages.where(_matches(["titre", "description"], q))
        .join(names, "chantier_id", "inner")
        .select(*cols)
        .orderBy("id")
        .limit(limit)
    )


def search_contractors(t: Tables, q, limit: int = LIMIT) -> DataFrame:
    """Contractors whose nom, prenom, role or entreprise contains ``q`` (not specialite)."""
    people = t.intervenants.select("id", "nom", "prenom", "role", "entreprise")
    if not _usable(q):
        return empty_like(people)
    return people.where(_matches(["nom", "prenom", "role", "entreprise"], q)).orderBy("id").limit(limit)


def global_search(t: Tables, q, limit: int = LIMIT) -> DataFrame:
    """All three searches tagged by entity, with ``total`` = number of rows returned."""
    parts = [
        search_projects(t, q, limit).select(F.lit("chantier").alias("entite"), "id", F.col("nom").alias("libelle")),
        search_stages(t, q, limit).select(F.lit("etape").alias("entite"), "id", F.col("titre").alias("libelle")),
        search_contractors(t, q, limit).select(F.lit("intervenant").alias("entite"), "id", F.col("nom").alias("libelle")),
    ]
    found = reduce(DataFrame.unionByName, parts)
    # At most 3 * limit rows reach this window, so one partition holds them all.
    return found.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy()))
