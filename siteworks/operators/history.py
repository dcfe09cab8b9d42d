"""Projects over time: every version that logged updates made, and the version behind each ledger entry.

Requests can arrive out of order, so a version begins at the latest time received
up to it. Versions of one project thus never overlap, and the one that held at a
given time is the last that had begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by
from siteworks.model import MONEY
from siteworks.operators.changes import APPLIED
from siteworks.operators.sequence import carry_forward, running_count_and_max
from siteworks.operators.updates import update_projects
from siteworks.sources.tables import Tables

VALUES = ["nom", "adresse", "description", "statut", "date_debut", "date_fin_prevue", "date_fin_reelle", "budget", "budget_total"]


def _versions(t: Tables) -> DataFrame:
    """Versions with their begin, without their end."""
    updates = update_projects(t).result.where(F.col("resultat") == APPLIED)
    # An applied update stamps the project with the time it was received.
    later = running_count_and_max(updates, "cible", "seq", "updated_at").select(
        F.col("cible").alias("chantier_id"), (F.col("place") + 1).cast("int").alias("version"), "seq",
        F.col("updated_at_max").alias("debut"), *VALUES)
    first = t.chantiers.select(F.col("id").alias("chantier_id"), F.lit(1).alias("version"), F.lit(None).cast("bigint").alias("seq"),
                               F.lit(None).cast("timestamp_ntz").alias("debut"), *VALUES)
    return first.unionByName(later)


def project_history(t: Tables) -> DataFrame:
    """Every version of each project, from its first known state through each accepted update."""
    versions = _versions(t)
    ends = versions.where("version > 1").select("chantier_id", (F.col("version") - 1).alias("version"), F.col("debut").alias("fin"))
    return versions.join(ends, ["chantier_id", "version"], "left").select("chantier_id", "version", "seq", "debut", "fin", *VALUES)


def ledger_with_project_state(t: Tables) -> DataFrame:
    """Every ledger entry with the status and budget its project had at the end of the entry's date.

    Each project and date is looked up once, however many entries share it.
    """
    cols = ["id", "chantier_id", "date", "montant"]
    entries = distinct_by(t.depenses, "id", *cols[1:]).select(F.lit("depense").alias("registre"), *cols).unionByName(
        distinct_by(t.revenus, "id", *cols[1:]).select(F.lit("revenu").alias("registre"), *cols))
    state = F.struct("version", "statut", F.coalesce("budget_total", "budget", F.lit(0)).cast(MONEY).alias("alloue")).alias("state")
    versions = _versions(t).select("chantier_id", "debut", state)
    days = entries.where("date is not null").select("chantier_id", "date").distinct()
    # A day is asked for at the following midnight, ahead of a version that begins at that moment.
    asked = days.select("chantier_id", "date", F.struct(F.date_add("date", 1).cast("timestamp_ntz").alias("at"), F.lit(0).alias("version")).alias("_when"))
    begun = versions.where("debut is not null").select(
        "chantier_id", F.struct(F.col("debut").alias("at"), F.col("state.version").alias("version")).alias("_when"), "state")
    timeline = asked.unionByName(begun, allowMissingColumns=True)
    held = carry_forward(timeline, "chantier_id", "_when", ["state"], block=F.year("_when.at")).where("date is not null")
    first = versions.where("debut is null").select("chantier_id", F.col("state").alias("_first"))
    held = held.join(first, "chantier_id").select("chantier_id", "date", F.coalesce("state_so_far", "_first").alias("state"))
    return entries.join(held, ["chantier_id", "date"], "left").select(
        "registre", *cols, "state.version", "state.statut", "state.alloue")
