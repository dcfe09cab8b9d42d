"""Project and stage progress, the portfolio dashboard, crews and listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import newest_first, oldest_first, one_row, restrict
from siteworks.model import PROJECT_STATUSES, STAGE_STATUSES
from siteworks.sources.tables import Tables


def _status_counts(statut: Column, statuses: tuple[str, ...], prefix: str = "") -> list[Column]:
    return [F.count_if(statut == s).alias(f"{prefix}{s}") for s in statuses]


def project_progress(t: Tables, ids=None) -> DataFrame:
    """Stage counts by status and completion percentage of every project.

    Stages are counted per project first and then joined, so the join sees one
    row per project. progression = floor(termine / total * 100 + 0.5) in binary
    doubles, in that order (23 of 40 gives 57), 0 without stages.
    """
    counts = t.etapes.groupBy("chantier_id").agg(
        F.count(F.lit(1)).alias("total"), *_status_counts(F.col("statut"), STAGE_STATUSES)
    )
    projects = restrict(t.chantiers.select(F.col("id").alias("chantier_id"), "nom", "statut"), "chantier_id", ids)
    joined = projects.join(counts, "chantier_id", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total", zero)
    termine = F.coalesce("termine", zero)
    ratio = termine.cast("double") / total.cast("double") * F.lit(100.0) + F.lit(0.5)
    return joined.select(
        "chantier_id",
        "nom",
        "statut",
        total.alias("total"),
        *[F.coalesce(s, zero).alias(s) for s in STAGE_STATUSES],
        F.when(total > 0, F.floor(ratio)).otherwise(0).cast("int").alias("progression"),
    )


def portfolio_dashboard(t: Tables) -> DataFrame:
    """One row: projects by status, stages by status and the number of contractors.

    Each table is scanned once with conditional counts; a global aggregate always
    yields one row, so empty tables give zeros.
    """
    projects = t.chantiers.agg(
        F.count(F.lit(1)).alias("chantiers_total"),
        *_status_counts(F.col("statut"), PROJECT_STATUSES, "chantiers_"),
    )
    stages = t.etapes.agg(
        F.count(F.lit(1)).alias("etapes_total"),
        *_status_counts(F.col("statut"), STAGE_STATUSES, "etapes_"),
    )
    crews = t.intervenants.agg(F.count(F.lit(1)).alias("intervenants"))
    return one_row(projects, stages, crews)


def list_projects(t: Tables) -> DataFrame:
    """All projects, newest first (NULL creation time first), then by id."""
    return t.chantiers.orderBy(newest_first("created_at"), "id")


def list_contractors(t: Tables, collation: str | None = None) -> DataFrame:
    """All contractors by nom, then prenom (NULLs last), then id.

    Text compares by code points unless a ``collation`` such as ``'fr'`` or
    ``'UNICODE_CI'`` is given, in which case names sort by that collation.
    """
    def key(c: str) -> Column:
        return oldest_first(F.col(c) if collation is None else F.collate(F.col(c), collation))

    return t.intervenants.orderBy(key("nom"), key("prenom"), "id")


def stages_with_crew(t: Tables, project_ids=None, stage_ids=None) -> DataFrame:
    """Every stage with the list of its contractors {id, nom, prenom, role}, by id.

    The link table is joined to contractors and aggregated per stage before it
    meets the stages, so the stage join sees one row per stage. Links to unknown
    contractors drop out in the inner join; a repeated link lists its contractor
    once; stages without crew get ``[]``.
    """
    people = t.intervenants.select(
        F.col("id").alias("intervenant_id"), "nom", "prenom", "role"
    )
    crews = (
        t.etape_intervenants.join(people, "intervenant_id", "inner")
        .groupBy("etape_id")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct(F.col("intervenant_id").alias("id"), "nom", "prenom", "role")
                )
            ).alias("intervenants")
        )
    )
    empty = F.array().cast(crews.schema["intervenants"].dataType)
    stages = t.etapes.select(
        F.col("id").alias("etape_id"), "chantier_id", "titre", "statut", "ordre", "created_at"
    )
    stages = restrict(restrict(stages, "chantier_id", project_ids), "etape_id", stage_ids)
    return (
        stages.join(crews, "etape_id", "left")
        .orderBy(oldest_first("chantier_id"), oldest_first("ordre"), oldest_first("created_at"), "etape_id")
        .select(
            F.col("etape_id").alias("id"), "chantier_id", "titre", "statut", "ordre",
            F.coalesce("intervenants", empty).alias("intervenants"),
        )
    )


def lookup_by_id(t: Tables, table: str, ids) -> DataFrame:
    """Full rows of ``table`` whose id is in ``ids`` (a list, or a DataFrame with ``id``)."""
    df = t.get(table)
    if isinstance(ids, DataFrame):
        return df.join(ids.select("id").distinct(), "id", "left_semi")
    return df.where(F.col("id").isin(list(ids)))


def requested_projects(t: Tables) -> DataFrame:
    """The full rows of the existing projects that logged requests name in their path."""
    named = F.regexp_extract("path", r"^/api/chantiers/([0-9]+)", 1).try_cast("bigint")
    return lookup_by_id(t, "chantiers", t.api_requests.select(named.alias("id")).where("id is not null"))
