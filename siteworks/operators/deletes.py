"""Jobs that apply logged deletions, with their cascades, and crew removals.

A target can be deleted once: the first acceptable request per target applies,
later ones find nothing. "First" is a grouped minimum of ``seq`` over the
acceptable requests, so a target with many requests costs one row per map task
before the shuffle. Cascades are anti joins against the (small) set of removed
keys; rows of other tables that only point to a removed stage keep living with
that pointer cleared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by
from siteworks.operators.changes import (
    REQUEST_COLS,
    APPLIED,
    NO_EFFECT,
    REFUSED,
    ChangeSet,
    exists_in,
    first_failure,
    quarantine_of,
    requests_for,
    resultat,
)
from siteworks.operators.sequence import first_per_key
from siteworks.session import materialize
from siteworks.sources.tables import Tables

def _first_wins(reqs: DataFrame, keys: list[str], acceptable: Column, late_motif: str, early: list[tuple[Column, str]]) -> DataFrame:
    """Decide requests where only the first acceptable one per key applies.

    ``early`` rules are checked first; then an acceptable request that is the
    first for its key applies, and every other request gets ``late_motif``.
    """
    marked = reqs.withColumn("_ok", F.coalesce(acceptable, F.lit(False)))
    winners = first_per_key(marked.where(F.col("_ok")), keys)
    joined = marked.join(winners, keys, "left")
    motif = first_failure(*early, (~(F.col("_ok") & (F.col("seq") == F.col("_first"))), late_motif))
    return joined.withColumn("motif", motif)


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _with_counts(decided: DataFrame, counts: list[DataFrame]) -> DataFrame:
    out = decided
    for c in counts:
        out = out.join(c, "cible", "left")
    return out


def _clear_stage(ledger: DataFrame, stages: DataFrame) -> DataFrame:
    """Ledger rows pointing to a removed stage keep their row with etape_id NULL.

    Rows without a stage bypass the join: in a shuffled join they would all hash
    to the partition of the NULL key.
    """
    gone = stages.select(F.col("id").alias("_gone")).withColumn("_hit", F.lit(True))
    staged = ledger.where(F.col("etape_id").isNotNull())
    cleared = (
        staged.join(gone, staged["etape_id"] == gone["_gone"], "left")
        .withColumn("etape_id", F.when(F.col("_hit").isNull(), F.col("etape_id")))
        .select(*ledger.columns)
    )
    return cleared.unionByName(ledger.where(F.col("etape_id").isNull()))


def delete_projects(t: Tables) -> ChangeSet:
    """Project deletions, cascading to stages, their links, photos and comments, the
    project's documents and ledger entries. Returns the counts of removed rows and
    the urls of removed photos and documents as the purge list.
    """
    reqs = exists_in(requests_for(t, "DELETE", "/api/chantiers/:id"), "cible", t.chantiers, "_found")
    decided = materialize(
        _first_wins(reqs, ["cible"], (F.col("decision") == 200) & F.col("_found"), "introuvable",
                    [(F.col("decision") != 200, "acces")]).select(*REQUEST_COLS, "cible", "motif")
    )
    removed = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("chantier_id")).distinct()
    stages = t.etapes.join(removed, "chantier_id", "left_semi")
    stage_ids = stages.select(F.col("id").alias("etape_id"), F.col("chantier_id").alias("cible"))
    photos = t.photos.join(stage_ids, "etape_id", "inner")
    docs = t.chantier_documents.join(removed, "chantier_id", "left_semi")
    exp = distinct_by(t.depenses, "id", "chantier_id")
    rev = distinct_by(t.revenus, "id", "chantier_id")
    counts = [
        _count_by(stage_ids, "cible", "nb_etapes"),
        _count_by(photos, "cible", "nb_photos"),
        _count_by(docs.withColumnRenamed("chantier_id", "cible"), "cible", "nb_documents"),
        _count_by(exp.join(removed, "chantier_id", "left_semi").withColumnRenamed("chantier_id", "cible"), "cible", "nb_depenses"),
        _count_by(rev.join(removed, "chantier_id", "left_semi").withColumnRenamed("chantier_id", "cible"), "cible", "nb_revenus"),
    ]
    names = ["nb_etapes", "nb_photos", "nb_documents", "nb_depenses", "nb_revenus"]
    result = _with_counts(decided, counts).select(
        "seq", "cible", resultat().alias("resultat"), "motif",
        *[F.when(F.col("motif").isNull(), F.coalesce(F.col(n), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(n) for n in names],
    )
    gone_stage = stages.select(F.col("id").alias("etape_id"))
    tables = {
        "chantiers": t.chantiers.join(removed.withColumnRenamed("chantier_id", "id"), "id", "left_anti"),
        "etapes": t.etapes.join(removed, "chantier_id", "left_anti"),
        "etape_intervenants": t.etape_intervenants.join(gone_stage, "etape_id", "left_anti"),
        "photos": t.photos.join(gone_stage, "etape_id", "left_anti"),
        "commentaires": t.commentaires.join(gone_stage, "etape_id", "left_anti"),
        "chantier_documents": t.chantier_documents.join(removed, "chantier_id", "left_anti"),
        "depenses": _clear_stage(t.depenses.join(removed, "chantier_id", "left_anti"), stages),
        "revenus": _clear_stage(t.revenus.join(removed, "chantier_id", "left_anti"), stages),
    }
    purge = photos.select("url").unionByName(docs.select("url"))
    return ChangeSet(result, tables, quarantine_of(decided), purge)


def delete_stages(t: Tables) -> ChangeSet:
    """Stage deletions, cascading to links, photos and comments; ledger entries keep
    their row and lose their stage.
    """
    reqs = exists_in(requests_for(t, "DELETE", "/api/etapes/:id"), "cible", t.etapes, "_found")
    decided = materialize(
        _first_wins(reqs, ["cible"], (F.col("decision") == 200) & F.col("_found"), "introuvable",
                    [(F.col("decision") != 200, "acces")]).select(*REQUEST_COLS, "cible", "motif")
    )
    removed = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("etape_id")).distinct()
    stages = t.etapes.join(removed.withColumnRenamed("etape_id", "id"), "id", "left_semi")
    links = t.etape_intervenants.join(removed, "etape_id", "left_semi").distinct()
    photos = t.photos.join(removed, "etape_id", "left_semi")
    comments = distinct_by(t.commentaires, "id", "etape_id").join(removed, "etape_id", "left_semi")
    entries = distinct_by(t.depenses, "id", "etape_id").unionByName(distinct_by(t.revenus, "id", "etape_id")).join(
        removed, "etape_id", "left_semi"
    )
    counts = [
        _count_by(df.withColumnRenamed("etape_id", "cible"), "cible", n)
        for df, n in [(links, "nb_liens"), (photos, "nb_photos"), (comments, "nb_commentaires"), (entries, "nb_ecritures")]
    ]
    names = ["nb_liens", "nb_photos", "nb_commentaires", "nb_ecritures"]
    result = _with_counts(decided, counts).select(
        "seq", "cible", resultat().alias("resultat"), "motif",
        *[F.when(F.col("motif").isNull(), F.coalesce(F.col(n), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(n) for n in names],
    )
    tables = {
        "etapes": t.etapes.join(removed.withColumnRenamed("etape_id", "id"), "id", "left_anti"),
        "etape_intervenants": t.etape_intervenants.join(removed, "etape_id", "left_anti"),
        "photos": t.photos.join(removed, "etape_id", "left_anti"),
        "commentaires": t.commentaires.join(removed, "etape_id", "left_anti"),
        "depenses": _clear_stage(t.depenses, stages),
        "revenus": _clear_stage(t.revenus, stages),
    }
    return ChangeSet(result, tables, quarantine_of(decided), photos.select("url"))


def delete_contractors(t: Tables) -> ChangeSet:
    """Contractor deletions with their crew links; a namesake under another id stays."""
    reqs = exists_in(requests_for(t, "DELETE", "/api/intervenants/:id"), "cible", t.intervenants, "_found")
    decided = materialize(
        _first_wins(reqs, ["cible"], (F.col("decision") == 200) & F.col("_found"), "introuvable",
                    [(F.col("decision") != 200, "acces")]).select(*REQUEST_COLS, "cible", "motif")
    )
    removed = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("intervenant_id")).distinct()
    links = t.etape_intervenants.join(removed, "intervenant_id", "left_semi").distinct()
    counts = [_count_by(links.withColumnRenamed("intervenant_id", "cible"), "cible", "nb_liens")]
    result = _with_counts(decided, counts).select(
        "seq", "cible", resultat().alias("resultat"), "motif",
        F.when(F.col("motif").isNull(), F.coalesce("nb_liens", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("nb_liens"),
    )
    tables = {
        "intervenants": t.intervenants.join(removed.withColumnRenamed("intervenant_id", "id"), "id", "left_anti"),
        "etape_intervenants": t.etape_intervenants.join(removed, "intervenant_id", "left_anti"),
    }
    return ChangeSet(result, tables, quarantine_of(decided))


def unassign_contractors(t: Tables) -> ChangeSet:
    """Removals of a contractor from a stage; removing an absent link has no effect."""
    reqs = requests_for(t, "DELETE", "/api/etapes/:id/intervenants/:id").withColumnsRenamed(
        {"cible": "etape_id", "cible2": "intervenant_id"}
    )
    links = t.etape_intervenants.select("etape_id", "intervenant_id").distinct().withColumn("_linked", F.lit(True))
    reqs = reqs.join(links, ["etape_id", "intervenant_id"], "left")
    acceptable = (F.col("decision") == 200) & F.col("_linked").isNotNull()
    winners = first_per_key(reqs.where(acceptable), ["etape_id", "intervenant_id"])
    decided = materialize(
        reqs.join(winners, ["etape_id", "intervenant_id"], "left")
        .withColumn("motif", first_failure((F.col("decision") != 200, "acces")))
        .withColumn(
            "resultat",
            F.when(F.col("motif").isNotNull(), F.lit(REFUSED))
            .when(F.col("seq") == F.col("_first"), F.lit(APPLIED))
            .otherwise(F.lit(NO_EFFECT)),
        )
        .select(*REQUEST_COLS, "etape_id", "intervenant_id", "resultat", "motif")
    )
    removed = decided.where(F.col("resultat") == APPLIED).select("etape_id", "intervenant_id")
    result = decided.select("seq", "etape_id", "intervenant_id", "resultat", "motif")
    tables = {"etape_intervenants": t.etape_intervenants.join(removed, ["etape_id", "intervenant_id"], "left_anti")}
    return ChangeSet(result, tables, quarantine_of(decided))


LEDGER_ROUTES = {
    "/api/budget/depenses/:id": "depense",
    "/api/depenses/:id": "depense",
    "/api/budget/revenus/:id": "revenu",
}


def delete_ledger_entries(t: Tables) -> ChangeSet:
    """Expense and revenue deletions; every copy of the entry goes, a second deletion is refused."""
    reqs = requests_for(t, "DELETE", *LEDGER_ROUTES)
    registre = reduce(
        lambda acc, kv: acc.when(F.col("route") == kv[0], F.lit(kv[1])), list(LEDGER_ROUTES.items())[1:],
        F.when(F.col("route") == list(LEDGER_ROUTES)[0], F.lit(LEDGER_ROUTES[list(LEDGER_ROUTES)[0]])),
    )
    reqs = materialize(reqs.select(*REQUEST_COLS, "decision", "cible", registre.alias("registre")))
    # Only the requested entries are looked for, so the ledgers' ids are not shuffled.
    wanted = reqs.select(F.col("cible").alias("_k"), F.col("registre").alias("_r")).where("_k is not null").distinct()
    ids = (
        t.depenses.select(F.col("id").alias("_k"), F.lit("depense").alias("_r"))
        .unionByName(t.revenus.select(F.col("id").alias("_k"), F.lit("revenu").alias("_r")))
        .join(wanted, ["_k", "_r"], "left_semi")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    reqs = reqs.join(ids, (reqs["cible"] == ids["_k"]) & (reqs["registre"] == ids["_r"]), "left").drop("_k", "_r")
    decided = materialize(
        _first_wins(
            reqs, ["registre", "cible"], (F.col("decision") == 200) & F.col("_found").isNotNull(), "introuvable",
            [(F.col("decision") != 200, "acces")],
        ).select(*REQUEST_COLS, "registre", "cible", "motif")
    )
    result = decided.select("seq", "registre", "cible", resultat().alias("resultat"), "motif")
    gone = decided.where(F.col("motif").isNull())

    def remaining(table: DataFrame, kind: str) -> DataFrame:
        keys = gone.where(F.col("registre") == kind).select(F.col("cible").alias("id"))
        return table.join(keys, "id", "left_anti")

    tables = {"depenses": remaining(t.depenses, "depense"), "revenus": remaining(t.revenus, "revenu")}
    return ChangeSet(result, tables, quarantine_of(decided))


def delete_comments(t: Tables) -> ChangeSet:
    """Comment deletions, allowed only to the author; a missing, foreign or already
    deleted comment gets the same refusal. Every copy goes.
    """
    reqs = requests_for(t, "DELETE", "/api/commentaires/:id")
    authors = distinct_by(t.commentaires, "id", "utilisateur_id").select(
        F.col("id").alias("cible"), F.col("utilisateur_id").alias("_author")
    )
    reqs = reqs.join(authors, "cible", "left")
    acceptable = (F.col("decision") == 200) & F.col("_author").eqNullSafe(F.col("actor_id")) & F.col("actor_id").isNotNull()
    decided = materialize(
        _first_wins(reqs, ["cible"], acceptable, "interdit", [(F.col("decision") != 200, "acces")])
        .select(*REQUEST_COLS, "cible", "motif")
    )
    result = decided.select("seq", "cible", resultat().alias("resultat"), "motif")
    gone = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("id"))
    return ChangeSet(result, {"commentaires": t.commentaires.join(gone, "id", "left_anti")}, quarantine_of(decided))


def delete_photos(t: Tables) -> ChangeSet:
    """Photo deletions; the removed photos' urls are the purge list (files are not touched)."""
    reqs = exists_in(requests_for(t, "DELETE", "/api/photos/:id"), "cible", t.photos, "_found")
    decided = materialize(
        _first_wins(reqs, ["cible"], (F.col("decision") == 200) & F.col("_found"), "introuvable",
                    [(F.col("decision") != 200, "acces")]).select(*REQUEST_COLS, "cible", "motif")
    )
    urls = t.photos.select(F.col("id").alias("cible"), F.col("url").alias("_url")).distinct()
    result = decided.join(urls, "cible", "left").select(
        "seq", "cible", resultat().alias("resultat"), "motif", F.when(F.col("motif").isNull(), F.col("_url")).alias("url")
    )
    gone = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("id"))
    purge = result.where(F.col("url").isNotNull()).select("url")
    return ChangeSet(result, {"photos": t.photos.join(gone, "id", "left_anti")}, quarantine_of(decided), purge)


def delete_users(t: Tables) -> ChangeSet:
    """Account rejections and deletions, any status.

    Refused in order: the actor's own account, an unknown or already removed
    account, an account still creator of a project or uploader of a document.
    A removed account takes its comments and notifications with it.
    """
    reqs = requests_for(t, "POST", "/api/admin/rejeter/:id").unionByName(
        requests_for(t, "DELETE", "/api/admin/utilisateurs/:id")
    )
    reqs = exists_in(reqs, "cible", t.utilisateurs, "_found")
    referrers = t.chantiers.select(F.col("createur_id").alias("id")).unionByName(
        t.chantier_documents.select(F.col("uploader_id").alias("id"))
    ).where(F.col("id").isNotNull())
    reqs = exists_in(reqs, "cible", referrers, "_referenced", unique=False)
    self_target = F.col("cible").eqNullSafe(F.col("actor_id"))
    acceptable = (F.col("decision") == 200) & ~self_target & F.col("_found") & ~F.col("_referenced")
    marked = reqs.withColumn("_ok", F.coalesce(acceptable, F.lit(False)))
    winners = first_per_key(marked.where(F.col("_ok")), ["cible"])
    joined = marked.join(winners, "cible", "left")
    motif = first_failure(
        (F.col("decision") != 200, "acces"),
        (self_target, "soi_meme"),
        (~F.col("_found") | (F.col("_first").isNotNull() & (F.col("seq") > F.col("_first"))), "introuvable"),
        (F.col("_referenced"), "reference"),
    )
    decided = materialize(joined.withColumn("motif", motif).select(*REQUEST_COLS, "cible", "motif"))
    result = decided.select("seq", "cible", resultat().alias("resultat"), "motif")
    gone = decided.where(F.col("motif").isNull()).select(F.col("cible").alias("utilisateur_id")).distinct()
    tables = {
        "utilisateurs": t.utilisateurs.join(gone.withColumnRenamed("utilisateur_id", "id"), "id", "left_anti"),
        "commentaires": t.commentaires.join(gone, "utilisateur_id", "left_anti"),
        "notifications": t.notifications.join(gone, "utilisateur_id", "left_anti"),
    }
    return ChangeSet(result, tables, quarantine_of(decided))
