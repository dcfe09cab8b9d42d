"""Access decisions for logged write requests.

Every write goes through the same gates: a known, active actor, then a role gate
by route. The decision is computed for all requests in one join of the log to
the accounts, instead of one lookup per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by, left_join_spread
from siteworks.sources.tables import Tables

REGISTER_PATH = "/api/auth/register"
ADMIN_PREFIX = "/api/admin/"
# Ledger posts, patches and deletes need an administrator or a site manager.
LEDGER_PREFIXES = ("/api/budget/depenses", "/api/budget/revenus", "/api/depenses")
MANAGER_ROLES = ("admin", "chef_chantier")


def decision_for(path: Column, known: Column, statut: Column, role: Column) -> Column:
    """200, 401 or 403 for a request to ``path`` by an actor in the given state.

    401: no actor or an unknown one; 403: actor not exactly 'actif', or a role
    gate fails (administration needs 'admin', ledger writes 'admin' or
    'chef_chantier'); registration needs no actor.
    """
    ledger = F.lit(False)
    for prefix in LEDGER_PREFIXES:
        ledger = ledger | path.startswith(prefix)
    return (
        F.when(path == REGISTER_PATH, 200)
        .when(~F.coalesce(known, F.lit(False)), 401)
        .when(~statut.eqNullSafe("actif"), 403)
        .when(path.startswith(ADMIN_PREFIX) & ~role.eqNullSafe("admin"), 403)
        .when(ledger & ~F.coalesce(role.isin(*MANAGER_ROLES), F.lit(False)), 403)
        .otherwise(200)
        .cast("int")
    )


def with_decisions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``decision`` (see ``decision_for``) to parsed requests, accounts taken as given."""
    actors = users.select(
        F.col("id").alias("actor_id"), F.col("role").alias("_role"), F.col("statut").alias("_statut"),
        F.lit(True).alias("_known"),
    )
    decision = decision_for(F.col("path"), F.col("_known"), F.col("_statut"), F.col("_role"))
    # Requests without an actor are kept off a single NULL-key partition.
    return (
        left_join_spread(requests, actors, "actor_id", "actor_id")
        .withColumn("decision", decision)
        .drop("_role", "_statut", "_known")
    )


def access_decisions(t: Tables) -> DataFrame:
    """Decision for every distinct logged request: seq, actor_id, decision."""
    requests = distinct_by(t.api_requests, "seq", "actor_id", "path")
    return with_decisions(requests, t.utilisateurs).select("seq", "actor_id", "decision")


def policy_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Audit (seq, user_id, policy, chantier_id) requests against the access policies.

    401 for an unknown user, 403 for a user whose statut is not 'actif'. Then by
    policy: 'tous' passes; 'admin' needs the admin role; 'admin_ou_chef' admin
    or chef_chantier; 'utilisateur' the plain user role; 'chantier' lets an
    administrator through, answers 404 for a missing project, lets site managers
    and users through, and refuses anyone else. Project ownership is not checked.
    Returns (seq, decision).
    """
    users = t.utilisateurs.select(
        F.col("id").alias("user_id"), F.col("role").alias("_role"), F.col("statut").alias("_statut"),
        F.lit(True).alias("_known"),
    )
    projects = t.chantiers.select(F.col("id").alias("chantier_id"), F.lit(True).alias("_project"))
    role = F.col("_role")
    policy = F.col("policy")

    def has(*roles: str) -> Column:
        return F.coalesce(role.isin(*roles), F.lit(False))

    decision = (
        F.when(F.col("_known").isNull(), 401)
        .when(~F.col("_statut").eqNullSafe("actif"), 403)
        .when(policy == "tous", 200)
        .when(policy == "admin", F.when(has("admin"), 200).otherwise(403))
        .when(policy == "admin_ou_chef", F.when(has(*MANAGER_ROLES), 200).otherwise(403))
        .when(policy == "utilisateur", F.when(has("utilisateur"), 200).otherwise(403))
        .when(policy == "chantier",
              F.when(has("admin"), 200).when(F.col("_project").isNull(), 404)
              .when(has("chef_chantier", "utilisateur"), 200).otherwise(403))
        .otherwise(403)
    )
    return (
        requests.join(users, "user_id", "left")
        .join(projects, "chantier_id", "left")
        .select("seq", decision.cast("int").alias("decision"))
    )


def project_access_audit(t: Tables) -> DataFrame:
    """For everyone involved in a project, whether the service would open its budget page to them.

    People are involved as creator, as uploader of a document or as author of a
    comment on a stage; none of this gives a right.
    """
    no, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def involved(rows: DataFrame, person: str, createur=F.lit(False), document=no, comment=no) -> DataFrame:
        return rows.where(F.col(person).isNotNull()).select(
            "chantier_id", F.col(person).alias("utilisateur_id"), createur.alias("createur"),
            document.alias("nb_documents"), comment.alias("nb_commentaires"))

    comments = distinct_by(t.commentaires, "id", "etape_id", "utilisateur_id").join(
        t.etapes.select(F.col("id").alias("etape_id"), "chantier_id"), "etape_id")
    people = (
        involved(t.chantiers.withColumnRenamed("id", "chantier_id"), "createur_id", createur=F.lit(True))
        .unionByName(involved(t.chantier_documents, "uploader_id", document=one))
        .unionByName(involved(comments, "utilisateur_id", comment=one))
        .groupBy("chantier_id", "utilisateur_id")
        .agg(F.max("createur").alias("createur"), F.sum("nb_documents").alias("nb_documents"), F.sum("nb_commentaires").alias("nb_commentaires"))
    )
    asked = people.select(F.struct("*").alias("seq"), F.col("utilisateur_id").alias("user_id"), F.lit("chantier").alias("policy"), "chantier_id")
    return policy_decisions(t, asked).select("seq.*", "decision")
