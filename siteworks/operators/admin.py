"""Account administration (approval, suspension, reactivation, role changes) and
notification read marks, applied from the request log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by, left_join_spread
from siteworks.model import USER_ROLES
from siteworks.operators.changes import (
    REQUEST_COLS,
    APPLIED,
    NO_EFFECT,
    REFUSED,
    ChangeSet,
    access_and_format,
    exists_in,
    first_failure,
    quarantine_of,
    requests_for,
    resultat,
)
from siteworks.operators.sequence import first_per_key, last_per_key
from siteworks.session import materialize
from siteworks.sources.requests import field
from siteworks.sources.tables import Tables

def _account_change(t: Tables, method: str, route: str, decide, new_statut: Column | None,
                    new_role: Column | None) -> ChangeSet:
    """Shared shape of the account jobs.

    ``decide(reqs)`` returns the requests with ``motif``. Accepted requests set
    statut and/or role; the result shows the target's statut and role after the
    request (NULL when refused); the snapshot takes the latest accepted change.
    """
    users = t.utilisateurs
    reqs = exists_in(requests_for(t, method, route), "cible", users, "_found")
    original = users.select(F.col("id").alias("cible"), F.col("statut").alias("_statut"), F.col("role").alias("_role"))
    decided = decide(reqs.join(original, "cible", "left"))
    statut_after = new_statut if new_statut is not None else F.col("_statut")
    role_after = new_role if new_role is not None else F.col("_role")
    decided = materialize(
        decided.select(
            *REQUEST_COLS, "cible", "motif",
            F.when(F.col("motif").isNull(), statut_after).alias("statut"),
            F.when(F.col("motif").isNull(), role_after).alias("role"),
        )
    )
    result = decided.select("seq", "cible", resultat().alias("resultat"), "motif", "statut", "role")
    latest = last_per_key(decided.where(F.col("motif").isNull()), "cible", "seq", ["statut", "role"])
    latest = latest.select(F.col("cible").alias("id"), F.col("statut").alias("_ns"), F.col("role").alias("_nr"))
    changed = users.join(latest, "id", "left").select(
        *[
            F.when(F.col("_ns").isNotNull(), F.col("_ns")).otherwise(F.col("statut")).alias("statut") if c == "statut"
            else F.when(F.col("_nr").isNotNull(), F.col("_nr")).otherwise(F.col("role")).alias("role") if c == "role"
            else F.col(c)
            for c in users.columns
        ]
    )
    return ChangeSet(result, {"utilisateurs": changed}, quarantine_of(decided))


def approve_users(t: Tables) -> ChangeSet:
    """Approvals: a pending account becomes active; anything else is refused.

    Only the first acceptable approval of a pending account applies; every later
    one finds the account active already.
    """

    def decide(reqs: DataFrame) -> DataFrame:
        gate = first_failure(*access_and_format(), (~F.col("_found"), "introuvable"))
        marked = reqs.withColumn("_gate", gate)
        ok = marked.where(F.col("_gate").isNull() & (F.col("_statut") == "en_attente"))
        joined = marked.join(first_per_key(ok, ["cible"]), "cible", "left")
        return joined.withColumn(
            "motif", F.coalesce(F.col("_gate"), F.when(~F.col("seq").eqNullSafe(F.col("_first")), F.lit("deja_traite")))
        )

    return _account_change(t, "POST", "/api/admin/approuver/:id", decide, F.lit("actif"), None)


def suspend_users(t: Tables) -> ChangeSet:
    """Suspensions of any account but the actor's own (checked before existence)."""

    def decide(reqs: DataFrame) -> DataFrame:
        return reqs.withColumn(
            "motif",
            first_failure(
                *access_and_format(),
                (F.col("cible").eqNullSafe(F.col("actor_id")), "soi_meme"),
                (~F.col("_found"), "introuvable"),
            ),
        )

    return _account_change(t, "PUT", "/api/admin/suspendre/:id", decide, F.lit("suspendu"), None)


def reactivate_users(t: Tables) -> ChangeSet:
    """Reactivations: any account becomes active, pending ones included; repeats succeed."""

    def decide(reqs: DataFrame) -> DataFrame:
        return reqs.withColumn("motif", first_failure(*access_and_format(), (~F.col("_found"), "introuvable")))

    return _account_change(t, "PUT", "/api/admin/reactiver/:id", decide, F.lit("actif"), None)


def change_user_roles(t: Tables) -> ChangeSet:
    """Role changes: invalid roles and administrators demoting themselves are refused."""
    role = field("role")

    def decide(reqs: DataFrame) -> DataFrame:
        return reqs.withColumn(
            "motif",
            first_failure(
                *access_and_format(),
                (~F.coalesce(role.isin(*USER_ROLES), F.lit(False)), "role_invalide"),
                (F.col("cible").eqNullSafe(F.col("actor_id")) & (role != "admin"), "soi_meme"),
                (~F.col("_found"), "introuvable"),
            ),
        ).withColumn("_new_role", role)

    return _account_change(t, "PUT", "/api/admin/role/:id", decide, None, F.col("_new_role"))


def mark_notifications_read(t: Tables) -> ChangeSet:
    """'Mark as read' requests, effective only on the requester's own notification."""
    reqs = requests_for(t, "PUT", "/api/notifications/:id/lu")
    owners = distinct_by(t.notifications, "id", "utilisateur_id").select(
        F.col("id").alias("cible"), F.col("utilisateur_id").alias("_owner")
    )
    decided = materialize(
        reqs.join(owners, "cible", "left")
        .withColumn("motif", first_failure((F.col("decision") != 200, "acces")))
        .withColumn(
            "resultat",
            F.when(F.col("motif").isNotNull(), F.lit(REFUSED))
            .when(F.col("_owner").isNotNull() & (F.col("_owner") == F.col("actor_id")), F.lit(APPLIED))
            .otherwise(F.lit(NO_EFFECT)),
        )
        .select(*REQUEST_COLS, "cible", "resultat", "motif")
    )
    result = decided.select("seq", "cible", "resultat", "motif")
    marked = decided.where(F.col("resultat") == APPLIED).select(F.col("cible").alias("id")).distinct().withColumn("_read", F.lit(True))
    notes = distinct_by(t.notifications, "id")
    snapshot = notes.join(marked, "id", "left").select(
        *[F.when(F.col("_read"), F.lit(True)).otherwise(F.col("lu")).alias("lu") if c == "lu" else F.col(c) for c in notes.columns]
    )
    return ChangeSet(result, {"notifications": snapshot}, quarantine_of(decided))


def mark_all_notifications_read(t: Tables) -> ChangeSet:
    """'Mark all as read' requests over all of the requester's notifications.

    ``nb`` counts the requester's notifications that were not read just before
    the request: the unread count until the first accepted request of that
    user, 0 afterwards (a repeat finds nothing left to mark).
    """
    reqs = requests_for(t, "PUT", "/api/notifications/tous/lus").withColumn(
        "motif", first_failure((F.col("decision") != 200, "acces"))
    )
    firsts = first_per_key(reqs.where(F.col("motif").isNull()), ["actor_id"])
    notes = distinct_by(t.notifications, "id")
    unread = distinct_by(t.notifications, "id", "utilisateur_id", "lu").groupBy(F.col("utilisateur_id").alias("actor_id")).agg(
        F.count_if(~F.coalesce(F.col("lu"), F.lit(False))).alias("_unread")
    )
    decided = materialize(
        # Requests without an actor are kept off a single NULL-key partition.
        left_join_spread(left_join_spread(reqs, firsts, "actor_id", "actor_id"), unread, "actor_id", "actor_id")
        .select(
            *REQUEST_COLS, "motif",
            F.when(F.col("_first").isNotNull() & (F.col("seq") > F.col("_first")), F.lit(0))
            .otherwise(F.coalesce("_unread", F.lit(0)))
            .cast("bigint").alias("nb"),
        )
    )
    result = decided.select("seq", F.col("actor_id").alias("utilisateur_id"), resultat().alias("resultat"), "motif", "nb")
    readers = decided.where(F.col("motif").isNull() & F.col("actor_id").isNotNull()).select(
        F.col("actor_id").alias("utilisateur_id")
    ).distinct().withColumn("_read", F.lit(True))
    snapshot = notes.join(readers, "utilisateur_id", "left").select(
        *[F.when(F.col("_read"), F.lit(True)).otherwise(F.col("lu")).alias("lu") if c == "lu" else F.col(c) for c in notes.columns]
    )
    return ChangeSet(result, {"notifications": snapshot}, quarantine_of(decided))
