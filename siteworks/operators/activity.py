"""Activity feeds: stage photos, stage comments and per-user notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by, first_rows, newest_first, oldest_first, restrict
from siteworks.sources.tables import Tables

FEED_SIZE = 50


def stage_photos(t: Tables, stage_ids=None) -> DataFrame:
    """Every photo, by stage, newest first (NULL time first), then by id."""
    return restrict(t.photos, "etape_id", stage_ids).orderBy(oldest_first("etape_id"), newest_first("created_at"), "id")


def stage_comments(t: Tables, stage_ids=None) -> DataFrame:
    """Comments of existing authors with the author's nom and prenom, newest first per stage."""
    authors = t.utilisateurs.select(F.col("id").alias("utilisateur_id"), "nom", "prenom")
    comments = distinct_by(restrict(t.commentaires, "etape_id", stage_ids), "id")
    return (
        comments.join(authors, "utilisateur_id", "inner")
        .select("id", "etape_id", "utilisateur_id", "contenu", "created_at", "nom", "prenom")
        .orderBy(oldest_first("etape_id"), newest_first("created_at"), "id")
    )


def latest_notifications(t: Tables, n: int = FEED_SIZE, user_ids=None) -> DataFrame:
    """Each user's ``n`` newest notifications with their rank (1 = newest).

    Ranks by created_at descending (NULL first) then id. At most ``n`` different
    rows per user and map task reach the ranking, however many a user has.
    """
    return _feed(t, n, user_ids, ["id", "utilisateur_id", "lu", "type", "message", "created_at"])


def _feed(t: Tables, n: int, user_ids, columns: list[str]) -> DataFrame:
    notes = restrict(t.notifications, "utilisateur_id", user_ids).select(*columns)
    order = [newest_first("created_at"), F.col("id")]
    w = Window.partitionBy("utilisateur_id").orderBy(*order)
    ranked = first_rows(notes, n, order, ["utilisateur_id"]).withColumn("rang", F.row_number().over(w))
    return ranked.where(F.col("rang") <= n).select(*columns, F.col("rang").cast("int"))


def unread_notification_counts(t: Tables, n: int = FEED_SIZE, user_ids=None) -> DataFrame:
    """Unread notifications among each user's ``n`` newest; NULL ``lu`` is unread, 0 if none."""
    unread = (
        _feed(t, n, user_ids, ["id", "utilisateur_id", "lu", "created_at"])
        .groupBy("utilisateur_id")
        .agg(F.count_if(~F.coalesce(F.col("lu"), F.lit(False))).alias("non_lues"))
    )
    users = restrict(t.utilisateurs.select(F.col("id").alias("utilisateur_id")), "utilisateur_id", user_ids)
    return users.join(unread, "utilisateur_id", "left").select(
        "utilisateur_id", F.coalesce("non_lues", F.lit(0)).cast("bigint").alias("non_lues")
    )
