"""Each user's notification feed, kept current while notifications and read marks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import first_rows, newest_first
from siteworks.model import SCHEMAS
from siteworks.operators.access import with_decisions
from siteworks.operators.activity import FEED_SIZE
from siteworks.sources.requests import parse_requests
from siteworks.sources.tables import scan_table
from siteworks.streaming.ledger import read_stream
from siteworks.streaming.versions import VersionedTable

NOTE = SCHEMAS["notifications"].names
ONE, ALL = "/api/notifications/:id/lu", "/api/notifications/tous/lus"


def _asking_to_mark(requests: DataFrame) -> DataFrame:
    """The few requests of the log that may mark notifications as read."""
    return requests.where((F.col("method") == "PUT") & F.col("path").startswith("/api/notifications/"))


def read_marks(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted 'mark as read' requests as (utilisateur_id, id, jusqu_a).

    A mark names one notification, or with a NULL id all created up to ``jusqu_a``.
    """
    asked = parse_requests(_asking_to_mark(requests))
    allowed = with_decisions(asked.where(F.col("route").isin(ONE, ALL)), users).where("decision = 200")
    return _merged_marks(allowed.select(F.col("actor_id").alias("utilisateur_id"), F.when(F.col("route") == ONE, F.col("cible")).alias("id"),
                                        F.col("received_at").alias("jusqu_a")))


def _merged_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("utilisateur_id", "id").agg(F.max("jusqu_a").alias("jusqu_a"))


def ranked_feed(notes: DataFrame, marks: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` newest of ``notes`` with their rank, as stored (``lu_recu``) and with marks applied (``lu``)."""
    order = [newest_first("created_at"), F.col("id")]
    place = F.row_number().over(Window.partitionBy("utilisateur_id").orderBy(*order))
    newest = first_rows(notes, n, order, ["utilisateur_id"]).withColumn("rang", place.cast("int")).where(F.col("rang") <= n)
    one = marks.where("id is not null").select("utilisateur_id", "id", F.lit(True).alias("_one"))
    every = marks.where("id is null").select("utilisateur_id", F.col("jusqu_a").alias("_all"))
    read = F.coalesce("_one", F.col("_all").isNotNull() & F.coalesce(F.col("created_at") <= F.col("_all"), F.lit(True)))
    # Ranking has put each user's rows together, as the first join needs them.
    return newest.join(every, "utilisateur_id", "left").join(one, ["utilisateur_id", "id"], "left").select(
        *[F.when(read, F.lit(True)).otherwise(F.col("lu")).alias("lu") if c == "lu" else c for c in NOTE],
        "rang", F.col("lu").alias("lu_recu"))


def run_notification_feed(spark: SparkSession, location: str, out: str, n: int = FEED_SIZE, max_files: int | None = None) -> DataFrame:
    """Keep the ``n`` newest notifications of each user current until all files are consumed.

    Only the feed itself and the marks are carried from one micro-batch to the
    next: a notification that has fallen out of the feed can never come back, and a
    copy of one changes nothing. Marks are kept, as they may arrive before their
    notification. Calling it again with the same ``out`` resumes where it stopped.
    """
    notes = read_stream(spark, "notifications", location, max_files).select(F.struct(*NOTE).alias("note"))
    asked = SCHEMAS["api_requests"].names
    # A micro-batch is kept for two passes, so the other requests are dropped as they are read.
    requests = _asking_to_mark(read_stream(spark, "api_requests", location, max_files)).select(F.struct(*asked).alias("requete"))
    users = scan_table(spark, "utilisateurs", location)
    feed, marks = VersionedTable(spark, f"{out}/fil"), VersionedTable(spark, f"{out}/marques")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_marks = read_marks(batch.where("requete is not null").select("requete.*"), users)
            known = marks.read(before=batch_id)
            marks.write(batch_id, new_marks if known is None else _merged_marks(known.unionByName(new_marks)))
            arrived = batch.where("note is not null").select("note.*")
            shown = feed.read(before=batch_id)
            if shown is not None:
                arrived = arrived.unionByName(shown.drop("lu").withColumnRenamed("lu_recu", "lu").select(*NOTE))
            feed.write(batch_id, ranked_feed(arrived, marks.read(before=batch_id + 1), n))
        finally:
            batch.unpersist()

    query = (
        notes.unionByName(requests, allowMissingColumns=True)
        .writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return feed.read().select("id", "utilisateur_id", "lu", "type", "message", "created_at", "rang")
