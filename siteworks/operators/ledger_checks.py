"""Clean-up of the money ledgers: one standard ledger, and posts that were booked twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by, left_join_spread, plain_text
from siteworks.operators.changes import exists_in
from siteworks.operators.inserts import insert_expenses, insert_revenues
from siteworks.operators.sequence import carry_forward
from siteworks.sources.tables import Tables

REPEAT_SECONDS = 60


def standardise_ledgers(t: Tables) -> DataFrame:
    """Every entry of both ledgers once, with its category in one spelling and the faults found in it.

    ``anomalies`` lists them in alphabetical order and is empty for a sound entry:
    no date, no amount, an unknown project or stage, or a stage of another project.
    """
    same = ["id", "chantier_id", "etape_id", "date", "montant"]
    parts = []
    for ledger, registre, key in (("depenses", "depense", "categorie"), ("revenus", "revenu", "source")):
        nature = plain_text(F.col(key))
        parts.append(distinct_by(t.get(ledger), "id", *same, key).select(
            F.lit(registre).alias("registre"), *same,
            F.when(nature.isNull() | (nature == ""), "autre").otherwise(nature).alias("nature")))
    entries = exists_in(parts[0].unionByName(parts[1]), "chantier_id", t.chantiers, "_project_ok")
    stages = t.etapes.select(F.col("id").alias("_stage"), F.col("chantier_id").alias("_stage_project"))
    entries = left_join_spread(entries, stages, "etape_id", "_stage")
    faults = F.array_compact(F.array(
        F.when(F.col("date").isNull(), "date"),
        F.when(F.col("etape_id").isNotNull() & F.col("_stage").isNull(), "etape"),
        F.when(F.col("_stage").isNotNull() & ~F.col("_stage_project").eqNullSafe(F.col("chantier_id")), "etape_autre_projet"),
        F.when(F.col("montant").isNull(), "montant"),
        F.when(~F.col("_project_ok"), "projet"),
    ))
    return entries.select("registre", *same, "nature", faults.alias("anomalies"))


def repeated_ledger_posts(t: Tables) -> DataFrame:
    """Accepted expense and revenue posts that repeat an equal one received at most a minute before.

    ``premier_seq`` is the post that began the unbroken run of repeats. Equal posts
    are compared hour by hour, with the last one of the hour before carried over, so
    a post that is sent all the time does not gather in one task.
    """
    posts = None
    for op, registre in ((insert_expenses, "depense"), (insert_revenues, "revenu")):
        accepted = op(t).requests.where(F.col("motif").isNull()).select(
            "seq", "received_at", F.lit(registre).alias("registre"),
            F.col("_v_chantier_id").alias("chantier_id"), F.col("_v_montant").alias("montant"),
            F.sha2(F.to_json(F.struct("actor_id", "path", "content_type", "body")), 256).alias("_post"),
            (F.unix_date(F.to_date("received_at")) * 24 + F.hour("received_at")).alias("_hour"))
        posts = accepted if posts is None else posts.unionByName(accepted)
    hour_before = posts.groupBy("_post", (F.col("_hour") + 1).alias("_hour")).agg(F.max("received_at").alias("_carried"))
    in_hour = Window.partitionBy("_post", "_hour").orderBy("received_at", "seq")
    previous = F.coalesce(F.lag("received_at").over(in_hour), "_carried")
    repeat = F.coalesce(F.col("received_at") <= previous + F.make_dt_interval(secs=F.lit(REPEAT_SECONDS)), F.lit(False))
    posts = (posts.join(hour_before, ["_post", "_hour"], "left").withColumn("_repeat", repeat)
             .withColumn("_first", F.when(~F.col("_repeat"), F.col("seq")))
             .withColumn("_place", F.struct("received_at", "seq")))
    runs = carry_forward(posts, "_post", "_place", ["_first"], block=F.col("_hour"))
    return runs.where("_repeat").select("seq", F.col("_first_so_far").alias("premier_seq"), "registre", "chantier_id", "montant")
