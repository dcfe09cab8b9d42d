"""Shared pieces of the jobs that apply logged write requests to the tables.

A change job selects one kind of request from the log, decides each request
(applied or refused with a reason), and produces new snapshots of the affected
tables. Parquet tables cannot be updated in place, so every change is a join
that yields a new DataFrame; nothing is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import left_join_spread
from siteworks.operators.access import with_decisions
from siteworks.sources.requests import parse_requests
from siteworks.sources.tables import Tables

# Columns of a request as received, kept with every decided request.
REQUEST_COLS = ["seq", "received_at", "actor_id", "method", "path", "content_type", "body"]

APPLIED = "applique"
REFUSED = "refuse"
NO_EFFECT = "sans_effet"


@dataclass
class ChangeSet:
    """Outcome of a change job.

    ``result`` has one row per request; ``tables`` the new snapshots by table
    name; ``quarantine`` the refused requests with their reason; ``purge`` the
    stored file urls to delete, when the job removes photos or documents;
    ``added`` the rows that an insert job appends, by table name, and ``requests``
    every request it decided, as received, with the reason and the stored values
    (``_v_<column>``).
    """

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    quarantine: DataFrame | None = None
    purge: DataFrame | None = None
    added: dict[str, DataFrame] = field(default_factory=dict)
    requests: DataFrame | None = None


def requests_for(t: Tables, method: str, *routes: str) -> DataFrame:
    """Distinct logged requests of one kind, parsed and with their access decision."""
    parsed = parse_requests(t.api_requests.where(F.col("method") == method))
    return with_decisions(parsed.where(F.col("route").isin(*routes)), t.utilisateurs)


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    out = None
    for cond, motif in rules:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(motif)) if out is None else out.when(cond, F.lit(motif))
    return out if out is not None else F.lit(None).cast("string")


def access_and_format() -> list[tuple[Column, str]]:
    """The two gates every request passes first: access, then a parsable body."""
    return [(F.col("decision") != 200, "acces"), (~F.col("valide"), "format")]


def resultat() -> Column:
    """'applique' when the request has no refusal reason, else 'refuse'."""
    return F.when(F.col("motif").isNull(), F.lit(APPLIED)).otherwise(F.lit(REFUSED))


def exists_in(df: DataFrame, key_col: str, table: DataFrame, flag: str, table_key: str = "id",
              unique: bool = True) -> DataFrame:
    """Add boolean ``flag``: whether ``key_col`` names a row of ``table``.

    A left join to the keys of ``table``. Keys that may repeat (``unique=False``)
    are made distinct first, so they cannot multiply the requests; unique keys
    are joined as they are, with no extra shuffle.
    """
    keys = table.select(F.col(table_key).alias("_k"))
    if not unique:
        keys = keys.distinct()
    keys = keys.withColumn(flag, F.lit(True))
    return (
        left_join_spread(df, keys, key_col, "_k")
        .drop("_k")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def high_water(table: DataFrame, key: str = "id") -> DataFrame:
    """One-row frame holding the largest existing id (0 for an empty table)."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_hw"))


def with_new_ids(df: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``new_id`` = largest existing id + seq: unique, above every existing id
    and rising with seq, with no global numbering pass. The high-water mark is a
    scalar subquery, computed once.
    """
    return df.withColumn("new_id", high_water(table).scalar() + F.col("seq"))


def quarantine_of(decided: DataFrame) -> DataFrame:
    """Refused requests with their reason and the request as received."""
    return decided.where(F.col("motif").isNotNull()).select(*REQUEST_COLS, "motif")


def only_applied(value: Column) -> Column:
    """``value`` for applied requests, NULL for refused ones."""
    return F.when(F.col("motif").isNull(), value)
