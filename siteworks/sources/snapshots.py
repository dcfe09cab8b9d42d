"""Creation of stored tables from the tracking tables, and the JSON export."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.model import TRACKING_TABLES
from siteworks.sources.tables import scan_table, table_path


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(make(path), make(new_path)):
        raise OSError(f"could not move {path} to {new_path}")


def create_table_snapshots(spark: SparkSession, source: str, target: str,
                           tables: tuple[str, ...] = TRACKING_TABLES) -> DataFrame:
    """Create every absent table under ``target`` from ``source``; report what was done.

    Tables are read with their declared types, never inferred, so a stored value
    that does not fit makes the job fail. An existing table is left untouched, so
    a second run reports ``cree`` false everywhere. A table gets its name only when
    it is complete; a folder of that name that some other writer left unfinished is
    set aside, not removed. Returns (table, lignes, cree),
    where lignes counts the rows read, repeated rows included.
    """
    def create(name: str) -> bool:
        path = table_path(target, name)
        if _exists(spark, f"{path}/_SUCCESS"):
            return False
        run = uuid.uuid4().hex
        scan_table(spark, name, source).write.mode("errorifexists").parquet(f"{target}/_{name}-{run}")
        if _exists(spark, path):
            _rename(spark, path, f"{target}/_{name}-{run}-unfinished")
        _rename(spark, f"{target}/_{name}-{run}", path)
        return True

    # Each table is an independent Spark job: a few run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        created = dict(zip(tables, pool.map(create, tables)))
    counts = [
        scan_table(spark, name, source).agg(F.count(F.lit(1)).alias("lignes"))
        .select(F.lit(name).alias("table"), "lignes", F.lit(created[name]).alias("cree"))
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def budget_documents(budget_detail: DataFrame) -> DataFrame:
    """One JSON document per project, in the shape of the budget page.

    Keys: chantier_id, budget {alloue, utilise, revenu, solde, pourcentage_utilise,
    reste}, depenses_par_categorie, revenus_par_source, nb_depenses, nb_revenus.
    Decimals are written as exact JSON numbers and NULL fields are kept.
    """
    doc = F.struct(
        "chantier_id",
        F.struct("alloue", "utilise", "revenu", "solde", "pourcentage_utilise", "reste").alias("budget"),
        "depenses_par_categorie",
        "revenus_par_source",
        "nb_depenses",
        "nb_revenus",
    )
    return budget_detail.select("chantier_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def export_json_lines(documents: DataFrame, folder: str) -> str:
    """Write the documents as JSON lines files into a new ``folder``."""
    documents.select("document").write.mode("errorifexists").text(folder)
    return folder


def export_json(df: DataFrame, folder: str) -> str:
    """Write any result as JSON lines into a new ``folder``, keeping nested lists
    and structs and writing NULL fields as ``null`` instead of dropping them."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    return folder
