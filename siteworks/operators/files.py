"""Stored image files: photos with their bytes, and an audit of the upload store.

``uploads`` holds one row for each stored file. Of several files under one path
the latest counts (NULL time is earliest), among equals the one with the highest
id. File contents are never shuffled to find it: that is decided on ids alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.sources.tables import Tables


def _current_files(uploads: DataFrame) -> DataFrame:
    """(path, file_id) of the file that counts for each path; NULL times sort first in a struct."""
    return uploads.groupBy("path").agg(F.max_by("id", F.struct("modificationTime", "id")).alias("file_id"))


def photo_content(t: Tables, uploads: DataFrame) -> DataFrame:
    """Every photo with the bytes of its stored file; ``trouve`` is false when there is none."""
    wanted = t.photos.select(F.col("url").alias("path")).distinct()
    current = _current_files(uploads.select("id", "path", "modificationTime").join(wanted, "path", "left_semi"))
    files = (uploads.select(F.col("id").alias("file_id"), "content").join(current, "file_id")
             .dropDuplicates(["file_id"]).select(F.col("path").alias("url"), "content", F.lit(True).alias("found")))
    return t.photos.select("id", "etape_id", "url").join(files, "url", "left").select(
        "id", "etape_id", "url", F.coalesce("found", F.lit(False)).alias("trouve"),
        F.octet_length("content").cast("bigint").alias("taille"), F.col("content").alias("contenu"))


def audit_stored_files(t: Tables, uploads: DataFrame) -> DataFrame:
    """For each stored file whether it is still used, and the lowest id with the same content.

    Contents are compared by their SHA-256 digest, so only digests are shuffled.
    """
    files = uploads.select(
        "id", "path", "modificationTime", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("taille"),
        F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest")).distinct()
    urls = t.photos.select(F.col("url").alias("path")).unionByName(t.chantier_documents.select(F.col("url").alias("path")))
    used = _current_files(files.join(urls.distinct(), "path", "left_semi")).select(
        F.col("file_id").alias("id"), F.lit(True).alias("used"))
    first = files.groupBy("digest").agg(F.min("id").alias("premier_id"))
    return files.join(used, "id", "left").join(first, "digest").select(
        "id", "path", "taille", F.coalesce("used", F.lit(False)).alias("utilise"), "premier_id")
