"""Photo files: the stored bytes behind the photo manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_PREFIX = "/uploads/"


def photo_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an upload folder as (url, content, length).

    Read with the ``binaryFile`` source; the url is the manifest's form of the
    file name. Files are read by executors, never through the driver.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(F.concat(F.lit(URL_PREFIX), name).alias("url"), "content", "length")


def photo_content(photos: DataFrame, files: DataFrame) -> DataFrame:
    """Every photo of the manifest with its file bytes; a missing file gives NULL."""
    return photos.join(files, "url", "left").withColumn("fichier_present", F.col("content").isNotNull())
