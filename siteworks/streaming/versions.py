"""Tables that a stream keeps current: each micro-batch writes a new version.

Readers open the newest complete version, whatever the number of micro-batches.
A retried micro-batch starts again from the version before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.session import delete_folders


class VersionedTable:
    """The versions of one table under ``folder``.

    Of the versions written in this run the newest two stay, so that readers can finish.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: list[str] = []

    def _complete(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f.getPath() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(p.getName().split("=")[1]) for p in found
                      if p.getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one before a micro-batch; None if there is none."""
        known = [v for v in self._complete() if before is None or v < before]
        return self.spark.read.parquet(f"{self.folder}/version={known[-1]}") if known else None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as the version of a micro-batch."""
        path = f"{self.folder}/version={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self.written.append(path)
        delete_folders(self.spark, self.written[:-2])
        del self.written[:-2]
