"""Typed scans of the tracking tables and snapshot writes.

A table is a folder (or file) of Parquet. It is always read with its declared
schema, so a column whose stored type does not fit makes the read fail rather
than be coerced silently. Changes never overwrite a table: they go to a new
snapshot folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from siteworks.model import SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (``<location>/<name>.parquet``)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Read one tracking table with its declared schema.

    Projections and filters applied later reach the Parquet scan, so a job that
    needs two columns reads two columns.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    path = table_path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    return reader.load(path)


@dataclass
class Tables:
    """Lazy bundle of the tracking tables found under one location.

    Attribute access reads the table on first use; ``replace`` returns a bundle
    in which some tables are swapped for new DataFrames (a new snapshot).
    """

    spark: SparkSession
    location: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.location is None:
            raise KeyError(f"table {name} was not given")
        df = scan_table(self.spark, name, self.location)
        self.overrides[name] = df
        return df

    def replace(self, **tables: DataFrame) -> "Tables":
        return Tables(self.spark, self.location, {**self.overrides, **tables})

    def with_snapshot(self, folder: str) -> "Tables":
        """This bundle with every table that ``folder`` holds a snapshot of read from there.

        A change job writes new snapshots of the tables it changed only; this
        chains jobs: later reads see the changed tables and the others as before.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        found = {}
        for name in SCHEMAS:
            path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
            if path.getFileSystem(conf).exists(path):
                found[name] = scan_table(self.spark, name, folder)
        return self.replace(**found)


def load_tables(spark: SparkSession, location: str) -> Tables:
    """All tracking tables under ``location``, read lazily with declared schemas."""
    return Tables(spark, location)


def tables_from(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A bundle built from DataFrames in memory (tests, callers with other sources)."""
    return Tables(spark, None, dict(frames))


def write_snapshot(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as table ``name`` in a new snapshot folder and return its path.

    The folder must be new: ``errorifexists`` refuses to replace anything, so a
    table being read can never be overwritten.
    """
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``write_snapshot``."""
    return spark.read.parquet(table_path(folder, name))


def scan_jdbc(spark: SparkSession, name: str, url: str, properties: dict[str, str],
              lower: int, upper: int, partitions: int) -> DataFrame:
    """Read one tracking table from a relational database over JDBC.

    The read is split into ``partitions`` ranges of ``id`` between ``lower`` and
    ``upper`` so executors read in parallel; the declared schema is applied by
    casting, so a value that does not fit fails the job.
    """
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties)
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
