"""Session settings and the shared working folder of a job.

Jobs that write snapshots, quarantine tables or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never loses written state. Each run
takes a fresh sub-folder, so nothing that is being read is ever overwritten.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on any cluster size: adaptive execution
# re-plans joins from runtime sizes, splits skewed partitions and coalesces
# small ones; times carry no zone, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Additional settings for a large shared cluster: coalesce shuffle partitions
# to the advisory size rather than to the most parallel split, and keep
# streaming state in RocksDB on executor disks. Combine with
# ``spark.sql.shuffle.partitions`` from ``shuffle_partitions_for``.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partition count for jobs reading ``input_bytes``.

    One partition per ``partition_bytes`` of input (at least 8), so the largest
    shuffle of a ledger fits executor memory; adaptive execution then coalesces
    the small ones. About 400,000 for 100 TB.
    """
    return max(8, -(-input_bytes // partition_bytes))


def build_session(master: str = "local[*]", app: str = "siteworks", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set in a local session (tests, a laptop), a fresh folder is
    created and registered. On a cluster an unset folder is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A local session without a setting: register a fresh folder on the
        # context, where the next call finds it.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="siteworks-"))
        root = sc._jsc.sc().getCheckpointDir().get()
    elif not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/siteworks/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used where one decided set of changes feeds several outputs (result rows,
    new snapshots, quarantine): it is computed once, the plans that follow start
    from files, and a lost executor only costs re-reading them. (A reliable RDD
    checkpoint would compute its input a second time to write it.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/siteworks/staged/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _staged().append(path)
    return spark.read.parquet(path)


# Staged folders written by this process, per thread, and only those may be
# released: jobs running side by side in other threads keep theirs.
_LOCAL = threading.local()


def _staged() -> list[str]:
    if not hasattr(_LOCAL, "paths"):
        _LOCAL.paths = []
    return _LOCAL.paths


@contextmanager
def staging(spark: SparkSession):
    """Release, on exit, the staged folders that ``materialize`` wrote inside the block.

    Wrap a job whose outputs are all written inside the block; folders staged
    elsewhere (before the block, in other threads, or by other work) are left alone.
    """
    paths = _staged()
    start = len(paths)
    try:
        yield
    finally:
        mine = paths[start:]
        del paths[start:]
        delete_folders(spark, mine)


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that the caller wrote in this run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)
