"""Session defaults and the shared scratch location of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans
# shuffles at run time (coalescing small partitions, splitting skewed join
# partitions), and partial aggregation keeps hot keys cheap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Extra settings once a session runs off a single machine (set at run time,
# after the master is known): start every shuffle with many
# partitions (about 128 MB each at 500 GB of shuffle data) and let adaptive
# execution coalesce them, so a large aggregate or join never runs in a few
# huge tasks, and keep streaming state in RocksDB rather than the heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4096",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wxframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package's defaults.

    On a cluster, leave ``master`` unset so spark-submit decides; once the
    session runs on anything but a single machine, the cluster settings
    apply too.  ``conf`` overrides both.
    """
    conf = dict(conf or {})
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in CLUSTER_CONF.items():
            if key not in conf:
                spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh temporary folder, since
    there every task runs on this machine; on a cluster the setting is
    required, because a machine-local folder would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="wxframe-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write scratch tables need "
        "a shared folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/wxframe/{name}-{uuid.uuid4().hex}"


# Spark keeps shuffle files for as long as a DataFrame might be run again.  A
# scratch table is read back instead, so its shuffle files can go once it is written.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a Parquet table in a new ``folder``, read back.

    Cuts the lineage, and frees the disk that the shuffles behind ``df`` took.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(folder)


def drop_stored(spark: SparkSession, folder: str) -> None:
    """Delete a table that this run wrote with ``stored`` and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
