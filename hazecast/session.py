"""Session helpers: building a session and locating the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "hazecast", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps in the store are wall-clock values (``TIMESTAMP_NTZ``), so the
    session zone only matters for landing instants; it is pinned to UTC so that
    results do not depend on the machine running them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh local folder;
    on a cluster a missing setting is an error, because a machine-local folder
    is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hazecast-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hazecast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from that table.

    The plan runs once (``checkpoint()`` on an uncached plan runs it twice),
    later stages read only the columns they need, and a lost executor costs a
    re-read of the table rather than a recomputation of everything before it.
    The table is deleted when the application ends.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    context = df.sparkSession.sparkContext
    written = context._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(written)
    return df.sparkSession.read.parquet(path)


def limit_math_threads(spark: SparkSession) -> None:
    """Let the math of each Python task use as many threads as the task has cores, unless the session says otherwise.

    In local mode, matrix products of every task would start a thread for each core of the machine. Tasks that
    run side by side then wait for each other's threads. It holds for functions that are defined afterwards.
    """
    context = spark.sparkContext
    context.environment.setdefault("OMP_NUM_THREADS", context.getConf().get("spark.task.cpus", "1"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work.

    A small file may scan as one or two partitions (one per row group);
    decoding JSON there would leave most cores idle. Inputs that already have
    at least as many partitions as the cluster has slots are left as they are,
    so large scans pay no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a stream finds all files of a named table.

    A table is one file or a folder of part files. A missing table is an error,
    since a stream over no files would end without a word.
    """
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (path, None) if status.isDirectory() else (data_dir, f"{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    """Location of one named table inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
