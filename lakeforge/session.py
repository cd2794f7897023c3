"""Spark session settings and shared scratch locations.

Jobs that write intermediate tables, checkpoints or sinks put them under the
cluster's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
is a shared file system every executor can reach.  Only when a session has no
checkpoint directory (a local test run) is a fresh temporary one chosen.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Stages that run Python (Arrow batch functions, pandas UDFs) unpickle
    functions of this package on the executors, which may not have it
    installed.  The package is zipped on the driver and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lakeforge-pkg-"), "lakeforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores.

    Used before Python stages whose cost per row is high: a table stored as a
    few large files would otherwise run them on a few tasks.  Inputs that are
    already well partitioned are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for Python stages that hold much more than a batch's own bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lakeforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back, cutting lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class CommitLog:
    """Append-only record of finished micro-batches, kept as a small Parquet table.

    Each streamed batch writes its results to folders of its own and then
    appends ``(batch_id, name, path)`` per result here.  A replayed batch
    rewrites the same folders and appends the same entries again, so readers
    take the newest entry per name among the batches they may see.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/commits"

    def append(self, batch_id: int, paths: dict[str, str]) -> None:
        rows = [(int(batch_id), name, path) for name, path in paths.items()]
        self.spark.createDataFrame(rows, "batch_id long, name string, path string").coalesce(1) \
            .write.mode("append").parquet(self.path)

    def latest(self, before: int | None = None) -> dict[str, str]:
        """Newest committed path per name, among batches before ``before`` when given."""
        if not path_exists(self.spark, self.path):
            return {}
        log = self.spark.read.parquet(self.path)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        newest = log.groupBy("name").agg(F.max_by("path", "batch_id").alias("path")).collect()
        return {r["name"]: r["path"] for r in newest}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_file(spark: SparkSession, path: str) -> None:
    """Remove one file on its file system; only for files that the calling job wrote itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)


def stream_path(path: str) -> str:
    """A path a file stream source accepts: a single file becomes a glob matching exactly that file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    stem, dot, ext = name.rpartition(".")
    if not dot or not stem:
        return path
    return f"{folder}/{stem[:-1]}[{stem[-1]}].{ext}"
