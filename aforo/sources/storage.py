"""Where jobs keep state: the shared checkpoint folder and the layered warehouse.

On a cluster, intermediate state (checkpoints, staging copies, streaming
progress) must live in a folder every executor and the driver can reach. The
cluster names it in ``spark.checkpoint.dir``; jobs read it from the session.
Only a local-mode session without that setting gets a fresh folder under the
system temporary directory, which is then shared by construction.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Folder chosen for a local-mode application that names no checkpoint folder.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        if sc.applicationId not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="aforo-")
        return _LOCAL_FOLDERS[sc.applicationId]
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the checkpoint folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    base = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (``checkpoint``), so a lost executor does not
    force recomputation from the raw inputs and plans stay short in loops.

    The plan is persisted while the checkpoint is written, because writing a
    reliable checkpoint of an unpersisted plan computes it twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging copies)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Warehouse:
    """Layered Parquet tables under one root: ``{root}/{layer}/{table}``.

    Writes replace a table in full. A table whose new content is computed from
    its own old content is first staged in the shared folder, because Spark
    cannot overwrite a path it is reading. Replacement is not atomic; one
    writer per table is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def write(self, df: DataFrame, layer: str, table: str, staged: bool = False) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return the stored table."""
        target = self.path(layer, table)
        if staged:
            staging = new_work_dir(self.spark, f"staging-{layer}-{table}")
            df.write.mode("overwrite").parquet(staging)
            self.spark.read.parquet(staging).write.mode("overwrite").parquet(target)
            remove_own(self.spark, staging)
        else:
            df.write.mode("overwrite").parquet(target)
        return self.read(layer, table)
