"""Where jobs keep written tables, progress and checkpoints.

Everything a job writes goes under one shared folder: the session's
``spark.checkpoint.dir``, which on a cluster names storage every executor can
reach. Only a local session with no such setting gets a fresh folder of its
own, so tests and local runs work without configuration.

Jobs never delete or overwrite: a rerun writes a new version folder, and
readers take the newest version whose write committed. Old versions are left
for the storage's retention rules.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables, progress and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location for a named table; reruns write to the same place."""
    return f"{shared_root(spark)}/ledgerloom/tables/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_root(spark)}/ledgerloom/runs/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new place under the shared folder and read them back.

    Later plans start from the written table and carry nothing of what made it,
    which keeps the planning of long loops short.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path, _ = _fs(spark, folder)
    return bool(fs.exists(path))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark job finished writing the folder (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Set the marker that Spark's own writes leave, for files written in another way."""
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")).close()


def local_folder(spark: SparkSession, folder: str) -> str | None:
    """The plain path of a folder on a local or mounted disk, None for other storage."""
    fs, path, _ = _fs(spark, folder)
    return fs.makeQualified(path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Child folders whose names start with ``prefix``, sorted by name."""
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [
        s.getPath().toString()
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]
    return sorted(names)


def new_version(folder: str) -> str:
    """A new version folder under ``folder``; names sort in creation order."""
    return f"{folder.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest committed version folder under ``folder``, or None."""
    done = [v for v in subfolders(spark, folder, "v=") if committed(spark, v)]
    return done[-1] if done else None
