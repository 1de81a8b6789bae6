"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All ride, point and series times are UTC; make Spark read and print them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). Where neither is set, a session that runs on this machine alone
    gets a fresh temporary folder; on a cluster such a folder would vanish with
    the machine, so jobs refuse to run.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running streaming or staged jobs"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    A table stored as a few files that can't be split is scanned by as few tasks.
    Set ``spark.eventflow.readPartitions`` to deal the rows of every table read
    over that many partitions first."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get("spark.eventflow.readPartitions", None)
    return table.repartition(int(partitions)) if partitions else table


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under a folder, if it exists."""
    fs, hpath = _fs_path(spark, path)
    return [str(s.getPath()) for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def table_stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path that streams the files of table ``<folder>/<name>.parquet``.

    A table stored as a folder of files streams as that folder. A table
    stored as one file is matched by a glob, because a stream source must
    list a folder."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return path
    return f"{folder.rstrip('/')}/{name}.parq[u]et"
