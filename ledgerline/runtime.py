"""Session-level helpers: where a job may write scratch data, and run clocks."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if the session sets one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for one run's tables and staging data.

    It lives under the session's checkpoint folder, which a cluster shares between
    executors. Only a local session without that setting falls back to a new
    temporary folder, since on a cluster a machine-local folder is not visible to
    the executors.
    """
    base = checkpoint_dir(spark)
    name = f"ledgerline-{purpose}-{uuid.uuid4().hex[:12]}"
    if base:
        return f"{base}/{name}"
    if _is_local(spark):
        return tempfile.mkdtemp(prefix=f"{name}-")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder, or pass a warehouse root explicitly"
    )


def local_path(uri: str) -> str:
    """File-system path of a file: URI (or a plain path)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def now_ntz() -> _dt.datetime:
    """Current wall-clock time without zone, to microseconds."""
    return _dt.datetime.now().replace(tzinfo=None)


def stage(df: DataFrame, spark: SparkSession, label: str = "stage") -> DataFrame:
    """Write a frame once to the shared scratch area and read it back.

    Cuts the lineage so that later actions reread the written files instead of
    recomputing the shuffles behind them; a lost executor then costs a reread, not
    a recompute.
    """
    path = f"{scratch_root(spark, label)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def written_once(spark: SparkSession, *frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Frames that several jobs read, written to the shared scratch area and removed at the end."""
    root = scratch_root(spark, "shared")
    try:
        for i, frame in enumerate(frames):
            frame.write.parquet(f"{root}/{i}")
        yield [spark.read.schema(frame.schema).parquet(f"{root}/{i}") for i, frame in enumerate(frames)]
    finally:
        remove_own(spark, root)


def hadoop_fs(spark: SparkSession, uri: str):
    """The Hadoop file system that serves a URI, with a Path factory."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jvm.org.apache.hadoop.fs.Path


def path_exists(spark: SparkSession, uri: str) -> bool:
    fs, Path = hadoop_fs(spark, uri)
    return bool(fs.exists(Path(uri)))


def remove_own(spark: SparkSession, uri: str) -> None:
    """Delete a folder this run created (staging output only)."""
    fs, Path = hadoop_fs(spark, uri)
    p = Path(uri)
    if fs.exists(p):
        fs.delete(p, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python inside tasks (pandas functions, stateful streaming) call
    this once per Spark application; the package is zipped and added with
    `addPyFile`, which distributes it with the application's files.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ledgerline-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "ledgerline"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
