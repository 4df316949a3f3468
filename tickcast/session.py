"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall time (quote timestamps are UTC wall
#: time without zone), adaptive execution for skewed keys and small shuffles,
#: and Arrow for the grouped pandas kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "tickcast",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stores written by the jobs and lineage cuts all live
    below it, so on a cluster it must be a shared file system. It is read from
    the session (or the checkpoint folder already set on its SparkContext);
    the library never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; its own
        # scratch folder serves, as in tests.
        root = tempfile.mkdtemp(prefix="tickcast-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tickcast/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where an expensive step (a grouped Python fit, say) feeds several
    consumers; the checkpoint files live below ``spark.checkpoint.dir``, so a
    lost executor does not force the step to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Tasks for steps that compute much on few bytes.

    By their bytes alone, adaptive execution would leave such steps to a few tasks.
    """
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


_SHIPPED_CONF = "tickcast.pythonPackageShipped"
_archives: list[tempfile.TemporaryDirectory] = []


def ship_package(spark: SparkSession) -> None:
    """Make ``tickcast`` importable in Python workers (once per application).

    Functions run by the workers are pickled by reference to their module. The
    package is zipped on the driver, and ``addPyFile`` hands it to every
    executor; the archive goes when the driver's Python ends.
    """
    if spark.conf.get(_SHIPPED_CONF, "") == spark.sparkContext.applicationId:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="tickcast-")
    _archives.append(folder)
    archive = os.path.join(folder.name, "tickcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for parent, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(parent, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, spark.sparkContext.applicationId)
