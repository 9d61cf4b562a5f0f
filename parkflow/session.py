"""Session settings and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or exports put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting, a fresh temporary folder is created and registered; on a cluster the setting
is required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "parkflow",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, set up once per session."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="parkflow-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def storage(spark: SparkSession, path: str):
    """The file system Spark itself uses for a path, and the path in full.

    So a path without a scheme lies where Spark's readers and writers look for it: on the
    cluster's default file system, not on this machine's disk.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(target)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root, named for its purpose."""
    filesystem, path = storage(spark, f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}")
    filesystem.mkdirs(path)
    return path.toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder made by this package in the same run (parts, per-batch tables)."""
    filesystem, target = storage(spark, path)
    filesystem.delete(target, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Zips the package into the shared checkpoint folder and adds it with ``addPyFile``,
    as ``--py-files`` would at submit time.
    """
    import shutil

    conf_key = "parkflow.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    filesystem, target = storage(spark, f"{fresh_dir(spark, 'pyfiles')}/parkflow.zip")
    with tempfile.TemporaryDirectory() as here:
        archive = shutil.make_archive(os.path.join(here, "parkflow"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="parkflow")
        with open(archive, "rb") as packed:
            out = filesystem.create(target)
            out.write(packed.read())
            out.close()
    spark.sparkContext.addPyFile(target.toString())
    spark.conf.set(conf_key, "true")
