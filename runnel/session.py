"""Session settings and shared working folders.

Jobs that write intermediate or final files (sinks, staged replays, checkpoints) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. The folder is read
from the running session; a machine-local temporary folder is only ever used when the
session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "runnel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's files.

    Uses the session's checkpoint folder. When none is set and the session runs in local
    mode, a fresh temporary folder is created and registered as the checkpoint folder; on a
    cluster a missing setting is an error, since executors on other machines could not see
    a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runnel-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark).rstrip('/')}/runnel/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the driver can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    """Create a local folder (for embedded stand-ins such as the Derby database)."""
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p


def ensure_workers_import(spark: SparkSession) -> None:
    """Let Python workers of a local session import this package.

    Operators that run Python inside tasks (``mapInPandas``, stateful stream functions,
    Python data sources) pickle references to this package. On a cluster the package is
    installed on the executors (or shipped with ``--py-files``); a local session gets the
    package's parent folder added to its workers' ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop's file system (any shared storage)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
