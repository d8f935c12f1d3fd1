"""Session settings and table access shared by every job."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with
#: skew-join splitting, and the RocksDB state store for streaming state.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tideline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that may be changed on a running session.

    Also ships this package to the executors once per session, so that the
    Python functions of the pandas-based operators can be loaded there.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(key, None) != SESSION_CONF[key]:
            spark.conf.set(key, SESSION_CONF[key])
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python files, once."""
    sc = _context(spark)
    session_id = sc.applicationId if sc is not None else str(id(spark))
    if session_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # addPyFile reads the archive on the driver and serves it to executors,
    # so it is built on the driver's file system: in the shared folder when
    # that is local, else in a folder of the driver.
    shared = shared_dir(spark)
    local = shared.removeprefix("file:") if shared.startswith(("/", "file:")) else None
    folder = os.path.join(local, "tideline") if local else tempfile.mkdtemp(prefix="tideline-code-")
    target = os.path.join(folder, f"code-{uuid.uuid4().hex[:12]}")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(session_id)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset on a
    local-mode session (tests, notebooks) is a fresh local folder created and
    registered; on a cluster an unset checkpoint dir is an error, because a
    machine-local folder is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = _context(spark)
    if sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tideline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "tideline", f"{name}-{uuid.uuid4().hex[:12]}")
