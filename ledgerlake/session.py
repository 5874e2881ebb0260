"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar maths and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    Catalog connectors such as Iceberg or Kafka are added through ``extra``
    (for example ``spark.sql.catalog.lake``) and their jars through
    ``spark.jars.packages``; nothing here depends on them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # No web UI unless asked for through ``extra``.
    for key, value in {"spark.ui.enabled": "false", **SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs assume, on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the session's setting is
    used as is.  Only a local-mode session without the setting gets a fresh
    folder of its own, as tests do.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None and sc.getCheckpointDir():
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        # The setting is fixed at start-up; a local session without it gets a
        # checkpoint folder of its own through the context instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    elif sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with Python-side operators (grouped-map state functions) need the
    package on every executor.  On a cluster it must be installed there or
    passed with ``--py-files``; a local session gets it from a zip of the
    package handed to ``addPyFile``.
    """
    flag = "spark.ledgerlake.shipped"
    if spark.conf.get(flag, "0") == "1":
        return
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-lib-"), "ledgerlake")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "ledgerlake")
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    spark.conf.set(flag, "1")
