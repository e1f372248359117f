"""Spark session helpers.

Every job in this package runs on a session with a UTC clock, adaptive query
execution (runtime re-planning, partition coalescing and skew-join splitting)
and a shared work area for written tables, stores, checkpoints and models.

The work area lives under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private folder of its own, as in tests.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package runs with.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "smogline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; calendar keys are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local session without one gets a fresh private folder; any other
    session must name a shared folder, since executors can be lost and
    machine-local folders do not survive that.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (for example on "
                "HDFS or object storage) so that written tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="smogline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    return posixpath.join(root, "smogline-work", f"{name}-{uuid.uuid4().hex[:12]}")
