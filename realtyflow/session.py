"""Session settings the jobs rely on, and where they publish their tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "spark.realtyflow.store.root"


def use_utc(spark: SparkSession) -> None:
    """Business dates are UTC: bare dates are midnight UTC and months are UTC months."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder, as tests do; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="realtyflow-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs publish versioned tables.

    ``spark.realtyflow.store.root`` if set, else a folder inside the shared
    checkpoint folder.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/realtyflow"
