"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process on this machine."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests, with AQE on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("crowdpulse")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session that
    leaves it unset gets a fresh folder of its own, so a cluster job never falls
    back to a machine-local path.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="crowdpulse-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if is_local(spark) and ":/" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Python tasks (``mapInPandas``) import the package on the workers. A cluster
    job ships it with ``spark-submit --py-files`` or installs it on the executors;
    a local session gets a zip of the package added with ``addPyFile``, once.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not is_local(spark):
        return
    import zipfile

    import crowdpulse

    package_dir = os.path.dirname(os.path.abspath(crowdpulse.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="crowdpulse-pyfiles-"), "crowdpulse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
