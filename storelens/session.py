"""Session helpers: shipping the package to executors and shared folders.

Intermediate tables and job outputs go under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary
folder, so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import importlib.metadata
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_ATTR = "_storelens_shipped"

# Settings for a large cluster reading tens of terabytes.  Adaptive execution
# starts from many shuffle partitions and coalesces them to about 256 MB each,
# splits skewed join partitions, and broadcasts a join side only when its
# measured size is under 64 MB.  File splits of 256 MB keep scan tasks few
# but small enough to fit executor memory.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "storelens", shuffle_partitions: int = 8,
                  **conf: str) -> SparkSession:
    """A session with the settings the reports assume (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming state (per item, per item and day, per order) can outgrow
        # executor memory; RocksDB keeps it on local disk, checkpointed.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Python-side page parsing runs in executors' Python workers, which must be
    able to import the parser.  An installed package (``pip install``) is
    already importable there; otherwise the package's source is zipped on
    the driver and handed to ``addPyFile``, which copies it to every
    executor as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    try:
        importlib.metadata.distribution("storelens")
        setattr(sc, _SHIPPED_ATTR, True)
        return
    except importlib.metadata.PackageNotFoundError:
        pass
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="storelens-pkg-")
    archive = os.path.join(out_dir, "storelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("storelens", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local session
    without one gets a fresh folder, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or getattr(sc, "_storelens_checkpoint_root", None)
    if root is None and sc.getCheckpointDir():
        root = sc.getCheckpointDir()  # the caller has chosen one
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="storelens-ckpt-")
        sc._storelens_checkpoint_root = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storelens/{purpose}/{uuid.uuid4().hex}"
