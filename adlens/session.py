"""Session helpers: a local session for tests and tools, and a per-run work folder.

Jobs that must materialise state (snapshots, exports, stream checkpoints) write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster; a machine-local temporary folder is only created when the setting is absent, which
is the case for a bare local session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


# Bytes per Arrow batch sent to Python tasks (HTML extraction): pages can be large, so
# batches are cut by size as well as by record count.
ARROW_BATCH_BYTES = 64 << 20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "adlens") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Functions that run in tasks are sent by reference, so workers must find the package even
    where it is on the driver's path only. Its sources are added to the session once.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    top = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="adlens-package-"), "adlens-package.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, top))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as configured on the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set,
    a local session gets a fresh folder; on a cluster that would be a disk of the driver
    alone, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        root = tempfile.mkdtemp(prefix="adlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/adlens/{name}/{uuid.uuid4().hex}"
