"""Spark session settings and shared-folder helpers.

Every job in this package is plain DataFrame / Structured Streaming code, so
the only session requirements are a UTC session zone (day bounds and times of
day are defined in UTC), adaptive execution (runtime broadcast and skew-join
handling), and a shared folder for checkpoints and the tables that jobs write.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "postflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured the way the jobs expect.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` so one partition fits an executor core's memory
    (adaptive execution coalesces small ones afterwards).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # streaming state (running counts, deduplication) kept in RocksDB, off-heap
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or streaming checkpoints write
    below it, so a lost executor never takes state with it. Where it is unset,
    a folder below the warehouse (``spark.sql.warehouse.dir``) takes its place; on
    a cluster that has to lie in shared storage, named with its scheme.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and re.match(r"(file:|(?![\w+.-]+:))", warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{warehouse}/postflow-shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/postflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back.

    Later steps then read the table instead of repeating the work, see the same
    rows however often they run, and survive the loss of any executor. Spark
    also knows the table's size, and broadcasts it only if it is small.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: cuts lineage, survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Jobs with an Arrow-batched Python step call this first. The archive is
    written to the shared folder once per application.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        # a cluster deployment ships the package with --py-files
        _SHIPPED.add(app)
        return
    local_root = root[len("file:"):] if root.startswith("file:") else root
    target_dir = f"{local_root}/postflow-pyfiles/{app}"
    os.makedirs(target_dir, exist_ok=True)
    target = f"{target_dir}/postflow.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
