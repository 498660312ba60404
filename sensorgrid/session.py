"""Spark session settings and shared storage locations.

Jobs in this package run on whatever session the caller supplies. The helpers
here only build a session for command-line use and locate the shared folder
used to cut lineage and to land intermediate tables.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (zoneless payload text is UTC),
# adaptive execution for skewed keys and small shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sensorgrid", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package on executors where it is not installed.

    Jobs with Python functions call this first. The package is sent once per application.
    Where the session sets no limit on the bytes of an Arrow batch, it gets one, since
    10,000 rows of long texts would take much memory on both sides.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    application = spark.sparkContext.applicationId
    if application not in _SHIPPED:
        package = os.path.dirname(os.path.abspath(__file__))
        name = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(application)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Otherwise the
    session's warehouse folder, which is the other location a deployment points
    at shared storage. The choice is registered as the checkpoint folder so
    that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_checkpoint_suffix(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_sensorgrid_shared"
    sc.setCheckpointDir(configured)
    return configured


def _strip_checkpoint_suffix(path: str) -> str:
    # SparkContext appends a random sub-folder to the configured checkpoint dir.
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return parent if parent else path


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new folder under the shared dir for the tables that one call of a job writes."""
    return "/".join([shared_dir(spark).rstrip("/"), "sensorgrid", job, uuid.uuid4().hex])
