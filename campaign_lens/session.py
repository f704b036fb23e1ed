"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "campaign-lens") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    A local session gets 8 shuffle partitions unless ``shuffle_partitions`` is
    given. On a cluster, the cluster's own setting stands unless it is given:
    size it to the data (about one partition per 128-256 MB of shuffled data),
    and adaptive execution coalesces small partitions and splits skewed ones
    at run time.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder; a cluster session must name one, since a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="campaign-lens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "campaign_lens", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The shared folder that every call of ``job`` over the same inputs uses in this application."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join((spark.sparkContext.applicationId, *inputs)))
    return os.path.join(shared_dir(spark), "campaign_lens", job, key.hex)


def checkpointed(df):
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    A lost executor then re-reads the written data instead of recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
