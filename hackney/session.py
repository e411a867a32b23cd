"""Session helpers: building a session and locating shared storage.

Jobs that write tables or keep streaming state need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
Only when neither is set, as in a local test session, do we create one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_OUTPUT_FOLDER = "hackney-output"


def build_session(app_name: str = "hackney", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time; timestamps are wall-clock values without zone,
    so the session zone is pinned to UTC to keep casts stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, state and job outputs.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint folder.  When
    neither is set, a local session gets a fresh temporary folder (registered
    as its checkpoint folder so later calls agree); a cluster session must
    name shared storage, since a machine-local folder would not survive the
    loss of the machine.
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
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="hackney-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_stamp() -> str:
    """A unique, time-ordered name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder.

    Every run writes a new version, so a rerun never appends to or deletes
    an earlier run's files; the job returns what it wrote.
    """
    return f"{shared_dir(spark)}/{_OUTPUT_FOLDER}/{job}/{run_stamp()}"


def job_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's streaming checkpoint and keyed state.

    To resume a stream, pass the same ``state_dir`` to its job instead.
    """
    return f"{shared_dir(spark)}/{_OUTPUT_FOLDER}/{job}/state-{run_stamp()}"
