"""Spark session and shared-folder helpers.

Jobs that cut lineage or write intermediate tables use the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; a fresh local folder is only
made when the setting is missing *and* Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join partitions (a hot
    # product or seller), and switch to broadcast joins when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (deduplicated rows, join keys) grows with the data: keep it in RocksDB on
    # local disk, checkpointed to the shared folder, rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cairn", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (AQE, UTC, skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory set with ``setCheckpointDir``).  When neither
    is set, a local folder is created only for ``local[...]`` masters; on a cluster the setting is
    required because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cairn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def run_timestamp(at: datetime | None = None) -> Column:
    """One UTC load time for a whole run, as a ``timestamp_ntz`` literal equal on every row."""
    if at is None:
        at = datetime.now(timezone.utc).replace(tzinfo=None)
    elif at.tzinfo is not None:
        at = at.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(at.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def run_side_by_side(actions: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from a small thread pool; results in the given order.

    Each action submits its own jobs; Spark runs jobs from several threads at once, so small
    tables stop waiting on each other.  The first failure is raised after all actions finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
