"""Session helpers: the shared work folder and cast-mode sessions."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh temporary folder of its own; a cluster session
    without it is an error, because a machine-local folder would lose work
    when an executor is lost.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="topiq-")
    sc.setCheckpointDir(folder)
    return folder


# Version of the layout jobs write under the shared folder; a new layout
# gets new folders instead of meeting files of an older one.
LAYOUT = "v3"
# Session setting that separates the folders of independent runs (a
# benchmark, a staging copy) under the same shared folder.
NAMESPACE_CONF = "topiq.namespace"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    Reruns of the same job on the same inputs land in the same folder, so
    overwrite-mode writes stay idempotent and checkpoints resume.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return f"{shared_dir(spark)}/topiq-{LAYOUT}/{namespace}/{job}/{digest}"


def child_session(spark: SparkSession) -> SparkSession:
    """A new session that starts from the caller's runtime settings
    (shuffle partitions, adaptive execution, time zone, this library's own
    keys) but keeps its own temp views and settings, so what a job
    changes on it never reaches the caller.  ``newSession()`` alone would
    start from the application's settings and drop those set at runtime."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            child.conf.set(key, value)
    return child


def legacy_cast_session(spark: SparkSession) -> SparkSession:
    """A child session with ANSI mode off, for configured SQL that compares
    strings with numbers the lenient way ('18.5' >= 18 holds, 'abc' is null).

    The caller's session keeps its own settings; temp views registered in
    the child stay private to it.
    """
    child = child_session(spark)
    child.conf.set("spark.sql.ansi.enabled", "false")
    return child


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Spark's default state store keeps every key in executor memory; RocksDB
# keeps state on local disk, snapshotted to the checkpoint folder, so a
# running count over a large vocabulary does not grow the heap.
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A child session for stateful streaming queries (running counts,
    deduplication): the RocksDB state store unless the caller's session
    names another provider.  A query restarted on its checkpoint keeps the
    provider it started with."""
    return with_state_store(child_session(spark), spark)


def with_state_store(child: SparkSession, parent: SparkSession) -> SparkSession:
    """Set ``child``'s state store: the parent's provider if it names one
    other than Spark's default, else RocksDB."""
    chosen = parent.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE)
    child.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE if chosen == DEFAULT_STATE_STORE else chosen)
    return child
