"""Session helpers: the settings the jobs rely on and shared folders.

Jobs that cut lineage (``DataFrame.checkpoint``) or write result tables need
a folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; this module only reads it.  Callers that run
without such a setting (unit tests, local runs) set it themselves first.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.affinity.output.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for; pass them to the session builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


TARGET_PARTITION_BYTES = 128 * 1024 * 1024
"""Bytes a scan split or a shuffle partition should hold: large enough that
task start-up is small next to the work, small enough that a reducer's share
of the largest join or aggregate sorts in executor memory without spilling."""


def scale_conf(largest_shuffle_bytes: int, total_cores: int,
               target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition sizing for a cluster run, from the largest shuffle a job writes.

    The shuffle partition count covers that shuffle at ``target_bytes`` per
    partition (and gives every core at least three tasks), so no reducer
    holds more than about ``target_bytes`` of it; AQE then coalesces the
    smaller shuffles of the same job to the same advisory size and splits
    partitions that a hot key makes much larger.  Scans are split at the same
    size.  The largest shuffle is read from a previous run's metrics or
    estimated from the input (the member similarity pairs and the route-log
    slots are the largest here).  Factor models get a block for every core, at
    least Spark's own 10.
    """
    if largest_shuffle_bytes < 0 or total_cores < 1 or target_bytes < 1:
        raise ValueError("need largest_shuffle_bytes >= 0, total_cores >= 1, target_bytes >= 1")
    partitions = max(3 * total_cores, -(-largest_shuffle_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.affinity.als.blocks": str(max(10, total_cores)),
    }


def build_session(master: str | None = None, app_name: str = "affinity",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; registers it with the context.

    On a cluster the folder must be named by ``spark.checkpoint.dir``
    (``RuntimeError`` otherwise: a machine-local default would break when an
    executor on another machine reads it).  A local-mode session without
    the setting runs on one machine, so it gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job")
        path = os.path.join(tempfile.mkdtemp(prefix="affinity-local-"), "checkpoints")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Folder for job result tables: ``spark.affinity.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/affinity-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
