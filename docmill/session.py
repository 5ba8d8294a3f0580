"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Shuffle partition counts are left to the
# cluster: adaptive execution coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Byte decoders and model calls receive whole files or prompts per record;
    # smaller Arrow batches bound the Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    # Streaming de-duplication keeps one key per object version or reply;
    # RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "docmill", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    The web UI is off.  Extra settings override the defaults, e.g.
    ``build_session("local[8]", **{"spark.sql.shuffle.partitions": "64"})``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder to name; a local one is
        # as shared as it gets.  Clusters must set spark.checkpoint.dir.
        import tempfile

        root = tempfile.mkdtemp(prefix="docmill-work-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or stage tables write
    there, never to a machine-local temporary folder on a cluster.  Only a
    local-mode session without the setting gets a local folder of its own.
    """
    root = _shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    leaf = f"{name or 'run'}-{uuid.uuid4().hex[:12]}"
    return root.rstrip("/") + "/" + leaf
