"""Session settings and shared storage locations.

Jobs take the caller's ``SparkSession`` as given.  ``local_session`` builds one
for tests and small runs with the settings the jobs are tuned for; on a cluster
the same keys belong in ``spark-defaults.conf``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing, skewed
# join splitting, runtime broadcast conversion), UTC session time,
# Arrow-backed pandas exchange for the few Python stages, and streaming state
# kept in RocksDB on local disk (checkpointed), so de-duplication state and
# per-lot balances are not bounded by executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "lucro") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only when it is unset on a local
    session (tests, small runs) is a fresh folder under the system temporary
    directory taken; it is then registered as the context's checkpoint
    folder so later calls agree.  A cluster session without the setting is
    refused: a machine-local folder is not visible to the executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    import tempfile

    value = tempfile.mkdtemp(prefix="lucro-shared-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir() or value


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run's files."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
