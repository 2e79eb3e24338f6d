"""Session helpers.

Jobs take a ready ``SparkSession``; these helpers only build a sensible
local one and find the shared folder the cluster names for checkpoints.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tallyforge",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off. In
    local mode the driver heap is the executors' memory, so it is sized here
    (it only takes effect when this call starts the JVM)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; iterative jobs cut their lineage there."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "no checkpoint folder is configured: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir(<shared folder>)"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found
