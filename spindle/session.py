"""Where jobs keep the files they write.

Jobs that persist intermediate tables (quarantines, round trips, checkpoints,
streaming sinks) write below one shared folder. On a cluster that folder is
``spark.checkpoint.dir``, which every executor can reach. It is read from the
session; only when the session names none does the library pick a folder
below the SQL warehouse. On a cluster that must be shared storage too, or the
job stops with an error.
Each run writes into a fresh sub-folder so that runs never overwrite one
another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job output.

    Also makes sure ``DataFrame.checkpoint`` has a reliable directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local" and (":" not in warehouse or warehouse.startswith("file:")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share: "
            f"on {sc.master}, each would write to its own disk below {warehouse}"
        )
    fallback = f"{warehouse}/_spindle_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/spindle/{job}/{uuid.uuid4().hex}"


# Settings for running these jobs on a large cluster. The library never
# changes the caller's session; apply these when building it.
# - Adaptive execution re-plans joins from real sizes (broadcasting only what
#   turns out small), coalesces small shuffle partitions and splits skewed
#   ones, so a key holding a third of a join's rows is spread over tasks.
# - 256 MB input splits and shuffle targets keep tasks well inside executor
#   memory; the initial shuffle width should be sized to the data (about
#   input bytes / 256 MB) and is coalesced at run time.
# - RocksDB keeps streaming state on local disk rather than on the JVM heap.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_scale_settings(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``SCALE_SETTINGS`` (and a shuffle width, if given) to a session builder."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint in the shared folder and return it.

    Cuts the lineage, so a lost executor recomputes from the written rows.
    An eager checkpoint runs one job to compute the rows and another to
    write them; keeping the rows in memory between the two avoids computing
    them twice.
    """
    shared_dir(df.sparkSession)
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
