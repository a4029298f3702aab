"""Sources, exactly-once batch sinks and result readers shared by the streaming jobs."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch"


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path``, oldest first.

    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def start(stream: DataFrame, name: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
          output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and its own checkpoint folder.

    ``trigger`` defaults to processing everything available and stopping,
    in several micro-batches when the source limits their size.
    """
    # Active query names must be unique in a session; the checkpoint folder
    # tells two runs of the same job apart.
    unique = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    writer = (
        stream.writeStream.queryName(unique)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_sink(spark: SparkSession, path: str) -> DataFrame | None:
    """The batch folders of a sink, or None when no batch has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _typed(spark: SparkSession, rows: DataFrame | None, schema: StructType) -> DataFrame:
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows appended to a batch-folder sink."""
    return _typed(spark, _read_sink(spark, path), schema)


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows that one micro-batch wrote; none if there was no such batch."""
    return _typed(spark, _read_sink(spark, f"{path}/{BATCH}={batch_id}"), schema)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest(rows: DataFrame, snaps: DataFrame | None, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key, the newest row among the newest snapshot and later batch rows."""
    names = schema.fieldNames()
    rows = rows.select(*names, F.col(BATCH).cast("long").alias(BATCH))
    if snaps is not None:
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == upto).select(*names, F.lit(upto).cast("long").alias(BATCH))
        rows = base.unionByName(rows.where(F.col(BATCH) > upto))
    values = [c for c in names if c not in keys]
    latest = rows.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col(BATCH)).alias(v) for v in values])
    return latest.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current result table of an update-mode sink: per key, the row of the latest batch.

    When ``compact_latest`` has written snapshots, the newest snapshot is
    read together with only the batch folders written after it; partition
    pruning skips the older folders.
    """
    rows = _read_sink(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest(rows, _read_sink(spark, _snapshots(path)), schema, keys)


def compact_latest(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> int | None:
    """Write the current result table of an update-mode sink as a snapshot.

    The snapshot goes to ``<path>_snapshots/upto=<last batch id>``; later
    reads start from it instead of replaying every batch folder. Safe to run
    while the stream keeps writing: batches after ``upto`` are still read
    from their own folders. Nothing is deleted. Returns the batch id the
    newest snapshot covers, or None when the sink is empty.
    """
    rows = _read_sink(spark, path)
    if rows is None:
        return None
    upto = rows.agg(F.max(BATCH)).first()[0]
    snaps = _read_sink(spark, _snapshots(path))
    if snaps is not None:
        covered = snaps.agg(F.max("upto")).first()[0]
        if covered >= upto:
            return covered
    current = _latest(rows.where(F.col(BATCH) <= upto), snaps, schema, keys)
    current.write.parquet(f"{_snapshots(path)}/upto={upto}")
    return upto
