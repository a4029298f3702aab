"""Frequency tables and what is derived from them.

All of these start from a keyed count, which Spark computes with a partial
aggregate on the map side: a key holding a third of all rows still leaves
each map task with one row per key, so hot keys do not overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import reliable_checkpoint


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """One row per distinct key (null is its own group) with its row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def order_by_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Largest count first, ties by key ascending (nulls first)."""
    return df.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first())


def top_k(df: DataFrame, key: str, k: int, name: str = "n", rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest counts, ties going to the smaller key.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only its best ``k`` rows, so nothing is fully sorted.
    """
    best = df.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k)
    if rank is None:
        return best
    # The window runs over at most k rows.
    w = Window.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first())
    return best.select(F.row_number().over(w).alias(rank), key, name)


def summarize_counts(counts: DataFrame, name: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a count column.

    One row of typed values; the deviation is null for a single group.
    """
    c = F.col(name)
    return counts.agg(
        F.count(c).alias("n_groups"),
        F.avg(c).cast("double").alias("mean_n"),
        F.stddev_samp(c).cast("double").alias("stddev_n"),
        F.min(c).cast("bigint").alias("min_n"),
        F.max(c).cast("bigint").alias("max_n"),
    )


def equal_width_histogram(counts: DataFrame, name: str, bins: int, label: str = "n_items") -> DataFrame:
    """Equal-width histogram of ``name`` with ``bins`` bins, empty bins included.

    The smallest and largest values are a one-row aggregate read on the
    driver; the bin of each row is then a column expression, and the per-bin
    counts (at most ``bins`` rows) are joined to the full list of bins. A
    value sits in bin ``min(bins, 1 + floor(bins * (v - lo) / (hi - lo)))``,
    computed in exact integer arithmetic. When ``lo == hi`` there is one bin.
    """
    spark = counts.sparkSession
    stats = counts.agg(F.min(name).alias("lo"), F.max(name).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    schema = f"bin int, lower double, upper double, {label} bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return counts.agg(
            F.lit(1).alias("bin"),
            F.lit(float(lo)).alias("lower"),
            F.lit(float(hi)).alias("upper"),
            F.count(F.lit(1)).alias(label),
        )
    # Integer division keeps the bin boundaries exact.
    steps = F.expr(f"((`{name}` - {int(lo)}) * {int(bins)}) div {int(hi - lo)}")
    bin_of = F.least(F.lit(bins), F.lit(1) + steps).cast("int")
    per_bin = counts.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(label))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    span = float(hi - lo)
    return (
        all_bins.join(per_bin, "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(span) / bins).alias("lower"),
            (F.lit(float(lo)) + F.col("bin") * F.lit(span) / bins).alias("upper"),
            F.coalesce(F.col(label), F.lit(0)).cast("bigint").alias(label),
        )
    )


def global_positions(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Number every row 0, 1, 2, ... in a total ``order``, without one big task.

    A window without a partition would move all rows to one task. Instead the
    rows are range-partitioned and sorted, each row gets its index within its
    partition, the sorted rows are checkpointed (so a recomputation after a
    lost executor cannot renumber them), and the running total of partition
    sizes (one row per partition) turns local indexes into global positions.
    ``order`` must be total, so that ties cannot swap rows.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_rows = reliable_checkpoint(sorted_rows)
    sizes = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first")
    )
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")
    )
    cols = [c for c in df.columns]
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(pos), *cols
    )


# Inclusion test of the repeatable one-percent sample: the first eight hex
# digits of md5(id as text) below 028f5c29 (0.01 * 2**32, rounded up).
SAMPLE_MD5_PREFIX_BOUND = "028f5c29"


def md5_sample_flag(key: Column | str, bound: str = SAMPLE_MD5_PREFIX_BOUND) -> Column:
    """True for about ``int(bound, 16) / 2**32`` of the keys, decided by the key alone.

    The same key is always in or out, whatever else is in the data, and the
    test is the same in any engine that has md5.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(key.cast("string")), 1, len(bound)) < F.lit(bound)


def approx_quantiles(counts: DataFrame, name: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``name``, one row per probability.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    column is never sorted; with accuracy A the rank error is at most 1/A of
    the row count. Each answer is a value that occurs in the column.
    """
    arr = F.percentile_approx(F.col(name), [float(p) for p in probs], accuracy)
    row = counts.agg(arr.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return row.select(F.explode(pairs).alias("_pv")).select(
        F.col("_pv.p").alias("p"), F.col("_pv.v").cast("bigint").alias(name)
    )
