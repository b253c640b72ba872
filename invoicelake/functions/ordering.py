"""Global row numbering without funnelling all rows through one task.

``row_number() over (order by ...)`` with no partition moves every row into
a single partition.  :func:`with_position` numbers rows in two passes
instead: range-partition and sort by the ordering keys, tag each row with
(partition, offset within partition) via ``monotonically_increasing_id``,
count rows per partition (one small aggregate: one row per partition),
turn the counts into starting offsets, and add them back with a broadcast
join whose size is bounded by the number of partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.sources.tables import work_root

_LOW_BITS = (1 << 33) - 1


def _sorted_parts(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with ``_mid`` (place) and ``_part`` (partition).

    Spark samples the rows to find the borders of the ranges, and two plans
    over the same rows may find different ones.  The rows are therefore
    written once to the checkpoint folder, and everything that refers to
    partitions reads them from there.
    """
    work_root(df.sparkSession)
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .checkpoint()
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties: any order).

    The ordering keys should be unique for a deterministic result.
    """
    tagged = _sorted_parts(df, order, partitions).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(
        name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    ).drop("_mid", "_part", "_local", "_start")


def lag_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row with the same ``keys`` in ``order``.

    Equivalent to ``lag(value) over (partition by keys order by order)``, but a
    key holding a large share of the rows is not funnelled into one task:

    1. range-partition and sort by (keys, order), so one key's rows may span
       several consecutive partitions;
    2. take the lag inside each (partition, key) run - a window whose groups
       are bounded by the partition size;
    3. the first row of a run takes the last row of the previous non-empty
       partition when it has the same key (a table with one row per
       partition, broadcast).

    The ordering columns should be unique within a key.
    """
    tagged = _sorted_parts(df, [F.col(c) for c in keys + order], partitions)
    run = Window.partitionBy("_part", *keys).orderBy("_mid")
    local = tagged.withColumns(
        {"_prev_mid": F.lag("_mid").over(run), "_local_lag": F.lag(value).over(run)}
    )
    last_of_part = tagged.groupBy("_part").agg(
        F.max_by(F.struct(*[F.col(k) for k in keys], F.col(value).alias("_v")), F.col("_mid")).alias("_last")
    )
    boundary = last_of_part.select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before")
    )
    joined = local.join(F.broadcast(boundary), "_part", "left")
    same_key = reduce(lambda a, b: a & b, [F.col(f"_before.{k}").eqNullSafe(F.col(k)) for k in keys])
    carried = F.when(F.col("_before").isNotNull() & same_key, F.col("_before._v"))
    return joined.withColumn(
        out, F.when(F.col("_prev_mid").isNull(), carried).otherwise(F.col("_local_lag"))
    ).drop("_mid", "_part", "_prev_mid", "_local_lag", "_before")


def rank_within_key(df: DataFrame, key: str, value: str, out: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row within its ``key`` when sorted by ``value``.

    A distributed sort: rows are range-partitioned by (key, value), so a key
    with many rows spans several partitions; per (partition, key) run the
    row count is taken (a table of at most keys + partitions rows) and
    turned into the run's starting offset within its key.
    """
    tagged = _sorted_parts(df, [F.col(key), F.col(value)], partitions)
    runs = tagged.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = runs.select(
        "_part",
        key,
        "_first",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = tagged.join(offsets, ["_part", key])
    return joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")).drop(
        "_mid", "_part", "_first", "_offset"
    )


def exact_percentiles(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles of non-NULL ``value`` per ``key`` by linear interpolation.

    For a key with n values sorted ascending, percentile p is read at
    position p*(n-1) (0-based), interpolating between its two neighbours.
    Only the rows at those positions are kept before the final aggregation.
    """
    vals = df.select(key, value).filter(F.col(value).isNotNull())
    ranked = rank_within_key(vals, key, value, "_r")
    sizes = vals.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    with_n = ranked.join(sizes, key)
    aggs = []
    keep = F.lit(False)
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_cnt") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        keep = keep | (F.col("_r") == lo) | (F.col("_r") == hi)
        v_lo = F.max(F.when(F.col("_r") == lo, F.col(value)))
        v_hi = F.max(F.when(F.col("_r") == hi, F.col(value)))
        frac = F.max(pos - lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    return with_n.filter(keep).groupBy(key).agg(*aggs)
