"""Interval (validity-range) left join: attach the rows of a dated table whose
``[valid_from, valid_to]`` range (NULL ``valid_to`` = open end) contains a date.

Two physical strategies, chosen by a checked size of the interval side:

* small side (at most ``broadcast_limit`` rows, counted): broadcast it and
  evaluate the range predicate next to each fact row
  (``BroadcastNestedLoopJoin`` with the fact side streamed, no shuffle of
  the fact).  The hint is needed: left to itself Spark may broadcast the
  fact side of a non-equi join.
* large side: turn the range predicate into an equi-join on month buckets.
  Each interval is exploded to the months it covers (open ends stop at the
  last month that occurs on the fact side), both sides shuffle on the month,
  and the exact range predicate runs as a residual.  Work grows with
  intervals x months, never with facts x intervals.

Overlapping intervals repeat the fact row; a date with no match keeps one
row with NULLs, as a left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 100_000


def interval_left_join(
    facts: DataFrame,
    date_col: str,
    intervals: DataFrame,
    take: dict[str, str],
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    prefix: str = "_iv",
) -> DataFrame:
    """Left-join ``intervals`` onto ``facts`` where ``date_col`` lies in the range.

    ``take`` maps interval columns to output names.
    """
    iv = intervals.select(
        F.col("valid_from").alias(f"{prefix}_from"),
        F.col("valid_to").alias(f"{prefix}_to"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    lo, hi = F.col(f"{prefix}_from"), F.col(f"{prefix}_to")
    d = F.col(date_col)
    in_range = (d >= lo) & (d <= F.coalesce(hi, F.lit("9999-12-31").cast("date")))

    n = iv.count()
    if n <= broadcast_limit:
        joined = facts.join(F.broadcast(iv), in_range, "left")
    else:
        last_month = facts.agg(F.max(F.trunc(d, "month"))).first()[0]
        if last_month is None:
            joined = facts.join(iv, F.lit(False), "left")
        else:
            ib, fb_col = f"{prefix}_month", f"{prefix}_fact_month"
            months = F.sequence(
                F.trunc(lo, "month"),
                F.greatest(
                    F.trunc(lo, "month"),
                    F.least(F.trunc(F.coalesce(hi, F.lit(last_month)), "month"), F.lit(last_month)),
                ),
                F.expr("interval 1 month"),
            )
            iv_b = iv.filter(lo.isNotNull() & (F.trunc(lo, "month") <= F.lit(last_month))).withColumn(ib, F.explode(months))
            fb = facts.withColumn(fb_col, F.trunc(d, "month"))
            joined = fb.join(iv_b, (F.col(fb_col) == F.col(ib)) & in_range, "left").drop(ib, fb_col)
    return joined.drop(f"{prefix}_from", f"{prefix}_to")
