"""Mix documents so that each source comes near a target share of all words.

Weighted fair queueing: a source sends its documents in shuffled order, and a
document's virtual finish time is the number of the source's words sent so
far divided by the source's target.  Sorting all documents by that time
interleaves the sources in proportion to their targets, and cutting the
order at the total budget gives the mix.  A source whose target exceeds its
size sends its documents again, at most ``max_repeats`` times in all.

Running sums never put a whole source into one task: documents fall into
many small slices by hash, and only one row per slice is summed in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved

#: Slices per source and slices of virtual time.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def queue_place(doc_id: Column, size: Column, seed: int = 17) -> Column:
    """A document's place in the queue of its source, to compare with other places."""
    shuffled = F.xxhash64(doc_id, size, F.lit(seed))
    return F.struct(F.pmod(shuffled, F.lit(SLICES)).cast("int").alias("slice"), shuffled.alias("shuffled"))


def last_places(mix: DataFrame, seed: int = 17) -> DataFrame:
    """Where each source's queue ends in every turn of a mix: source, lasts.

    ``mix`` comes from :func:`mix_sources` with the same seed.  A document with
    words is taken as often as ``lasts`` holds places that aren't before its own, so
    large tables can be mixed without joining their documents one by one.
    """
    return (
        mix.filter("size > 0 and repeats > 0")
        .select("source", queue_place(F.col("doc_id"), F.col("size"), seed).alias("place"), F.explode(F.sequence(F.lit(1), "repeats")).alias("turn"))
        .groupBy("source", "turn")
        .agg(F.max("place").alias("last"))
        .groupBy("source")
        .agg(F.collect_list("last").alias("lasts"))
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Targets from ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn and
    share the total size.  A target stops at ``max_repeats`` times its
    source's size; the excess goes to the others by weight until no target is
    above.  That end state is ``min(limit, level * weight)`` with one common
    level, which a running sum over the sources by limit / weight finds.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size"))
    fills_at = F.col("limit") / F.col("weight")
    before = Window.orderBy(fills_at, F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    open_level = F.max(F.when(F.col("level") <= fills_at, F.col("level"))).over(everything)
    return (
        limited.withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(open_level, F.lit(0.0)) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``.  Returns one row per input
    row: doc_id, size (words), source, source_size, target (words of its
    source in the mix), repeats (times the document is taken) and taken
    (repeats * size).  Documents are taken whole, so a source ends within
    about one document of its target.

    NULL and empty texts have size 0 and are taken once.  Rows without source
    form a source of their own.  The order within a source depends only on
    doc_id, size and seed, so reruns agree; repeated rows are interchangeable.
    """
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    queue = ["has_source", "source_key", "slice"]
    rows = saved(
        docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")).withColumns(
            {
                "has_source": F.col("source").isNotNull(),
                "source_key": F.coalesce("source", F.lit("")),
                "shuffled": order,
                "slice": F.pmod(order, F.lit(SLICES)).cast("int"),
            }
        ),
        "mix-rows",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = saved(targets.withColumns({"has_source": F.col("source").isNotNull(), "source_key": F.coalesce("source", F.lit(""))}).drop("source"), "mix-targets")
    earlier = Window.partitionBy("has_source", "source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*queue).agg(F.sum("size").alias("slice_size"))
    starts = slices.select(*queue, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy(*queue).orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = saved(
        rows.join(starts.join(targets, ["has_source", "source_key"]), queue)
        .withColumn("sent", F.col("slice_start") + F.sum("size").over(within))
        .select("doc_id", "size", "source", "source_size", "target", "sent"),
        "mix-queue",
    )

    def finish(repeat: int) -> Column:
        return F.try_divide(F.lit(repeat) * F.col("source_size") + F.col("sent"), F.col("target"))

    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("words")).first()["words"]
    last = _last_finish(queued.select("size", F.explode(F.array(*map(finish, range(max_repeats)))).alias("finish")), budget)
    repeats = sum(F.coalesce((finish(e) <= last).cast("int"), F.lit(0)) for e in range(max_repeats))
    return queued.select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        F.when(F.col("size") == 0, 1).otherwise(repeats).alias("repeats"),
    ).withColumn("taken", F.col("repeats") * F.col("size"))


def _last_finish(sends: DataFrame, budget: int) -> float:
    """The finish time at which documents sent in order of ``finish`` use up ``budget`` words.

    Words are first summed per thin slice of time; only the documents of the
    slice that crosses the budget are put in order.
    """
    timed = sends.filter("size > 0 and finish is not null").withColumn("instant", F.floor(F.col("finish") * SLICES))
    so_far = Window.orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    crossed = (
        timed.groupBy("instant")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(so_far))
        .filter(F.col("until") >= budget)
        .orderBy("instant")
        .first()
    )
    if crossed is None:
        return 0.0
    one_by_one = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    fitting = (
        timed.filter(F.col("instant") == crossed["instant"])
        .withColumn("until", F.sum("size").over(one_by_one) + (crossed["until"] - crossed["words"]))
        .filter(F.col("until") <= budget)
        .agg(F.max("finish").alias("finish"))
        .first()
    )
    return fitting["finish"] if fitting["finish"] is not None else math.nextafter(crossed["instant"] / SLICES, 0)
