"""Type-2 history (check strategy) of a keyed list captured repeatedly.

Each capture lists every row known at that time.  A version opens when a
key is first seen or when any checked column differs (NULL equal to NULL)
from the previous capture of that key; it closes when the next version
opens.  Keys missing from a capture stay open.

Set-based form: per key, captures in time order are compared with the
previous capture of the same key (a range-partitioned lag, so a key with
very many captures is split across tasks); the change rows are the
versions, and each version's end is the start of the next one.  This gives
the same table as applying the captures one run at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.ordering import lag_within_key
from invoicelake.sources.state import TableStore

def scd2_versions(captures: DataFrame, key: str, checked: list[str], ts: str = "captured_at") -> DataFrame:
    """Versions of every key from capture rows ``(ts, key, checked...)``."""
    rows = captures.select(ts, key, *checked).dropDuplicates()
    packed = rows.withColumn("_chk", F.struct(*checked))
    prev = lag_within_key(packed, [key], [ts], "_chk", "_prev")
    same = reduce(
        lambda a, b: a & b, [F.col(f"_prev.{c}").eqNullSafe(F.col(f"_chk.{c}")) for c in checked]
    )
    changes = prev.filter(F.col("_prev").isNull() | ~same).drop("_chk", "_prev")
    # The next version's start closes this one: a lag over descending time.
    desc = changes.withColumn("_neg", -F.unix_micros(F.col(ts).cast("timestamp")))
    closed = lag_within_key(desc, [key], ["_neg"], ts, "_next").drop("_neg")
    return closed.select(
        key,
        *checked,
        F.md5(F.concat_ws("|", F.col(key), F.col(ts).cast("string"))).alias("dbt_scd_id"),
        F.col(ts).cast("timestamp_ntz").alias("dbt_updated_at"),
        F.col(ts).cast("timestamp_ntz").alias("dbt_valid_from"),
        F.col("_next").cast("timestamp_ntz").alias("dbt_valid_to"),
    )


def _watermark(captures: DataFrame, ts: str) -> DataFrame:
    return captures.agg(F.max(F.col(ts)).cast("timestamp_ntz").alias("processed_until"))


def update_snapshot(
    store: TableStore, name: str, captures: DataFrame, key: str, checked: list[str], ts: str = "captured_at"
) -> bool:
    """Apply captures newer than the last processed one; returns whether a run was committed.

    Open versions stand in for the state before the new captures, so only
    open versions and new capture rows are recomputed; closed history is
    kept as is.  The time of the last processed capture is committed with
    the table (``<name>_watermark``), so re-applying processed captures adds
    nothing.
    """
    mark_table = f"{name}_watermark"
    if not store.exists(name):
        store.commit(replace={name: scd2_versions(captures, key, checked, ts), mark_table: _watermark(captures, ts)})
        return True
    last = store.read(mark_table).first()["processed_until"]
    new = captures.filter(F.col(ts) > F.lit(last)) if last is not None else captures
    if new.isEmpty():
        return False
    snap = store.read(name)
    open_now = snap.filter(F.col("dbt_valid_to").isNull())
    baseline = open_now.select(F.col("dbt_valid_from").alias(ts), key, *checked)
    recomputed = scd2_versions(baseline.unionByName(new.select(ts, key, *checked)), key, checked, ts)
    closed = snap.filter(F.col("dbt_valid_to").isNotNull())
    store.commit(replace={
        name: closed.unionByName(recomputed.select(*closed.columns)),
        mark_table: _watermark(new, ts),
    })
    return True
