"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet folders cannot be replaced atomically, so every write goes to
a fresh version folder.  Only when all data of a run is completely written
is the commit published: the writer first claims the next sequence number
by creating ``_commits/<sequence>`` exclusively (this fails if another
writer claimed it), then creates the marker ``_commits/<sequence>__...``
whose *name* lists the tables it replaces (``name=version``) and the parts
it appends (``name+version``) or upserts (``name~version``).  A claim without a marker (a writer that
died in between) is skipped by readers and by the next sequence number.
Readers take, per table, the newest committed version (plus all committed
appended parts), so they see the old or the new state, never a half-written
one; a job that dies mid-write leaves only uncommitted folders behind, and
re-running it starts from the last committed state.

An upsert writes only the new rows.  They replace all older rows of their
keys, which readers leave out by joining on the key; after ``MERGE_AFTER``
upserts the table is written anew as one version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Upserts kept beside a table before it is written anew.
MERGE_AFTER = 12


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _names(self) -> list[str]:
        d = f"{self.root}/_commits"
        fs = self._fs(d)
        p = self._Path(d)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def _next_sequence(self) -> int:
        seqs = [int(n.split("__")[0]) for n in self._names() if n.split("__")[0].isdigit()]
        return max(seqs) + 1 if seqs else 0

    def _commits(self) -> list[tuple[int, list[tuple[str, str, str]]]]:
        out = []
        for name in self._names():
            parts = name.split("__")
            if not parts[0].isdigit() or len(parts) < 2:
                continue
            entries = []
            for e in parts[1:]:
                op = next(o for o in "=+~" if o in e)
                table, _, version = e.partition(op)
                entries.append((table, op, version))
            out.append((int(parts[0]), entries))
        return sorted(out)

    def current_version(self, name: str) -> str | None:
        for _, entries in reversed(self._commits()):
            for n, op, v in entries:
                if n == name and op == "=":
                    return v
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, staged: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The current rows of a table, or what ``staged`` makes of them.

        ``staged`` turns each row into any number of rows and keeps the key column.  It runs before
        the versions are merged, so wide columns that it only reads stay out
        of the merge's join.
        """
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self._merged(name, versions, staged)

    def _versions(self, name: str) -> list[str]:
        """The newest full version of a table and the upserts after it, in commit order."""
        versions: list[str] = []
        for _, entries in self._commits():
            for n, op, v in entries:
                if n == name and op == "=":
                    versions = [v]
                elif n == name and op == "~":
                    versions.append(v)
        return versions

    def _merged(
        self, name: str, versions: list[str], staged: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Rows of the newest of ``versions`` that has their key; an upsert's first column is its key."""
        stored = [self.spark.read.parquet(f"{self.root}/{name}/{v}") for v in versions]
        full, *upserts = [staged(df) for df in stored] if staged else stored
        if not upserts:
            return full
        key = stored[1].columns[0]
        # A stored row replaces those of its key even if nothing is staged from it.
        keys = [df.select(F.col(key).alias("_key"), F.lit(-i).alias("_age")) for i, df in enumerate(stored)]
        newest = reduce(DataFrame.unionByName, keys[1:]).groupBy("_key").agg(F.min("_age").alias("_newest"))
        numbered = [df.withColumn("_age", F.lit(-i)) for i, df in enumerate([full, *upserts])]
        rows = reduce(DataFrame.unionByName, numbered).join(newest, F.col(key) == F.col("_key"), "left")
        return rows.filter(F.col("_newest").isNull() | (F.col("_age") == F.col("_newest"))).select(*full.columns)

    def read_appended(self, name: str) -> DataFrame | None:
        parts = [v for _, entries in self._commits() for n, op, v in entries if n == name and op == "+"]
        if not parts:
            return None
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.root}/{name}/{p}") for p in parts])

    def _write_version(self, name: str, df: DataFrame) -> str:
        # Short, as the marker's name lists every table of the commit and file names end at 255 bytes.
        version = f"v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        return version

    def commit(
        self,
        replace: dict[str, DataFrame] | None = None,
        append: dict[str, DataFrame] | None = None,
        upsert: dict[str, tuple[DataFrame, str]] | None = None,
    ) -> int:
        """Write all frames to fresh version folders, then publish them in one commit.

        ``upsert`` gives rows and their key column per table: they replace the
        table's rows of the same keys.  Rows without a key are added.
        """
        entries = []
        for op, frames in (("=", replace or {}), ("+", append or {})):
            entries += [f"{name}{op}{self._write_version(name, df)}" for name, df in frames.items()]
        for name, (df, key) in (upsert or {}).items():
            version = self._write_version(name, df.select(key, *[c for c in df.columns if c != key]))
            versions = [*self._versions(name), version]
            if len(versions) > MERGE_AFTER:
                entries.append(f"{name}={self._write_version(name, self._merged(name, versions))}")
            else:
                entries.append(f"{name}~{version}")
        seq = self._next_sequence()
        claim = self._Path(f"{self.root}/_commits/{seq:012d}")
        self._fs(str(claim)).create(claim, False).close()
        marker = self._Path(f"{self.root}/_commits/{seq:012d}__" + "__".join(entries))
        self._fs(str(marker)).create(marker, False).close()
        return seq

    def write(self, name: str, df: DataFrame) -> int:
        return self.commit(replace={name: df})
