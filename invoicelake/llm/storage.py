"""Cut a job's lineage with tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from invoicelake.sources.tables import new_run_dir


def saved(df: DataFrame, label: str, **options: object) -> DataFrame:
    """Write ``df`` once and return it as read back; ``options`` go to the Parquet writer.

    Later steps start from the written rows, so a lost executor costs only
    its own tasks and nothing is computed twice.
    """
    return Scratch().save(df, label, **options)


class Scratch:
    """Tables that one job saves for its own later steps, and removes once no step reads them."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, label: str, **options: object) -> DataFrame:
        path = new_run_dir(df.sparkSession, label)
        around = _around.get()
        if around is not None:
            around._made.append((df, path))
        df.write.options(**options).parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the folders of ``tables``, which this object has saved; others are left alone."""
        for table, path in [made for made in self._made if any(made[0] is t for t in tables)]:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made = [made for made in self._made if not any(made[0] is t for t in tables)]

    def keep_only(self, *tables: DataFrame) -> None:
        """Remove all saved tables but ``tables``."""
        self.remove(*[table for table, _ in self._made if not any(table is t for t in tables)])


_around: ContextVar[Scratch | None] = ContextVar("around", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove all tables that were saved inside the block at its end, so write what reads them inside as well."""
    scratch = Scratch()
    token = _around.set(scratch)
    try:
        yield
    finally:
        _around.reset(token)
        scratch.keep_only()
