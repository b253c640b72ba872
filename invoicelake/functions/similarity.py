"""String and vector similarity.

* :func:`sequence_ratio` - the Ratcliff-Obershelp ratio of two texts as
  computed by Python's ``difflib.SequenceMatcher(None, a, b).ratio()``.
  Spark has no built-in equivalent (``levenshtein`` is a different
  measure), so it is an Arrow-batched pandas UDF: a small per-row helper,
  applied only to candidate pairs that survived a length bound.
* :func:`ratio_length_bound` - necessary condition for ``ratio >= cutoff``:
  the ratio is at most ``2*min(len)/(len_a+len_b)``, so pairs failing this
  can be dropped before any Python runs, without losing matches.
* :func:`cosine` - cosine similarity of two float arrays with built-in
  higher-order functions; 0 when either vector has norm 0.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def _ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        else:
            out.append(difflib.SequenceMatcher(None, x, y).ratio())
    return pd.Series(out, dtype="float64")


def sequence_ratio(a: Column, b: Column) -> Column:
    return _ratio(a, b)


def ratio_length_bound(a: Column, b: Column, cutoff: float) -> Column:
    la, lb = F.length(a), F.length(b)
    return (F.lit(2.0) * F.least(la, lb)) >= F.lit(cutoff) * (la + lb)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, v: acc + v
    )


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))
