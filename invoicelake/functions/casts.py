"""Tolerant text-to-type casts for values pulled out of extraction JSON.

Extraction payloads carry numbers, flags and timestamps as JSON values *or* as
text in many shapes ("3.70", " 1.5 ", "1_000", "1e2", "yes", "02.01.2024").
The warehouse reads them with the same acceptance rules everywhere, so the
rules live here as plain column expressions.  Everything stays JVM-side
(regex guards + built-in casts), inside whole-stage codegen.

Accepted forms:

* numbers: optional sign, digits with single underscores between digits, an
  optional fraction and exponent, surrounding white space ignored;
  ``inf``/``infinity``/``nan`` are accepted.  Anything else is NULL
  ("1,5", "1d", "n/a").
* integers: parsed as a number, then rounded half away from zero; NULL
  outside the 32-bit range.
* booleans: ``true t yes y 1`` / ``false f no n 0`` in any case, with no
  surrounding white space (" true " is NULL).
* timestamps: ``YYYY-M-D`` or ``YYYY/M/D``, optionally followed by
  ``[T ]H:M[:S[.fraction]]`` and a zone suffix (``Z``, ``+02:00``, ``-0130``
  or a region name) that is dropped: the wall-clock time is kept.  Year-only,
  year-month and day-first forms are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^\s+|\s+$"
_DIGITS = r"\d(?:_?\d)*"
_NUMBER = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?\d+)?$"
)
_SPECIAL = r"(?i)^[+-]?(?:inf|infinity|nan)$"
_TIMESTAMP = (
    r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?"
    r"(?:\s*(?:Z|[+-]\d{2}(?::?\d{2})?|[A-Za-z_]+(?:/[A-Za-z_]+)*))?$"
)
_TRUE = ["true", "t", "yes", "y", "1"]
_FALSE = ["false", "f", "no", "n", "0"]


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (not only blanks) at both ends."""
    return F.regexp_replace(c, _WS, "")


def to_double(c: Column) -> Column:
    """Text to DOUBLE by the accepted-number rule; NULL when not a number."""
    t = strip_ws(c)
    special = t.rlike(_SPECIAL)
    return (
        F.when(t.rlike(_NUMBER), F.regexp_replace(t, "_", "").try_cast("double"))
        .when(special, F.regexp_replace(F.lower(t), "^([+-]?)inf$", "$1infinity").try_cast("double"))
    )


def to_int(c: Column) -> Column:
    """Text to INT: parse as number, round half away from zero, range-check."""
    d = to_double(c)
    r = F.round(d, 0)
    return F.when(
        ~F.isnan(d) & (r >= -2147483648) & (r <= 2147483647), r.cast("int")
    )


def to_bool(c: Column) -> Column:
    """Text to BOOLEAN by the accepted-flag rule; NULL otherwise."""
    low = F.lower(c)
    return F.when(low.isin(_TRUE), F.lit(True)).when(low.isin(_FALSE), F.lit(False))


def to_timestamp_ntz(c: Column) -> Column:
    """Text to TIMESTAMP_NTZ by the accepted-timestamp rule; zone suffix dropped."""
    t = strip_ws(c)

    def g(i: int) -> Column:
        return F.regexp_extract(t, _TIMESTAMP, i)

    ok = t.rlike(_TIMESTAMP)
    hour = F.when(g(4) != "", g(4)).otherwise("0").cast("int")
    minute = F.when(g(5) != "", g(5)).otherwise("0").cast("int")
    sec_txt = F.concat(
        F.when(g(6) != "", g(6)).otherwise("0"),
        F.lit("."),
        F.rpad(F.substring(g(7), 1, 6), 6, "0"),
    )
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            g(1).cast("int"),
            g(2).cast("int"),
            g(3).cast("int"),
            hour,
            minute,
            sec_txt.cast("decimal(16,6)"),
        ),
    )


# The same rules as SQL text, for building wide projections with one
# ``selectExpr`` call (far fewer driver round trips than Column objects).


def _lit_regex(pattern: str) -> str:
    if "'" in pattern:
        raise ValueError("pattern must not contain a quote")
    return f"r'{pattern}'"


def strip_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, {_lit_regex(_WS)}, '')"


def double_sql(x: str) -> str:
    t = strip_ws_sql(x)
    return (
        f"CASE WHEN {t} RLIKE {_lit_regex(_NUMBER)} THEN try_cast(regexp_replace({t}, '_', '') AS DOUBLE) "
        f"WHEN {t} RLIKE {_lit_regex(_SPECIAL)} "
        f"THEN try_cast(regexp_replace(lower({t}), r'^([+-]?)inf$', '$1infinity') AS DOUBLE) END"
    )


def int_sql(x: str) -> str:
    d = double_sql(x)
    return (
        f"CASE WHEN NOT isnan({d}) AND round({d}, 0) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(round({d}, 0) AS INT) END"
    )


def bool_sql(x: str) -> str:
    true = ", ".join(f"'{v}'" for v in _TRUE)
    false = ", ".join(f"'{v}'" for v in _FALSE)
    return f"CASE WHEN lower({x}) IN ({true}) THEN true WHEN lower({x}) IN ({false}) THEN false END"


def timestamp_ntz_sql(x: str) -> str:
    t = strip_ws_sql(x)
    pat = _lit_regex(_TIMESTAMP)

    def g(i: int) -> str:
        return f"regexp_extract({t}, {pat}, {i})"

    def or_zero(i: int) -> str:
        return f"CASE WHEN {g(i)} != '' THEN {g(i)} ELSE '0' END"

    sec = f"CAST(concat({or_zero(6)}, '.', rpad(substring({g(7)}, 1, 6), 6, '0')) AS DECIMAL(16,6))"
    return (
        f"CASE WHEN {t} RLIKE {pat} THEN try_make_timestamp_ntz("
        f"CAST({g(1)} AS INT), CAST({g(2)} AS INT), CAST({g(3)} AS INT), "
        f"CAST({or_zero(4)} AS INT), CAST({or_zero(5)} AS INT), {sec}) END"
    )


def typed_sql(kind: str, text_sql: str) -> str:
    """Typed value of a text expression: string, double, int, bool or timestamp."""
    return {
        "string": lambda x: x,
        "double": double_sql,
        "int": int_sql,
        "bool": bool_sql,
        "timestamp": timestamp_ntz_sql,
    }[kind](text_sql)
