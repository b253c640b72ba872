"""Secrets in texts: passwords, access keys, tokens and other credentials.

All rules are compiled into one automaton (:mod:`invoicelake.llm.automaton`), which
finds where matches of any rule begin in one pass over a text's bytes.  Only the
matches themselves are read again, for their ends and lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.automaton import compile_rules, match_starts


class Rule(NamedTuple):
    """A kind of secret.

    Matches are taken from left to right without overlaps.  Then those go whose last
    group (without groups, the whole match) is shorter than ``least``.
    """

    kind: str
    pattern: str
    least: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN(\x20[A-Z0-9]+)*\x20PRIVATE\x20KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)", 20),
    Rule("bearer", r"bearer\x20+([A-Za-z0-9._~+/=-]+)", 20, any_case=True),
    Rule("url_login", r"[a-z]+://[^/:@\x00-\x20]+:[^/@\x00-\x20]+@"),
    Rule("code_host", r"gh[opsru]_([A-Za-z0-9]+)", 36),
    Rule("chat", r"xox[abprs]-([A-Za-z0-9-]+)", 20),
    Rule("payment", r"[rs]k_live_([A-Za-z0-9]+)", 24),
    Rule("cloud", r"AIza([A-Za-z0-9_-]+)", 35),
)


def _scan(rules: Sequence[Rule]):
    machine = compile_rules([(r.pattern, r.any_case) for r in rules])
    patterns = [(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def spans_of(text: bytes, first_row: list, compiled: list[re.Pattern]) -> list[tuple[int, int, int]]:
        found = match_starts(machine, first_row, text)
        places = np.flatnonzero(found)
        spans = []
        for k in range(len(rules)) if len(places) else ():
            starts = places[found[places] >> k & 1 == 1]
            at = 0
            while at < len(starts):
                match = compiled[k].match(text, starts[at])
                start, end = match.span(match.re.groups)
                if end - start >= rules[k].least:
                    spans.append((match.start(), k, match.end()))
                at = np.searchsorted(starts, match.end())
        return sorted(spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = machine.rows()
        compiled = [re.compile(*p) for p in patterns]
        for batch in batches:
            ends, kinds, bounds = [0], [], [np.zeros((0, 2), np.int64)]
            for value in batch.column(1):
                text = value.as_buffer()
                text = text.to_pybytes() if text is not None else b""
                spans = spans_of(text, first_row, compiled)
                if spans:
                    # Places are counted in characters: bytes that continue one don't count.
                    characters = np.cumsum(np.frombuffer(text + b".", np.uint8) & 0xC0 != 0x80) - 1
                    bounds.append(characters[[(start, end) for start, _, end in spans]])
                    kinds += [rules[k].kind for _, k, _ in spans]
                ends.append(len(kinds))
            bounds = np.concatenate(bounds)
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(bounds[:, 0]), pa.array(bounds[:, 1])], ["kind", "start", "end"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["doc_id", "spans"]
            )

    return scan


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The secrets in every text of ``docs(doc_id, text)``: doc_id, spans.

    ``spans`` lists kind, start and end (characters from 0, end exclusive) by start,
    then in the order of ``rules``.  Spans of different kinds may overlap.

    A NULL or empty text has an empty list.  Repeated rows and rows without doc_id
    give a row each.  Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _scan(rules), "doc_id long, spans array<struct<kind string, start long, end long>>"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """How many secrets of the base kinds each document has, a hash of their places, and all places as text."""
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in kinds]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
