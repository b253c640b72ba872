"""Find licence mentions in texts with ordered signature rules.

Everything runs as column expressions in one scan, without a shuffle:

1. the words of a text are joined by single blanks;
2. a rule runs only when these words hold the rule's keyword, and base phrases
   are looked up only where one of them stands;
3. every match is an interval.  An interval inside another one is suppressed;
   of equal intervals the rule with the higher priority wins.

Besides the rules, a few base phrases are counted wherever their words stand
one after the other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.license_rules import Rule, signature_rules

#: Characters of a word, in either case: digits, letters and everything beyond ASCII.
WORD_CHARS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
#: Base phrases and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{WORD_CHARS}]+")).cast("long")


def _base_pattern(phrases: dict[str, str]) -> str:
    gap = f"[^{WORD_CHARS}]+"
    body = "|".join(gap.join(phrase.split()) for phrase in phrases)
    return f"(?i)(?<![{WORD_CHARS}])(?:{body})(?![{WORD_CHARS}])"


def _rule_table(rules: list[Rule]) -> Column:
    """The rules as one constant array, grouped by keyword."""
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)

    def one(rule: Rule) -> str:
        pattern = rf"(?<![{WORD_CHARS}])(?:{rule.pattern})(?![{WORD_CHARS}])".replace("\\", "\\\\")
        return f"named_struct('label', '{rule.label}', 'pattern', '{pattern}', 'priority', {rule.priority}, 'sure', {rule.confidence}D)"

    groups = ", ".join(
        f"named_struct('keyword', '{keyword}', 'rules', array({', '.join(map(one, group))}))" for keyword, group in by_keyword.items()
    )
    return F.expr(f"array({groups})")


#: Matches of one rule as (start, -end, -priority, label, sure): split at the matches, then add up the lengths.
_MATCHES = """
transform(
  filter(
    aggregate(
      zip_with(split(plain, r.pattern, -1), regexp_extract_all(plain, r.pattern, 0), (gap, hit) -> struct(length(gap) as gap, length(hit) as hit)),
      struct(0 as at, cast(array() as array<struct<start: int, stop: int>>) as spans),
      (acc, x) -> struct(
        acc.at + x.gap + coalesce(x.hit, 0) as at,
        if(x.hit is null, acc.spans, concat(acc.spans, array(struct(acc.at + x.gap as start, acc.at + x.gap + x.hit as stop)))) as spans
      )
    ).spans,
    s -> s.stop > s.start
  ),
  s -> struct(s.start as start, -s.stop as before, -r.priority as rank, r.label as label, r.sure as sure)
)
"""

#: In order of start, longest first, a match is kept when it reaches beyond all earlier ones.
_KEPT = """
aggregate(
  array_sort(found),
  struct(-1 as reach, cast(array() as array<string>) as labels, 0D as sure),
  (acc, x) -> if(
    -x.before > acc.reach,
    struct(-x.before as reach, array_union(acc.labels, array(x.label)) as labels, greatest(acc.sure, x.sure) as sure),
    acc
  )
)
"""


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licence labels of every text.

    Reads ``doc_id`` and ``text``.  Returns one row per input row:

    - n_words: runs of letters, digits and non-ASCII characters;
    - n_base, first_word, last_word: number of places of the base phrases, and
      the smallest and largest word position at which one starts (from 0);
    - base_labels, labels: distinct sorted labels joined by commas; ``labels``
      also has those of the signature rules;
    - score: confidence of the surest mention, 0 without any.

    NULL counts as empty text: no words, no places, empty label lists.
    """
    rules = signature_rules() if rules is None else rules
    base = _base_pattern(BASE_PHRASES)
    text = F.coalesce("text", F.lit(""))
    lengths = F.expr(f"map({', '.join(f"'{p.split()[0]}', {len(p.split())}" for p in BASE_PHRASES)})")
    names = F.expr(f"map({', '.join(f"'{p.split()[0]}', '{label}'" for p, label in BASE_PHRASES.items())})")
    gap = f"[^{WORD_CHARS}]+"

    scanned = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", _words_in(F.col("text")).alias("n_words"), F.regexp_replace(F.lower("text"), gap, " ").alias("plain")
    )
    has_phrase = reduce(or_, (F.contains("plain", F.lit(phrase)) for phrase in BASE_PHRASES))
    places = F.when(has_phrase, F.regexp_extract_all("text", F.lit(base), F.lit(0)))
    first_words = F.transform("places", lambda place: F.regexp_extract(F.lower(place), f"^[{WORD_CHARS}]+", 0))
    found = F.expr(
        f"flatten(transform(filter(rule_table, g -> contains(plain, g.keyword)), g -> flatten(transform(g.rules, r -> {_MATCHES}))))"
    )
    pieces = F.split("text", base, -1)
    has_place = F.size("starts") > 0
    return (
        scanned.withColumn("places", places)
        .withColumns({"starts": F.coalesce(first_words, F.expr("array()")), "rule_table": _rule_table(rules)})
        .withColumn("found", found)
        .withColumn("kept", F.when(F.size("found") > 0, F.expr(_KEPT)))
        .select(
            "doc_id",
            "n_words",
            F.size("starts").cast("long").alias("n_base"),
            F.when(has_place, _words_in(F.element_at(pieces, 1))).alias("first_word"),
            F.when(
                has_place,
                F.col("n_words") - _words_in(F.element_at(pieces, -1)) - F.element_at(lengths, F.element_at("starts", -1)),
            ).alias("last_word"),
            F.array_sort(F.array_distinct(F.transform("starts", lambda word: F.element_at(names, word)))).alias("base"),
            F.coalesce("kept.labels", F.expr("cast(array() as array<string>)")).alias("more"),
            F.coalesce("kept.sure", F.lit(0.0)).alias("sure"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", "more")), ",").alias("labels"),
            F.greatest("sure", F.when(F.col("n_base") > 0, 0.7).otherwise(0.0)).alias("score"),
        )
    )
