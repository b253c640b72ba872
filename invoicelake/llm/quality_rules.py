"""Quality rules whose thresholds adapt to each language and source.

Word, symbol and repetition counts of a text come from column expressions.
Their distribution in every language and source is summarised in mergeable
quantile sketches.  A document fails when a measure lies far outside the
middle half of its group or of other sources; small groups borrow from their
language, and small languages from all documents.  The limits are joined back to the documents.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved

SPACES = r"\x20\x09-\x0D"
MIN_WORDS = 50
#: A text fails when more than this percentage of its words stand in repeated 3-word windows.
MAX_REPEAT_PERCENT = 50
#: Measures that sketches follow, with the least distance from the upper quartile that counts as odd.
MEASURES = {
    "symbol_share": 0.03,
    "dup_line_share": 0.3,
    "repeat_share": 0.25,
    "shout_share": 0.2,
    "word_length": 6.0,
}
#: Distance from the upper quartile, in widths of the middle half.
FENCE = 8.0
#: Number of documents at which a group's own limit counts as much as the wider one.
GROUP_WEIGHT = 200
#: Parts that sources are dealt into, to compare each with sources of other parts.
PARTS = 32


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``.

    - n_words, word_chars: white-space separated words and their characters
    - n_symbols: characters of ``#*$%&|<>``
    - n_dup_lines: lines with a word that equal an earlier line
    - n_repeat_words: words that stand in a 3-word window found twice or more

    NULL text gives 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.expr(f"filter(split(measured_text, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')")
    lines = F.filter(F.split("measured_text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    # The low bits hold the window's position, the others its hash.
    bits = F.greatest(F.lit(1), F.ceil(F.log2(F.size("words") + F.lit(1.0))).cast("int"))
    windows = F.expr(
        "coalesce(transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i), array())"
    )
    again = F.expr(
        "filter(transform(sorted, (x, i) -> if("
        "(i > 0 and shiftright(x, bits) = shiftright(sorted[greatest(i - 1, 0)], bits))"
        " or (i < size(sorted) - 1 and shiftright(x, bits) = shiftright(sorted[least(i + 1, size(sorted) - 1)], bits)),"
        " x & (shiftleft(1L, bits) - 1), -1L)), p -> p >= 0)"
    )
    # In order of position, a window adds the words that the one before it did not cover.
    covered = F.expr(
        "aggregate(sort_array(again), struct(-1L as reach, 0L as n),"
        " (acc, p) -> struct(p + 2 as reach, acc.n + p + 2 - greatest(acc.reach, p - 1) as n)).n"
    )
    return (
        docs.withColumn("measured_text", text)
        .withColumn("words", words)
        .withColumns({"bits": bits, "lines": lines})
        .withColumn("sorted", F.when(F.size("words") > 3, F.sort_array(windows)).otherwise(F.expr("cast(array() as array<bigint>)")))
        .withColumn("again", again)
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.regexp_replace("measured_text", f"[{SPACES}]+", "")).cast("long"),
                "n_symbols": F.regexp_count("measured_text", F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count("measured_text", F.lit(r"[A-Z]")).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_repeat_words": covered,
            }
        )
        .drop("measured_text", "words", "bits", "lines", "sorted", "again")
    )


def _shares(measured: DataFrame) -> DataFrame:
    def share(part: str, whole: str):
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return measured.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "shout_share": share("n_capitals", "word_chars"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def _limits(sketches: DataFrame, keys: tuple[str | Column, ...], prefix: str) -> DataFrame:
    """``keys`` with the highest usual value of each measure, as ``prefix`` + its name, from one sketch per row."""

    def limit(name: str, odd: float):
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(odd), FENCE * (high - low))).alias(prefix + name)

    return sketches.select(*keys, *(limit(*item) for item in MEASURES.items()))


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    merged = (F.kll_merge_agg_double(name).alias(name) for name in MEASURES)
    return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *merged)


def _blend(limit: Column, n: Column, wider: Column) -> Column:
    """``limit`` of ``n`` documents, drawn towards ``wider`` the fewer they are: a weighted geometric mean."""
    return F.exp((n * F.log(limit) + GROUP_WEIGHT * F.log(wider)) / (n + GROUP_WEIGHT))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Highest allowed value of each measure per (lang, source), from quantile sketches.

    The limit of a group is blended with that of the other sources of its
    language, and theirs with that of the other sources in all languages, by
    number of documents.  The usual length of words depends on the script, so
    there the whole language takes the place of all languages unless its limit
    is the lower one.

    No limit is higher than that of the other sources, so a source full of junk
    can't raise its own.  Sources are dealt into ``PARTS`` parts, and the others
    of a source are those of the other parts: that takes a fixed number of merges
    per language.  Only a table whose sources are all in one part, and word
    lengths in a language of one source, have nothing to compare with.
    """
    sketches = saved(
        measured.groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))
        .withColumn("part", F.pmod(F.xxhash64("source"), F.lit(PARTS))),
        "quality-sketches",
    )
    parts = saved(_merged(sketches, "lang", "part"), "quality-parts")
    elsewhere = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).filter("other <> part")
    others = _limits(_merged(elsewhere, "lang", "other"), ("lang", "other", F.col("n").alias("n_others")), "others_").withColumnRenamed("lang", "o_lang")
    languages = _limits(_merged(parts, "lang"), ("lang",), "language_").withColumnRenamed("lang", "l_lang")
    outside = _limits(_merged(elsewhere, "other"), ("other",), "outside_").withColumnRenamed("other", "o_part")
    joined = (
        _limits(sketches, ("lang", "source", "part", "n"), "own_")
        .join(_limits(_merged(parts).filter("n > 0"), (), "all_"), F.lit(True))
        .join(others, F.col("lang").eqNullSafe(F.col("o_lang")) & (F.col("part") == F.col("other")), "left")
        .join(languages, F.col("lang").eqNullSafe(F.col("l_lang")))
        .join(outside, F.col("part") == F.col("o_part"), "left")
    )

    def limit(name: str):
        if name == "word_length":
            widest = F.greatest(f"language_{name}", f"all_{name}")
        else:
            widest = F.coalesce(f"outside_{name}", f"all_{name}")
        others = F.coalesce(_blend(F.col(f"others_{name}"), F.col("n_others"), widest), widest)
        return _blend(F.least(f"own_{name}", others), F.col("n"), others).alias(f"max_{name}")

    return joined.select("lang", "source", *map(limit, MEASURES))


def judge_quality(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Measures and verdict of every document.

    Reads doc_id, text, lang and source.  Returns doc_id, the columns named in
    ``carry``, the counts of :func:`text_measures`, base_failed (fewer than
    ``MIN_WORDS`` words, or more than half of them in repeated windows) and
    kept (neither that nor any measure above the limit of its language and
    source).

    NULL texts have no words and fail.  A NULL lang or source is a group of
    its own.  Every input row gives one row.
    """
    measured = text_measures(docs.select("doc_id", "lang", "source", "text", *carry))
    measured = saved(_shares(measured.drop(*({"text"} - {*carry}))), "quality-measures")
    limits = saved(adaptive_limits(measured).withColumnsRenamed({"lang": "l_lang", "source": "l_source"}), "quality-limits")
    judged = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("l_lang")) & F.col("source").eqNullSafe(F.col("l_source"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = reduce(and_, (F.col(name) <= F.col(f"max_{name}") for name in MEASURES))
    return judged.withColumn("base_failed", base_failed).select(
        "doc_id",
        *carry,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & usual).alias("kept"),
    )
