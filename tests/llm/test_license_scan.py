from __future__ import annotations

import re

import pyarrow.parquet as pq

from invoicelake.llm.license_rules import signature_rules
from invoicelake.llm.license_scan import BASE_PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    lowered = (text or "").encode().lower().decode()
    words = WORD.findall(lowered)
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_equal_a_plain_word_search(spark, sf01):
    rows = {r["doc_id"]: r["text"] for r in pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    found = scan_licenses(spark.read.parquet(f"{sf01}/documents.parquet")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(rows[r.doc_id]), r.doc_id
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert sum(r.n_base > 0 for r in found) > 10


def test_specific_mentions_suppress_what_they_contain(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU Lesser General Public License v2.1, and later the MIT\nLicense",
        "Licensed under CC BY-NC-SA 4.0",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "subMIT Licenseé and MIT-License, apache license",
        "driving licence",
        "Cc By cc/by CC.BY!",
        "the mit license " * 3000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    labels = [found[i].labels for i in range(len(texts))]
    assert labels[:6] == ["Apache-2.0,apache", "GPL-3.0,gpl", "LGPL-2.1,MIT,mit", "CC-BY-NC-SA-4.0,cc-by", "BSD-3-Clause", "MIT"]
    assert labels[7] == "" and found[7].score == 0
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text), text[:50]


def test_rules_are_many_and_valid():
    rules = signature_rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule.pattern)


def wordings(pattern):
    """All texts that a rule's pattern stands for, with one letter in a gap of any length."""
    pattern = re.sub(r"\.\{0,\d+\}\?", "x", pattern).replace("[cs]", "(?:c|s)")
    pattern = re.sub(r"([a-z ])\?", r"(?:\1)?", pattern)
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group is None:
        return {pattern}
    choices = group[1].split("|") + [""] * bool(group[2])
    return set().union(*(wordings(pattern[: group.start()] + choice + pattern[group.end() :]) for choice in choices))


def test_every_wording_of_a_rule_is_found(spark):
    shortest = []
    for rule in signature_rules():
        texts = wordings(rule.pattern)
        assert all(re.fullmatch(rule.pattern, text) and rule.keyword in text for text in texts), rule
        shortest.append(min(texts, key=lambda text: (len(text), text)))
    docs = spark.createDataFrame(list(enumerate(shortest)), "doc_id long, text string")
    assert [r.doc_id for r in scan_licenses(docs).collect() if not r.labels] == []


def test_mentions_between_marks_and_across_lines(spark):
    texts = ["_CC BY_ 4.0", "photo_cc_by.jpg", "All rights\nreserved", "placed in the public\n * domain", "MIT No Attribution"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(5)] == ["CC-BY-4.0,cc-by", "cc-by", "all-rights-reserved", "public-domain", "MIT-0"]
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text), text


def test_odd_rows(odd_docs, no_docs):
    found = scan_licenses(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.n_words == 0 and r.labels == "" for r in found if r.doc_id in (2, 3, 4, 8))
    assert scan_licenses(no_docs).count() == 0
