from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from invoicelake.llm.automaton import compile_rules, match_starts
from invoicelake.llm.secret_scan import BASE_RULES, MORE_RULES, find_secrets, secret_report

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    """The three base kinds, one regular expression after the other."""
    text = text or ""
    found = [("assign", m) for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    order = ["assign", "access", "hex"]
    return [(kind, m.start(), m.end()) for kind, m in sorted(found, key=lambda f: (f[1].start(), order.index(f[0])))]


def check(docs):
    expected = []
    for r in docs.select("doc_id", "text").collect():
        spans = base_spans(r.text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        expected.append((r.doc_id, *(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")), digest))
    found = [tuple(r)[:5] for r in secret_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    return found


def test_base_kinds_equal_regular_expressions(spark, sf01):
    assert sum(r[1] > 0 for r in check(spark.read.parquet(f"{sf01}/documents.parquet"))) > 5


def test_random_texts(spark):
    # Made up for the test: pieces of credentials in random order.
    pieces = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12", "0123456789abcdef", "ab", "ß", "€", "\n", "x.y-z/"]
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for k in range(2000)]
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert secret_report(no_docs).count() == 0


def test_further_kinds(spark):
    # Made up for the test: none of these is a real credential.
    made_up = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "signed_token": "eyJhbGciOi.eyJzdWIi." + "s" * 20,
        "bearer": "Bearer " + "q" * 20,
        "url_login": "ftp://user:pass@",
        "code_host": "ghp_" + "Q" * 36,
        "chat": "xoxb-" + "7" * 10 + "-" + "Z" * 9,
        "payment": "sk_live_" + "Q" * 24,
        "cloud": "AIza" + "Q" * 35,
    }
    assert set(made_up) == {r.kind for r in MORE_RULES}
    docs = spark.createDataFrame([(k, f"für {text} .") for k, text in enumerate(made_up.values())], "doc_id long, text string")
    for row in find_secrets(docs).collect():
        kind, text = list(made_up.items())[row.doc_id]
        assert (kind, 4, 4 + len(text)) in {tuple(s) for s in row.spans}


def test_automaton_finds_every_start():
    rules = [("a(b|cd)*e", False), ("[^a-c]{2}x?", False), ("Ab+", True), ("b{2,}", False), ("(ab|a)(c|bcd)", False)]
    machine = compile_rules(rules)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("abcdexAB", k=rng.randint(0, 12))).encode()
        found = match_starts(machine, machine.rows(), text)
        for k, (pattern, any_case) in enumerate(rules):
            compiled = re.compile(pattern.encode(), re.IGNORECASE if any_case else 0)
            assert [bool(b >> k & 1) for b in found] == [compiled.match(text, i) is not None for i in range(len(text))]


def test_rules_have_distinct_kinds():
    kinds = [r.kind for r in BASE_RULES + MORE_RULES]
    assert len(set(kinds)) == len(kinds)
