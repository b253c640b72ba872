from __future__ import annotations

import glob
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from invoicelake.llm import token_alignment
from invoicelake.llm.token_alignment import Rows, alignment_report, byte_vocabulary, piece_vocabulary, product, token_groups, transposed


def brute_force(texts):
    """Compare every token with every token that begins before it ends."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = byte_vocabulary(f"{folder}/byte_bpe_50k.json"), piece_vocabulary(f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        sides = []
        for v in vocabularies:
            ids, spans, at = v.encode([text])[0] if text else [], [], 0
            for k in ids:
                spans.append((at, at := at + len(v.pieces[k]), k))
            sides.append((spans, b"".join(v.pieces[k] for k in ids)))
        (a, bytes_a), (b, bytes_b) = sides
        if not text or not bytes_a == bytes_b == b" " + text.encode():
            found.append(([], [], [], ""))
            continue
        links, first = [], 0
        for start, end, k in a:
            while b[first][1] <= start:
                first += 1
            j = first
            while j < len(b) and b[j][0] < end:
                links.append((k, b[j][2]))
                j += 1
        bounds = sorted({s[1] for s in a} & {s[1] for s in b})
        groups, i, j = [], 0, 0
        for bound in bounds:
            left, right = [], []
            while i < len(a) and a[i][1] <= bound:
                left.append(str(a[i][2]))
                i += 1
            while j < len(b) and b[j][1] <= bound:
                right.append(str(b[j][2]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        found.append((a, b, links, ";".join(groups)))
    holders = Counter(pair for _, _, links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    return [
        (
            len(a),
            len(b),
            groups.count("|"),
            len(links),
            sum(holders[p] == highest[p[0]] for p in links),
            sum(holders[p] for p in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for a, b, links, groups in found
    ]


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, *figures) for r, figures in zip(rows, brute_force([r.text for r in rows]), strict=True)]
    found = [tuple(r)[:8] for r in alignment_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    return found


def test_equals_comparing_tokens(spark, sf01):
    assert len(check(spark.read.parquet(f"{sf01}/documents.parquet"))) > 500


def test_unusual_characters(spark):
    texts = ["a", " ", "  two  blanks ", "naïve café — 10 €", "日本語のテキスト", "👩‍👩‍👧 emoji", "a▁b", "<|endoftext|> </s> <0x41> <unk>", "tab\tnew\r\nline\x00", "ﬁ ½ é", "﻿x"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert alignment_report(no_docs).count() == 0


def test_groups_are_those_of_the_hash(odd_docs):
    hashes = Counter(r.groups_sha256 for r in alignment_report(odd_docs).collect())
    assert Counter(hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in token_groups(odd_docs).collect()) == hashes


def test_saved_blocks_come_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setitem(token_alignment._SMALL_GROUPS, "parquet.block.size", 1 << 20)
    # Made-up texts, each long enough for a block of its own.
    texts = spark.range(12).selectExpr("id as doc_id", "repeat(concat('word ', id, ' and '), 48000) as text").coalesce(1)
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folders = f"{shared.removeprefix('file:')}/token-blocks-*/*.parquet"
    earlier = set(glob.glob(folders))
    assert alignment_report(texts).filter("n_links > 0").count() == 12
    written = [pq.ParquetFile(f).metadata for f in set(glob.glob(folders)) - earlier]
    assert max(m.row_group(k).num_rows for m in written for k in range(m.num_row_groups)) < 12


def test_saved_links_are_in_order_within_each_document(spark):
    # Made-up texts with repeated words, a repeated row and rows without tokens.
    rows = [(1, "one two one two one"), (2, None), (3, "two one two"), (3, "two one two"), (4, ""), (None, "three two one one")]
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folders = f"{shared.removeprefix('file:')}/token-blocks-*/*.parquet"
    earlier = set(glob.glob(folders))
    report = alignment_report(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert Counter(r.doc_id for r in report) == Counter(k for k, _ in rows)
    blocks = [b for f in set(glob.glob(folders)) - earlier for b in pq.read_table(f).to_pylist()]
    assert sum(sum(b["n_links"]) for b in blocks) == sum(r.n_links for r in report) > 0
    for b in blocks:
        places = np.frombuffer(b["links"], token_alignment.place_type(len(b["pairs"])))
        for links in np.split(places, np.cumsum(b["n_links"])[:-1]):
            assert links.tolist() == sorted(links.tolist())


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.random((rng.integers(1, 6), 5)) < 0.4, rng.random((5, rng.integers(1, 6))) < 0.4
        sparse = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
        found = product(*sparse, b.shape[1])
        cells = np.repeat(np.arange(len(a)), np.diff(found.starts)), found.columns
        assert np.array_equal(cells, np.nonzero(a.astype(int) @ b.astype(int)))
        assert np.array_equal(transposed(sparse[0], 5).columns, np.nonzero(a.T)[1])
