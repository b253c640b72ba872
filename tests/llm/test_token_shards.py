from __future__ import annotations

import glob
import os
from collections import defaultdict

import numpy as np

from invoicelake.llm.token_shards import END_OF_TEXT, SEQUENCE_TOKENS, STRIDE, VOCABULARY_FILE, encode, load_encoding, slots_of, write_token_shards


def test_slots_are_a_permutation_for_every_size():
    for total in (1, 2, 3, 17, 64, 1000, 4097):
        slots = slots_of(np.arange(total), total, 5)
        assert sorted(slots) == list(range(total))
    assert (slots_of(np.arange(1000), 1000, 5) != slots_of(np.arange(1000), 1000, 6)).any()


def test_texts_survive_the_round_trip(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    path = f"{scratch_dir}/shards"
    index = write_token_shards(docs, path).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    files = {f.split("shard=")[1].split("/")[0]: f for f in glob.glob(f"{path}/shard=*/part-*")}
    assert sum(os.path.getsize(f) for f in files.values()) == STRIDE * len(index)
    starts = defaultdict(str)
    for r in index:
        tokens = np.fromfile(files[str(r.shard)], "<u2", SEQUENCE_TOKENS, offset=r.byte_offset)
        ends = np.flatnonzero(tokens == END_OF_TEXT)
        assert r.n_docs == len(r.doc_ids) >= 1
        for k, part in enumerate(np.split(tokens, ends + 1)[: r.n_docs]):
            starts[r.doc_ids[k]] += ""
            if k:  # a document that begins here
                whole = encode(encoding, texts(docs)[r.doc_ids[k]])
                assert (part == whole[: len(part)]).all()
    assert set(starts) == {i for i, t in texts(docs).items() if t is not None}


_texts: dict = {}


def texts(docs):
    if not _texts:
        _texts.update({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    return _texts


def test_long_texts_are_encoded_in_parts():
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    text = "one two  three, four\n" * 120_000
    assert encode(encoding, text)[:-1].tolist() == encoding.encode_ordinary(text)


def test_odd_rows(odd_docs, no_docs, scratch_dir):
    rows = write_token_shards(odd_docs, f"{scratch_dir}/odd").collect()
    assert {i for r in rows for i in r.doc_ids} == {1, 2, 4, 5, 6, 7, 9, None}
    assert write_token_shards(no_docs, f"{scratch_dir}/none").count() == 0
