from __future__ import annotations

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from invoicelake.llm.queries import packed_sequences
from invoicelake.llm.sequence_packing import best_fit, pack_sequences


@given(st.lists(st.tuples(st.integers(1, 50), st.integers(0, 5), st.integers(0, 3)), max_size=80))
def test_pieces_fit_without_overlap_and_copies_stay_apart(pieces):
    sizes, clusters, sources = ([p[k] for p in pieces] for k in range(3))
    placed, offsets = best_fit(sizes, clusters, sources, 50)
    held = defaultdict(list)
    for k, sequence in enumerate(placed):
        held[sequence].append(k)
    for members in held.values():
        end = 0
        for k in sorted(members, key=offsets.__getitem__):
            assert offsets[k] == end
            end += sizes[k]
        assert end <= 50
        assert len({clusters[k] for k in members}) == len(members)


def test_every_word_has_one_place(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = pack_sequences(docs, 2048).collect()
    words, used = defaultdict(list), defaultdict(int)
    for r in rows:
        words[r.doc_id].append((r.start_word, r.n_words))
        used[r.sequence_id] += r.n_words
        assert r.position + r.n_words <= 2048
    for doc in docs.collect():
        end = 0
        for start, n in sorted(words[doc.doc_id]):
            assert start == end
            end += n
        assert end == len((doc.text or "").encode().split())
    assert sum(used.values()) > 0.93 * 2048 * len(used)


def test_near_copies_stay_apart(spark, tmp_path):
    """Made-up near copies, each with one word of its own, go to different sequences."""
    rows = [(k, " ".join(f"w{i}" for i in range(100)) + f" end{k}", "a") for k in range(12)]
    rows += [(k, " ".join(f"x{k}y{i}" for i in range(100)), "b") for k in range(12, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    placed = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(60))
    assert len({r.sequence_id for r in placed if r.doc_id < 12}) == 12


def test_odd_rows(odd_docs, no_docs):
    rows = pack_sequences(odd_docs).collect()
    assert {r.doc_id for r in rows} == {1, 5, 6, 7, 9, -1}
    copies = [r.sequence_id for r in rows if r.doc_id == 1]
    assert len(copies) == 2 and len(set(copies)) == 2
    assert pack_sequences(no_docs).count() == 0
