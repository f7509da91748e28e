"""Fill-in-the-middle examples: exact round trips and the order of their parts."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.llm.middle_filling import Marks, exchange, fill_in_middle, rearranged, rebuilt, restore_texts
from tests.llm.conftest import TEXTS


@given(st.binary(max_size=30), st.integers(0, 30), st.integers(0, 30), st.integers(0, 30))
def test_neighbours_change_places(data, a, b, c):
    a, b, c = sorted(min(k, len(data)) for k in (a, b, c))
    out = bytearray(data)
    exchange(out, a, b, c)
    assert out == data[:a] + data[b:c] + data[a:b] + data[c:]


@given(st.text("aé<>PSM日", max_size=20), st.integers(0, 20), st.integers(0, 20), st.booleans())
def test_examples_can_be_undone(text, a, b, suffix_first):
    marks = Marks("<PRE>", "<S>", "<MID>")
    if any(m.decode() in text for m in marks.all):
        return
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    first, second = len(text[:a].encode()), len(text[:b].encode())
    made = bytes(rearranged(text.encode(), first, second, suffix_first, marks))
    parts = ["<PRE>" + text[:a], "<S>" + text[b:]]
    assert made.decode() == "".join(parts[::-1] if suffix_first else parts) + "<MID>" + text[a:b]
    assert rebuilt(made, "spm" if suffix_first else "psm", marks) == text.encode()


def test_odd_documents(spark, docs, no_docs):
    marked = spark.createDataFrame([(90, "holds <S> already")], "doc_id bigint, text string")
    made = fill_in_middle(docs.select("doc_id", "text").union(marked), percent=100, suffix_first_percent=50)
    got = restore_texts(made.withColumn("text", F.lit("not this"))).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(i, t or "") for i, t in TEXTS] + [(90, "holds <S> already")])
    for r in got:
        draw = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((draw[0] % (r.n + 1), draw[1] % (r.n + 1)))
        plain = not r.text or r.doc_id == 90
        assert (r.n, r.form) == (len(r.text), "plain" if plain else "spm" if draw[3] % 100 < 50 else "psm")
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (a, b - a))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(no_docs)).count() == 0
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
