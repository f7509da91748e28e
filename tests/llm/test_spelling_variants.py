"""Spelling variants against a search that compares the neighbourhoods of all words."""

import collections
import re

import pytest

from souk.llm import spelling_variants
from tests.llm.conftest import TEXTS


def expected(n):
    """Word, form, root and number of near words by deleting each letter of each word."""
    around = collections.defaultdict(set)
    for w in n:
        for k in range(len(w) + 1):
            around[w[:k], w[k:]].add(w)
            around[w[:k], w[k + 1 :]].add(w)
    near = collections.defaultdict(set)
    for group in around.values():
        for w in group:
            near[w] |= group - {w}
    near = {w: {x for x in near[w] if one_edit(w, x)} for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n[w], form[w] or "", root(w), len(near[w]), n.get(form[w], 0)) for w in n)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def found(frame):
    return sorted((r.word, r.n, r.form or "", r.root, r.n_near, r.form_n or 0) for r in frame.collect())


@pytest.mark.parametrize("longest_list", [1, 3, 64])
def test_near_words_do_not_depend_on_the_dictionary(spark, longest_list):
    # Made up for the test: all short words of two letters, long words of one letter, and letters beyond ASCII.
    words = {format(k, f"0{size}b").replace("0", "a").replace("1", "é") for size in (1, 3, 4, 5) for k in range(2**size)}
    words |= {"x" * k for k in (1, 2, 15, 16, 17, 31, 32, 33, 34, 70)} | {"x" * 20 + "y" + "x" * 20, "receive", "recieve", "receve"}
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    got = {r.word: {x.word for x in r.near} for r in spelling_variants.near_words(rows, longest_list).collect()}
    assert got == {w: x for w in words if (x := {v for v in words if one_edit(w, v)})}


def test_variants_lead_to_the_most_frequent_form(spark):
    n = {"colour": 40, "color": 100, "colours": 9, "coloours": 4, "colourss": 4, "tables": 5, "fables": 5, "cables": 11, "ñandú": 3, "ñandu": 7, "alone": 1}
    got = spelling_variants.group_variants(spark.createDataFrame(list(n.items()), "word string, n bigint"))
    assert found(got) == expected(n)
    assert {r.word: r.root for r in got.collect()} | {"coloours": "color", "ñandú": "ñandu", "alone": "alone"} == {r.word: r.root for r in got.collect()}


def test_long_chains_are_followed(spark):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(40)] + [("a", "b")], "word string, form string")
    assert {r.word: r.root for r in spelling_variants.roots(forms).collect()} == {f"w{k}": "w40" for k in range(40)} | {"a": "b"}


def test_words_of_odd_documents_are_counted(docs, no_docs):
    want = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in TEXTS for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling_variants.count_words(docs).collect()} == want
    wrong = {r.word: r.n for r in spelling_variants.count_words(docs, misspelt=2).collect()}
    assert sum(wrong.values()) == sum(want.values()) and wrong != want
    assert spelling_variants.group_variants(spelling_variants.count_words(no_docs)).count() == 0
