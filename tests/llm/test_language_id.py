"""Character models against a plain Kneser-Ney model, and their choices on held-out texts."""

import collections
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from souk.llm import language_id
from souk.llm.text_arrays import slices

#: Made-up words of three languages, one with letters that the others lack.
LANGUAGES = {"aa": "lo mira tenso calu deva noru sita", "bb": "krag schtum wolf enz grüb halt vurz", "cc": "дом река небо лес поле гора"}


def texts(seed, n, langs=LANGUAGES):
    r = np.random.default_rng(seed)
    return [(f"{lang}{seed}-{k}", " ".join(r.choice(LANGUAGES[lang].split(), 25)), lang) for lang in langs for k in range(n)]


class Plain:
    """The model as its formulas say, with dictionaries of strings."""

    def __init__(self, corpus):
        self.counts = [collections.Counter(g for t in corpus for g in self.grams(t))]
        for _ in range(3):
            self.counts.append(collections.Counter(g[1:] for g in self.counts[-1]))
        self.counts.reverse()
        self.taken = []
        for counts in self.counts:
            n = [sum(c == k for c in counts.values()) for k in range(6)]
            y = n[1] / (n[1] + 2 * n[2]) if n[1] + 2 * n[2] else 0
            d = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[1] + 2 * n[2] else k / 2 for k in (1, 2, 3)]
            self.taken.append([0] + [x if 0 < x < k else k / 2 for k, x in enumerate(d, 1)])

    @staticmethod
    def grams(text):
        padded = "   " + text
        return [padded[k : k + 4] for k in range(len(text))]

    def p(self, gram):
        if not gram:
            return 1 / (len(self.counts[0]) + 1)
        counts, taken = self.counts[len(gram) - 1], self.taken[len(gram) - 1]
        known = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        below = self.p(gram[1:])
        if not known:
            return below
        freed = sum(taken[min(c, 3)] for c in known.values())
        c = counts[gram]
        return (c - taken[min(c, 3)] + freed * below) / sum(known.values())


@pytest.fixture(scope="module")
def models(spark):
    rows = texts(1, 12, ["aa", "bb"])
    return rows, language_id.train(spark.createDataFrame(rows, "id string, text string, lang string"))


def test_costs_are_those_of_the_formulas(models):
    rows, models = models
    tried = ["lo mira", "grüb", "mirax", "zzz lo", "日"]
    for _, found in slices([pa.record_batch({"text": tried})]):
        nats, n, lettered = models.measure(found)
    for k, lang in enumerate(models.languages):
        plain = Plain([t for _, t, own in rows if own == lang])
        want = [sum(-math.log(plain.p(g)) for g in Plain.grams(t)) / len(t) for t in tried]
        assert np.allclose(nats[:, k], want, atol=1e-4)
    assert n.tolist() == list(map(len, tried)) and lettered.all()


def test_likelihoods_add_up_to_one(models):
    rows, models = models
    symbols = sorted({c for _, t, lang in rows if lang == "aa" for c in t})
    for context in ("   ", "lo ", "qqq", "xa "):
        grams = [context + c for c in [*symbols, "日"]]  # any symbol that the language lacks stands for the rest
        codes = np.array([sum(ord(c) << 16 * k for k, c in enumerate(reversed(g))) for g in grams], np.uint64)
        assert abs(np.exp(-models.nats(codes, 0)).sum() - 1) < 1e-3


def test_symbols():
    made = ["A  b,1c!", "", " ..", "Éá", "𐐀x", "x"]
    for _, found in slices([pa.record_batch({"text": made})]):
        gram, first, lettered = language_id.grams(found)
    last = (gram & np.uint64(0xFFFF)).tolist()
    assert ["".join(map(chr, last[a:b])) for a, b in zip(first, first[1:])][:4] == ["a b c ", "", "", "éá"]
    assert lettered.tolist() == [True, False, False, True, True, True] and first.tolist() == [0, 6, 6, 6, 9, 11, 12]


def test_held_out_texts_are_told_apart(spark):
    rows = texts(2, 60) + [("none", None, "aa"), ("blank", " 12 .", "aa"), ("odd", "лес ЛЕС Река", None)]
    rows += [(f"far{k}", " ".join(["qxjq wvyw jqqj"] * 8), None) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string").withColumn("score", F.lit("mine")).repartition(3)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.crc32(F.col("doc_id").cast("binary")) % 3 == 1).collect()}
    assert len(got) == len(rows) and all(got[i].lang_pred == lang for i, t, lang in rows if lang and i not in ("none", "blank"))
    assert [(got[i].lang_pred, got[i].score) for i in ("none", "blank")] == [("und", 0), ("und", 0)]
    assert got["odd"].lang_pred == "cc" and all(got[f"far{k}"].rejected for k in range(3))
    assert np.mean([got[i].rejected for i, _, lang in rows[:180]]) < 0.05


def test_without_languages_to_learn(docs, no_docs):
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(True)).collect()} == {"und"}
    assert language_id.identify_languages(no_docs, F.lit(False)).count() == 0
    one = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, F.lit(False)).collect()}
    assert one[32] == "en" and one[1] == "und"
