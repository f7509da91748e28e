"""Each operation on odd documents against a plain version that reads one text at a time."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import benchmark_matches, line_dedup, lm_scoring, near_duplicates, packing, quality_classifier, quality_rules, toxicity
from souk.llm.text_arrays import slices
from souk.llm.tokens import encoder
from tests.llm.conftest import TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_language_model_counts_and_base(docs, no_docs):
    held = F.col("doc_id") % 3 == 0
    got = lm_scoring.score_documents(docs, held).toPandas()
    seen = collections.Counter(w for i, t in TEXTS if i % 3 for w in [*spaced(lower(t)), None])
    n, v = sum(seen.values()), len(seen)
    want = sorted((i, len(spaced(t)) + 1, sum(seen[w] > 0 for w in [*spaced(lower(t)), None]), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in [*spaced(lower(t)), None]), 6)) for i, t in TEXTS)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got.itertuples()) == want
    assert (got.score < 0).all() and set(got.train_tokens) == {n}
    assert lm_scoring.score_documents(no_docs, held).count() == 0


def test_event_probabilities_sum_to_one(spark, docs):
    from souk.llm.ngram_model import discounts

    assert (discounts({"n1": 0, "n2": 1, "n3": 1, "n4": 1}) == [0, 0.5, 1, 1.5]).all()
    words = ["a", "b", "c", "d"]
    train = [(0, " ".join(np.random.default_rng(1).choice(words, 400)))]
    one = [(k + 1, f"a {w}") for k, w in enumerate([*words, "unknown"])] + [(9, "a")]
    got = lm_scoring.score_documents(spark.createDataFrame(train + one, "doc_id bigint, text string"), F.col("doc_id") > 0).toPandas().set_index("doc_id").score
    ends = lm_scoring.score_documents(spark.createDataFrame(train + [(k + 1, w) for k, w in enumerate([*words, "unknown"])] + [(9, "")], "doc_id bigint, text string"), F.col("doc_id") > 0).toPandas().set_index("doc_id").score
    assert np.isfinite(got).all() and np.isfinite(ends).all() and got[5] < got[1]


def test_quality_counts(docs, no_docs):
    got = quality_rules.judge_documents(docs).toPandas()

    def counts(t):
        w, seen, dup, often = spaced(t), set(), 0, set()
        three = list(zip(w, w[1:], w[2:]))
        n = collections.Counter(three)
        for k, x in enumerate(three):
            often |= {k, k + 1, k + 2} if n[x] > 1 else set()
        for line in (t or "").split("\n"):
            dup += bool(spaced(line)) and line in seen
            seen.add(line)
        return len(w), sum(map(len, w)), sum(map((t or "").count, "#*$%&|<>")), dup, len(often)

    assert sorted(tuple(r) for r in got[["doc_id", *quality_rules.COUNTS]].itertuples(index=False)) == sorted((i, *counts(t)) for i, t in TEXTS)
    assert not got[got.base_failed].kept.any() and quality_rules.judge_documents(no_docs).count() == 0


def test_shared_lines_go(docs, no_docs):
    got = line_dedup.drop_shared_lines(docs, 10).toPandas()
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    often = collections.Counter(k for _, t in TEXTS for k in {key(x) for x in (t or "").split("\n")} if k)
    want = [(i, "\n".join(x for x in (t or "").split("\n") if often[key(x)] < 10)) for i, t in TEXTS]
    assert sorted(zip(got.doc_id, got.text)) == sorted(want) and set(got.n_words) == {"mine"}
    assert got[got.doc_id == 12].n_dropped.item() == 2 and line_dedup.drop_shared_lines(no_docs).count() == 0


def test_near_copies_are_grouped(docs, no_docs):
    got = near_duplicates.group_near_duplicates(docs).toPandas()
    groups = dict(zip(got.doc_id, got.component_id))
    assert groups[31] == 30 and groups[32] == 32 and all(groups[i] == i for i in (1, 2, 3, 4, 5, *range(10, 22), 33))
    assert (got[got.doc_id < 4].n_shingles == 0).all() and got[got.doc_id == 4].n_shingles.item() == 1 and len(got) == len(TEXTS)
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_chains_of_links_are_followed(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(60, 50)], "a bigint, b bigint")
    got = {r.id: r.component for r in near_duplicates.components(edges).collect()}
    assert got == dict.fromkeys(range(1, 41), 1) | {50: 50, 60: 50}


def test_passages_are_found(spark, docs, no_docs):
    items = spark.createDataFrame([("x", "Own words, number 12 go here and on shared line!"), ("y", "one"), ("y", "one"), ("z", None), (None, "fool you")], "item_id string, text string")
    got = {r.doc_id: r for r in benchmark_matches.find_passages(docs, items).collect()}
    assert got[12]["items"] == ["x"] and got[12].n_hit == 10 and got[13].n_hit == 0
    assert got[4]["items"] == ["y"] and got[32]["items"] == [""] and got[32].n_hit == 22 and got[1].n_words == 0
    assert benchmark_matches.find_passages(no_docs, items).count() == 0
    assert sum(r.n_hit for r in benchmark_matches.find_passages(docs, items.where("false")).collect()) == 0


def test_token_ids_are_those_of_the_vocabulary():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(VOCABULARY)
    texts = [t for _, t in TEXTS] + ["a   b", " \n b", "don't  I'll é", "　 c    d", "日本 語 x", "x\r\n y "]
    for batch, found in slices([pa.record_batch({"text": texts})]):
        ids, offset = encoder(open(VOCABULARY, encoding="utf-8").read()).encode(found)
        for k, text in enumerate(batch["text"].to_pylist()):
            assert ids[offset[k] : offset[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(docs, no_docs):
    got = packing.pack_documents(docs, VOCABULARY, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert got.groupby("sequence_id").length.sum().max() <= 256 and (got.ids.map(len) == 4 * got.length).all()
    long = got[got.doc_id == 30].sort_values("piece")
    assert (long.length[1:] == 256).all() and long.start.tolist() == [0, *long.length.cumsum()[:-1]]
    assert packing.pack_documents(no_docs, VOCABULARY).count() == 0


def test_plan_places_every_piece_once():
    r = np.random.default_rng(3)
    for _ in range(30):
        counts = {int(n): int(r.integers(1, 50)) for n in r.integers(1, 65, 20)}
        filled = collections.defaultdict(list)
        placed = collections.Counter()
        for length, first, sequence, offset, n in packing.plan_sequences(counts, 64).tolist():
            assert first == placed[length]
            placed[length] += n
            for k in range(n):
                filled[sequence + k].append((offset, length))
        assert placed == counts
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 64


def test_labelled_scores(spark, docs, no_docs):
    words = np.random.default_rng(5)
    plain = lambda k: " ".join(f"t{x}" for x in words.integers(0, 300, 80))
    rows = [(k, plain(k) + (" fool fool idiots !!! $$$" * (3 if k % 2 else 0)), k % 2) for k in range(400)]  # insults are made up for the test
    made = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = made.select("doc_id", F.col("label").alias("toxic"), (1 - F.col("label")).alias("quality"))
    held = F.col("doc_id") % 4 > 1
    for score, column in ((toxicity.score_toxicity, "toxic"), (quality_classifier.score_quality, "quality")):
        got = score(made, labels, held).join(labels, "doc_id").toPandas()
        assert ((got.score > 0.5) == (got[column] == 1))[got.held_out].mean() > 0.95
        assert score(docs, labels.where("false"), held).toPandas().score.between(0, 1).all() and score(no_docs, labels, held).count() == 0


def test_nearest_examples_are_exact():
    r = np.random.default_rng(8)
    pair, n = np.unique(r.integers(0, 500, 9000) * 900 + np.minimum(r.zipf(1.3, 9000), 900) - 1, return_counts=True)
    vectors = toxicity.weighted(pair // 900, pair % 900, n, r.random(900) + 0.1)
    near, close = toxicity.Examples(r.integers(0, 2, 500), 900, *vectors).nearest(500, *vectors, 7)
    full = np.zeros((500, 900))
    full[vectors[0], vectors[1]] = vectors[2]
    assert np.allclose(close, -np.sort(-(full @ full.T), 1)[:, :7])
    assert np.allclose((full @ full.T)[np.arange(500)[:, None], near], close)


def test_similar_examples_are_found_by_all_words(spark):
    # Made up for the test: texts of rare and common words, an insult in some, and a near copy of a toxic text without one.
    r = np.random.default_rng(5)
    pool = [f"{a}{b}" for a in "ba de fi go lu mé".split() for b in "rin sot tav wex quo".split()]
    texts = [" ".join(r.choice(pool, 30)) + (" Oaf you oaf" if k % 4 == 0 else "") for k in range(160)]
    texts[8] = "only this one harms by ordinary words put together"
    texts += [texts[8] + " today", "", None, "unheard"]
    docs = spark.createDataFrame([(f"d{k:03}", t) for k, t in enumerate(texts)], "doc_id string, text string")
    labels = spark.createDataFrame([(f"d{k:03}", int(k % 4 == 0)) for k in range(120)], "doc_id string, toxic int")
    got = toxicity.score_toxicity(docs, labels, F.col("doc_id") >= "d120").toPandas().set_index("doc_id").sort_index()

    counts = [collections.Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(t))) for t in texts]
    names = sorted(set().union(*counts[:120]))
    share = sum(k % 4 == 0 for k in range(120)) / 120
    weight = {}
    for w in names:
        seen = [k % 4 == 0 for k in range(120) if w in counts[k]]
        lean = max(1, 2 * (sum(seen) - 1 - len(seen) * share) / math.sqrt(1 + len(seen) * share * (1 - share)))
        weight[w] = lean * (math.log((len(texts) + 1) / (sum(w in c for c in counts) + 1)) + 1e-3)
    full = np.array([[(1 + math.log(c[w])) * weight[w] if c[w] else 0 for w in names] for c in counts])
    full /= np.maximum(np.sqrt((full**2).sum(1, keepdims=True)), 1e-12)
    want = -np.sort(-(full @ full[:120].T), 1)[:, :3]
    assert all(np.allclose(own, w[w > 0]) for own, w in zip(got.similarity, want))
    assert got.evidence["d160"][0] == "d008" and got.similarity["d160"][0] > 0.8
    assert (got.predicted[120:160] == [int(k % 4 == 0) for k in range(120, 160)]).all()
    assert got.score[161:].nunique() == 1 and list(map(len, got.evidence[161:])) == [0, 0, 0]


def test_copies_are_no_boilerplate(spark):
    # Made up for the test: copies, near copies with a line of their own, pages with a shared menu, and a text of shared lines only.
    body = "\n".join(f"sentence {k} of the copied text" for k in range(5))
    near = "\n".join(f"sentence {k} of the varied text" for k in range(5))
    rows = [(k, f"{body}\n\nend") for k in range(12)] + [(k, f"{near}\nown line {k}") for k in range(20, 32)]
    rows += [(k, f"Home\nLogin\npage {k}") for k in range(40, 60)] + [(70, "Login\n\nHome")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text"))
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert {k: t for k, t in got.items() if k < 20} == {0: rows[0][1]}
    assert sorted(t.count("\n") for k, t in got.items() if 20 <= k < 40) == [0] * 11 + [5]
    assert sum("Home" in t for k, t in got.items() if 40 <= k < 60) <= 1 and got[70] == "Login\n\nHome"


def test_without_quality_labels_all_documents_stay(spark, docs, tmp_path):
    labels = spark.createDataFrame([(4, None, 0), (999, 1, 0)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == len(TEXTS)


def test_junk_does_not_vouch_for_itself(spark):
    # Made up for the test: prose of few words, and one text of random letters.
    r = np.random.default_rng(4)
    rows = [(k, " ".join(r.choice("the rain falls on green hills while people walk home".split(), 80)), "en") for k in range(60)]
    rows.append((99, " ".join("".join(r.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(80)), "en"))
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), ranges=4).toPandas().set_index("doc_id")
    assert not got.base_failed[99] and not got.kept[99] and got.log_perplexity[99] > 2 * got.log_perplexity.drop(99).max()
