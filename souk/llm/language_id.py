"""Tell the language of texts by one character model for each language.

A model is an interpolated modified Kneser-Ney model of four characters. Its
counts, discounts and probabilities are made in Spark from all texts of the
language; all models are then stored as one set of sorted hash arrays, which
workers map into memory. A text gets the language whose model needs the
fewest nats for each of its characters.

How far to trust that is learnt from labelled texts that the models haven't
seen: each is judged once among all languages and once without its own. So
the score also falls for languages that no model knows.
"""

from __future__ import annotations

import unicodedata
import uuid
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.hash_arrays import HashArrays, key_range, write_arrays
from souk.llm.shared import shared_folder, stored
from souk.llm.text_arrays import Texts, mixed, slices, spread, sums

ORDER = 4
#: Bits of a character; a gram of four fills 64 bits.
BITS = 16
#: What stands for every run of characters that are no letters.
GAP = 0x20
#: Costs are stored as whole numbers of this part of a nat.
PART = 1 << 16
#: Entries of a stored file, and grams that a task gathers before it counts them.
FILE_ENTRIES, HELD_GRAMS = 8 << 20, 4 << 20
#: Letters beyond 16 bits share the names of the private-use area.
_PRIVATE, _PRIVATE_SIZE = 0xE000, 0x1900


def _name(point: int) -> tuple[int, bool]:
    """The symbol for a code point, in lower case, and whether it is a letter."""
    kind = unicodedata.category(chr(point))[0]
    if kind not in "LM":
        return GAP, False
    low = chr(point).lower()
    point = ord(low) if len(low) == 1 else point
    return (point if point < 1 << BITS else _PRIVATE + point % _PRIVATE_SIZE), kind == "L"


@cache
def _names() -> tuple[np.ndarray, np.ndarray]:
    symbol, letter = zip(*map(_name, range(1 << BITS)))
    return np.array(symbol, np.uint64), np.array(letter)


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's symbols with the three before them, where each text's begin, and whether it has a letter."""
    point = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offset = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offset]
    symbol, letter = (table[np.minimum(point, (1 << BITS) - 1)] for table in _names())
    for p in np.unique(point[point >= 1 << BITS]):
        symbol[point == p], letter[point == p] = _name(int(p))
    starts = np.zeros(len(point) + 1, bool)
    starts[offset] = True
    stays = symbol != GAP
    stays[1:] |= (symbol[:-1] != GAP) & ~starts[1:-1]
    first = np.concatenate(([0], np.cumsum(stays)))[offset]
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    padded = np.full(first[-1] + len(texts) * (ORDER - 1), GAP, np.uint64)
    at = np.arange(first[-1]) + (row + 1) * (ORDER - 1)
    padded[at] = symbol[stays]
    gram = np.zeros(len(at), np.uint64)
    for back in range(ORDER):
        gram |= padded[at - back] << np.uint64(BITS * back)
    return gram, first, sums(letter, offset) > 0


def count_grams(rows: DataFrame) -> DataFrame:
    """How often each language of ``rows`` (lang, text) uses each gram: (lang, gram, n)."""

    def counted(batches):
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def out():
            for lang, found in held.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram.view(np.int64), "n": n})
            held.clear()

        for batch, texts in slices(batches):
            gram, first, _ = grams(texts)
            langs, of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for k, lang in enumerate(langs):
                own = np.flatnonzero(of == k)
                held.setdefault(lang, []).append(gram[spread(first[own], first[own + 1])])
            size += len(gram)
            if size >= HELD_GRAMS:
                yield from out()
                size = 0
        yield from out()

    return rows.select("lang", "text").mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The costs of all grams of all sizes, as (lang, kind, gram, nats).

    ``counts`` has lang, gram and n for full grams; a shorter one counts the
    different symbols before it. Kind is the gram's size, or minus the size for
    what a context of one symbol less costs before the next shorter gram is
    tried. Kind 0 is a symbol that the language doesn't have.
    """
    levels = [stored(counts, "grams-4")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("gram")
        levels.append(stored(levels[-1].groupBy("lang", shorter).agg(F.count("*").alias("n")), f"grams-{size}"))
    # Tables of one row a language are stored first: their size is then known, and joins with them need no shuffle by language.
    below = stored(levels[-1].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("below")), "unseen")
    out = [below.select("lang", F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("gram"), (-F.log("below")).alias("nats"))]
    for size, level in enumerate(reversed(levels), 1):
        # What is taken from counts of one, two and more, by how many grams of the language are that rare.
        rare = level.groupBy("lang").agg(*(F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in range(1, 5)))
        y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
        taken = [F.coalesce(k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), F.lit(k / 2)) for k in (1, 2, 3)]
        taken = [F.when((d > 0) & (d < k), d).otherwise(F.lit(k / 2)).alias(f"d{k}") for k, d in enumerate(taken, 1)]
        level = level.join(stored(rare.select("lang", *taken), f"discounts-{size}"), "lang").withColumn("taken", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
        level = level.withColumn("context", F.shiftrightunsigned("gram", BITS))
        context = level.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("freed"))
        out.append(context.select("lang", F.lit(-size).alias("kind"), F.col("context").alias("gram"), (-F.log("freed")).alias("nats")))
        keys = ["lang"]
        if size > 1:
            level = level.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << BITS * (size - 1)) - 1)))
            keys = ["lang", "shorter"]
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("freed") * F.col("below")
        level = stored(level.join(context, ["lang", "context"]).join(below, keys).select("lang", "gram", p.alias("p")), f"likelihoods-{size}")
        out.append(level.select("lang", F.lit(size).alias("kind"), "gram", (-F.log("p")).alias("nats")))
        below = level.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("below"))
    every = out[0]
    for more in out[1:]:
        every = every.union(more)
    return every


def _keys(gram: np.ndarray, language: int | np.ndarray, kind: int | np.ndarray) -> np.ndarray:
    """A 64-bit name for a gram of one kind in one language."""
    own = np.asarray(language, np.uint64) * np.uint64(2 * ORDER + 1) + np.asarray(np.asarray(kind) + ORDER, np.uint64)
    return mixed(gram ^ mixed(np.atleast_1d(own + np.uint64(1))))


@dataclass
class LanguageModels:
    """Where the arrays of all languages lie."""

    folder: str
    ranges: int
    languages: list[str]

    def __post_init__(self):
        self._costs = HashArrays(self.folder, "cost", self.ranges)

    def __reduce__(self):
        return LanguageModels, (self.folder, self.ranges, self.languages)

    def _find(self, gram: np.ndarray, language: int, kind: int) -> np.ndarray:
        key = _keys(gram, language, kind)
        order = np.argsort(key)
        out = np.empty(len(key), np.int64)
        out[order] = self._costs.find(key[order], "nats")[0]
        return out

    def nats(self, gram: np.ndarray, language: int) -> np.ndarray:
        """What each full gram's last symbol costs after the others."""
        cost, left = np.zeros(len(gram), np.int64), np.arange(len(gram))
        for size in range(ORDER, 0, -1):
            part = gram[left] & np.uint64((1 << BITS * size) - 1)
            found = self._find(part, language, size)
            cost[left] += np.where(found > 0, found, self._find(part >> np.uint64(BITS), language, -size))
            left = left[found == 0]
        cost[left] += self._find(np.zeros(1, np.uint64), language, 0)[0]
        return cost / PART

    def measure(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats a symbol of each text in each language, the number of symbols, and whether the text has a letter."""
        gram, first, lettered = grams(texts)
        names, back = np.unique(gram, return_inverse=True)
        n = np.diff(first)
        return np.stack([sums(self.nats(names, k)[back], first) / np.maximum(n, 1) for k in range(len(self.languages))], 1), n, lettered


def train(rows: DataFrame) -> LanguageModels:
    """Models for all languages of ``rows`` (lang, text), neither of them null."""
    costs = stored(kneser_ney(count_grams(rows)), "costs")
    languages = [r["lang"] for r in costs.where("kind = 0").select("lang").orderBy("lang").collect()]
    folder, ranges = f"{shared_folder(rows.sparkSession)}/languages-{uuid.uuid4().hex}", 1 + costs.count() // FILE_ENTRIES

    def keyed(batches):
        for batch in batches:
            own = np.searchsorted(np.array(languages), batch.column("lang").to_numpy(zero_copy_only=False).astype(str)) if len(batch) else np.zeros(0, int)
            key = _keys(batch.column("gram").to_numpy().view(np.uint64), own, batch.column("kind").to_numpy())
            nats = np.maximum(1, np.round(batch.column("nats").to_numpy() * PART)).astype(np.int32)
            yield pa.record_batch({"part": key_range(key, ranges).astype(np.int32), "key": key.view(np.int64), "nats": nats})

    def written(batches):
        parts: dict[int, list] = {}
        for batch in batches:
            part, key, nats = (batch.column(k).to_numpy() for k in range(3))
            for k in np.unique(part).tolist():
                parts.setdefault(k, []).append((key[part == k].view(np.uint64), nats[part == k]))
        for k, found in parts.items():
            key, nats = map(np.concatenate, zip(*found))
            order = np.argsort(key)
            real = order[nats[order] > 0]
            write_arrays(f"{folder}/cost-{k}.arrow", {"key": key[real], "nats": nats[real]})
            yield pa.record_batch({"part": pa.array([k], pa.int32())})

    every = rows.sparkSession.range(ranges).selectExpr("cast(id AS int) AS part", "0L AS key", "0 AS nats")  # so that no range lacks a file
    costs.mapInArrow(keyed, "part int, key bigint, nats int").union(every).repartitionById(ranges, "part").mapInArrow(written, "part int").count()
    return LanguageModels(folder, ranges, languages)


def _signs(nats: np.ndarray, n: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """What tells a right choice from a wrong one: how far the next language is, and how unusual the text is for the best."""
    best = nats.argmin(1)
    two = np.partition(nats, 1, 1)[:, :2] if nats.shape[1] > 1 else np.repeat(nats, 2, 1)
    ahead = two[:, 1] - two[:, 0]
    return np.stack([np.ones(len(nats)), ahead, np.minimum(ahead * n, 20) / 20, nats[np.arange(len(nats)), best] - usual[best], 1 / np.sqrt(n + 1)], 1)


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic score, by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


def identify_languages(docs: DataFrame, held_out: Column, reject_below: float = 0.5, max_checked: int = 5000) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text, lang; more columns are ignored).

    Texts with a language for which ``held_out`` isn't true are learnt from: nine in
    ten by the models, and of the rest at most ``max_checked``, picked by a
    hash of their id, to find what a score means. Returns doc_id, held_out,
    lang_pred, score (how likely it is right, 0 to 1), rejected (a score under
    ``reject_below``), n_symbols and nats (a symbol, in the language chosen).
    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there is no language to learn. Repeated rows are learnt and judged
    as often as they come; equal costs go to the first language by name.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    labelled = rows.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL")
    for_checks = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    models = train(labelled.where(~for_checks))
    number = {lang: k for k, lang in enumerate(models.languages)}
    if number:
        picked = labelled.where(for_checks).select("doc_id").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(max_checked)
        checked = labelled.join(F.broadcast(picked), "doc_id", "left_semi")  # only ids are gathered, not texts

        def measured(batches):
            for batch, texts in slices(batches):
                nats, n, lettered = models.measure(texts)
                own = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], np.int64)
                good = np.flatnonzero(lettered & (own >= 0))
                yield pa.record_batch({"own": own[good], "n": n[good], "nats": pa.array(list(nats[good]), pa.list_(pa.float64()))})

        found = checked.mapInArrow(measured, "own bigint, n bigint, nats array<double>").toPandas()
        own, n = found["own"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
        nats = np.stack(found["nats"]) if len(found) else np.zeros((0, len(number)))
        at_home = nats[np.arange(len(nats)), own]
        usual = np.array([np.median(at_home[own == k]) if (own == k).any() else np.median(at_home) if len(own) else 0 for k in range(len(number))])
        signs, right = _signs(nats, n, usual), nats.argmin(1) == own
        if len(number) > 2:
            away = nats.copy()
            away[np.arange(len(nats)), own] = np.inf
            signs, right = np.concatenate((signs, _signs(away, n, usual))), np.append(right, np.zeros(len(nats), bool))
        weights = _fitted(signs, right.astype(float))

    def judged(batches):
        for batch, texts in slices(batches):
            if number:
                nats, n, known = models.measure(texts)
                best, score = nats.argmin(1), 1 / (1 + np.exp(-np.clip(_signs(nats, n, usual) @ weights, -30, 30)))
                nats = nats.min(1)
            else:
                n = best = np.zeros(len(texts), np.int64)
                score = nats = np.zeros(len(texts))
                known = np.zeros(len(texts), bool)
            score = np.where(known, score, 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "lang_pred": pa.array([models.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())], pa.string()),
                "score": score, "rejected": score < reject_below, "n_symbols": n, "nats": nats,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "held_out").mapInArrow(judged, f"doc_id {kind}, held_out boolean, lang_pred string, score double, rejected boolean, n_symbols bigint, nats double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language by models of two thirds of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
