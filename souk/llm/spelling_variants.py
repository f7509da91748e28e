"""Group spelling variants: words one edit apart, led by the most frequent.

Which words are near each other is read from an index of grams of variable
length. Its dictionary counts how many words begin and end with each gram and
keeps the frequent ones. A word's first gram is its shortest beginning that is
not frequent, and its last gram the shortest such ending; any other gram of
the word ends later or begins earlier, so none outlives an edit that these two
don't. Their lengths bound which edits touch which gram:

* an edit behind the first gram leaves it whole: the words share its list;
* an edit before the last gram leaves that one whole;
* an edit that touches both leaves only frequent grams around it. Their lists
  are merged: the words that are equal on both sides of the edit are left.

No list of a rare gram is longer than the dictionary's limit, and all words of
a merged list are one edit apart, so no list is ever compared at length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.shared import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Grams have at least so many letters.
SHORTEST = 3
#: Up to this size there are grams of every size, then of 32, 64 and so on, so that a very long word has few.
EVERY_SIZE = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, misspelt: int | None = None) -> DataFrame:
    """How often each run of Latin letters comes in all texts, as (word, n); A-Z count as a-z.

    With ``misspelt``, about one in so many words of a document loses a letter
    first, always the same one: typing errors to test what finds variants.
    A null text has no words; repeated rows count as often as they come.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).select("doc_id", F.translate("run", _UPPER, _LOWER).alias("word"))
    if misspelt:
        draw = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")).cast("binary"))
        words = words.withColumn("draw", draw)
        at = (F.col("draw") % F.length("word")).cast("int")
        less = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(F.col("draw") % misspelt == 0, less).otherwise(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _first(word: Column, size: Column) -> Column:
    return F.xxhash64(F.lit("first"), F.left(word, size))


def _last(word: Column, size: Column) -> Column:
    return F.xxhash64(F.lit("last"), F.right(word, size))


def _next_size(frequent: Column) -> Column:
    """The shortest size of a gram above the longest frequent one."""
    return F.coalesce(F.when(frequent < EVERY_SIZE, frequent + 1).otherwise(2 * frequent), F.lit(SHORTEST))


def decomposed(words: DataFrame, longest_list: int) -> DataFrame:
    """``words`` with the sizes of each word's first and last gram; a size above the word's own means that it has none."""
    sizes = F.filter(F.sequence(F.lit(1), F.length("word")), lambda q: q.between(SHORTEST, EVERY_SIZE) | ((q > EVERY_SIZE) & (F.bit_count(q) == 1)))
    grams = words.select("word", F.explode(sizes).alias("size"))
    grams = grams.select("word", F.inline(F.array(*(F.struct(F.lit(end).alias("end"), F.col("size"), gram(F.col("word"), F.col("size")).alias("gram")) for end, gram in (("first", _first), ("last", _last))))))
    frequent = stored(grams.groupBy("gram").count().where(F.col("count") > longest_list).select("gram"), "frequent-grams")
    longest = lambda end: F.max(F.when(F.col("end") == end, F.col("size")))
    found = grams.join(frequent, "gram", "left_semi").groupBy("word").agg(longest("first").alias("first"), longest("last").alias("last"))
    return words.join(found, "word", "left").withColumns({end: _next_size(F.col(end)) for end in ("first", "last")})


def _lists() -> Column:
    """The lists that hold a word: for every edit, that of a gram which it leaves whole, or the merged ones."""
    word, size, first, last = F.col("word"), F.length("word"), F.col("first"), F.col("last")
    spots = F.sequence(F.lit(0), size)
    around = lambda skip: F.transform(
        F.filter(spots, lambda at: (at < first) & (at + skip <= size) & (size - at - skip < last)),
        lambda at: F.xxhash64(F.left(word, at), F.right(word, size - at - skip)),
    )
    return F.array_distinct(F.concat(F.array_compact(F.array(F.when(first <= size, _first(word, first)), F.when(last <= size, _last(word, last)))), around(0), around(1)))


def near_words(words: DataFrame, longest_list: int = 64) -> DataFrame:
    """The words one edit away from each of the distinct ``words`` (word, n), where there are any.

    An edit inserts, deletes or replaces one code point. Returns word and near,
    an array of (minus_n, word), the most frequent first. A gram is frequent if
    more than ``longest_list`` words begin, or end, with it; this changes the
    work, not the result.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), F.col("word"))
    lists = decomposed(words, longest_list).select(F.explode(_lists()).alias("list"), member.alias("member"))
    lists = lists.groupBy("list").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    one_edit = lambda a: F.filter("members", lambda b: F.levenshtein(a["word"], b["word"], 1) == 1)
    verified = lists.select(F.inline(F.transform("members", lambda a: F.struct(a["word"].alias("word"), one_edit(a).alias("near"))))).where(F.size("near") > 0)
    return verified.groupBy("word").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms from each word of ``forms`` (word, form) ends, as (word, root); chains must not be closed.

    Each round doubles the part of every chain that is followed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Point each of the distinct ``words`` (word, n) to the form it is a variant of.

    That is its most frequent near word (ties: the first in code-point order),
    if it is at least ``ratio`` times as frequent; ``ratio`` must be above 1.
    Returns word, n, form, root (the end of the chain of forms, or the word
    itself), n_near and form_n. No words give no rows.
    """
    best = F.element_at("near", 1)
    near = near_words(words).select("word", F.size("near").cast("bigint").alias("n_near"), best["word"].alias("form"), (-best["minus_n"]).alias("form_n"))
    led = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.when(led, F.col("form")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"))
    found = stored(found, "forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of at least five letters and three uses in the documents, one in 97 of them misspelt, with their forms."""
    words = count_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), misspelt=97)
    return group_variants(stored(words.where((F.length("word") >= 5) & (F.col("n") >= 3)), "words"))
