"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words that differ by one edit share their beginning or their end: if the edit
lies in the second half, the first half is the same in both, and the other way
round.  So the vocabulary is dealt into groups of words with equal halves, and
no other words need to be compared.  Groups that are still large are split by
half of what is left open, again and again, until every group fits a task.

In a group the words are a sorted list.  A word is compared with the whole list
by one edit matrix, of which only the three cells next to the diagonal matter.
The matrix has a row per letter of the other word, and neighbours in the list
share the rows of the letters that they share.  As soon as a row shows more than
one edit, all words with these first letters are passed over.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One in so many words of a document loses a letter, which makes rare misspellings to be found.
DAMAGED_ONE_IN = 199
LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: A word is taken as a variant of one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 5
#: Larger groups are split further.
WORDS_PER_GROUP = 2**16

FAR = 2


def damaged(doc_id: Column, word: Column) -> Column:
    """The word, or the word without one letter where the checksum of document and word says so."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (h % F.length(word)).cast("int")
    return F.when(h % DAMAGED_ONE_IN == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
                  ).otherwise(word)


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences, of all words that are long and frequent enough."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word"))
    # A word that is too short stays so without a letter, so it needn't be counted.
    return words.where(F.length("word") >= LEAST_LETTERS).select(damaged(F.col("doc_id"), F.col("word")).alias("word")).where(
        F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= LEAST_OCCURRENCES)


def _halved(members: DataFrame) -> DataFrame:
    """Each group as two: one shares half of the open letters too, the other shares the other half."""
    opened = F.col("length") - F.col("head") - F.col("tail")
    first = F.floor(opened / 2).cast("int")
    halves = F.array(F.struct((F.col("head") + first).alias("head"), F.col("tail")),
                     F.struct(F.col("head"), (F.col("tail") + opened - first).alias("tail")))
    return members.select("word", "n", "length", F.inline(halves)).withColumn("shared", F.concat_ws(
        "\t", F.substring("word", F.lit(1), F.col("head")), F.right("word", "tail")))


def groups(words: DataFrame, most: int = WORDS_PER_GROUP) -> DataFrame:
    """Words dealt into groups that hold all pairs one edit apart: word, n, length, head, tail, shared.

    A group is for pairs whose shorter word has ``length`` letters, and its words
    share ``head`` letters at the beginning and ``tail`` at the end.  It has up to
    ``most`` words, or more if only one letter is open.
    """
    key = ["length", "head", "tail", "shared"]
    length = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length"), F.lit(0).alias("head"),
                         F.lit(0).alias("tail"))
    done, left = None, stored(_halved(whole))
    while True:
        large = stored(left.where("length - head - tail > 1").groupBy(*key).count().where(F.col("count") > most).select(*key))
        fit = left.join(large, key, "left_anti")
        done = fit if done is None else done.unionByName(fit)
        if large.isEmpty():
            return done
        left = stored(_halved(left.join(large, key, "left_semi")))


def _shared_letters(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _passed_over(words: list[str], prefix: str, at: int) -> int:
    """The first word from ``at`` on that doesn't begin with ``prefix``."""
    return bisect_left(words, prefix[:-1] + chr(ord(prefix[-1]) + 1), at)


def near_words(word: str, words: list[str], common: list[int]) -> list[int]:
    """Places in a sorted list of the words exactly one edit away from ``word``.

    ``common`` has the number of first letters that each word shares with the one before.
    """
    m = len(word)
    # Row d holds the edits from the first d letters of the list's word to the first d - 1, d and d + 1 of ``word``.
    rows = [(FAR, 0, 1)]
    found, at, known = [], 0, 0
    while at < len(words):
        other = words[at]
        del rows[known + 1:]
        for d in range(known + 1, len(other) + 1):
            letter, (left, middle, right) = other[d - 1], rows[-1]
            low = min(left + (d < 2 or d - 2 >= m or word[d - 2] != letter), middle + 1) if d - 1 <= m else FAR
            same = min(middle + (word[d - 1] != letter), right + 1, low + 1) if d <= m else FAR
            high = min(right + (word[d] != letter), same + 1) if d + 1 <= m else FAR
            rows.append((min(low, FAR), min(same, FAR), min(high, FAR)))
            if min(rows[-1]) >= FAR:
                break
        if min(rows[-1]) >= FAR:
            after = _passed_over(words, other[:len(rows) - 1], at + 1)
        else:
            if abs(m - len(other)) <= 1 and rows[-1][1 + m - len(other)] == 1:
                found.append(at)
            after = at + 1
        if after < len(words):
            known = min(common[after] if after == at + 1 else _shared_letters(other, words[after]), len(rows) - 1)
        at = after
    return found


def near_pairs(words: DataFrame, most: int = WORDS_PER_GROUP) -> DataFrame:
    """All ordered pairs of words that are one edit apart: word, n, near, near_n.  ``words`` has distinct words."""
    key = ("length", "head", "tail", "shared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*key, "word", "n"))))
        for (length, *_), members in groupby(rows, key=lambda r: r[:4]):
            listed, numbers = zip(*((r[4], r[5]) for r in members))
            if len(listed) < 2:
                continue
            listed, out = list(listed), []
            common = [0, *(_shared_letters(a, b) for a, b in zip(listed, listed[1:]))]
            for i, word in enumerate(listed):
                if len(word) != length:
                    continue
                for j in near_words(word, listed, common):
                    out.append((word, numbers[i], listed[j], numbers[j]))
                    # Only the shorter word of a pair looks for the longer one.
                    if len(listed[j]) > length:
                        out.append((listed[j], numbers[j], word, numbers[i]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n", "near", "near_n"])

    # Words whose edit lies where the halves meet can be in two groups.
    return groups(words, most).select(*key, "word", "n").repartition(*key).sortWithinPartitions(*key, "word").mapInArrow(
        compare, "word string, n long, near string, near_n long").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms that begins with the word; ``forms`` has word and form.

    Frequencies rise along a chain, so it has an end; each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, most: int = WORDS_PER_GROUP) -> DataFrame:
    """Every frequent word of the texts with the word it is a variant of: word, form, root, n, n_near, form_n.

    ``docs`` has doc_id and text; null texts have no words, and a null doc_id
    counts as an empty one.  ``form`` is the most frequent word that is one edit
    away, ties to the first in code-point order, if it is ``TIMES_AS_FREQUENT``
    times as frequent; ``root`` is the last word that forms lead to.
    """
    words = stored(vocabulary(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    frequent = -F.col("best.order") >= TIMES_AS_FREQUENT * F.col("n")
    near = stored(near_pairs(words, most).groupBy("word", "n").agg(F.count("*").alias("n_near"), best).select(
        "word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = _last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")
