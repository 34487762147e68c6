"""Spelling variants and ranked search against plain computations, and the quality model on texts it never saw.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest

from staffmetrics.llm import lexical_search, quality, spelling

ODD_TEXTS = [None, "", " \n\t", "É×÷ÿ naïve NAÏVE l'été 3.14", "\x00 ퟿ 0x1F 漢字 İİ", "..!", "word " * 3000]
SYLLABLES = ["ba", "co", "di", "fu", "gé", "hy", "ÿa", "za"]


def texts_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=key)


def made_texts(seed, number, words):
    r = random.Random(seed)
    known = ["".join(r.choice(SYLLABLES) for _ in range(r.randint(2, 5))) for _ in range(60)]
    def word():
        w = known[int(60 * r.random() ** 3)]
        if r.random() < 0.2:
            at = r.randrange(len(w))
            w = w[:at] + r.choice(["", w[at] * 2, "x"]) + w[at + 1:]
        return w.title() if r.random() < 0.1 else w
    return [r.choice([" ", ", ", "\n"]).join(word() for _ in range(r.randint(0, words))) for _ in range(number)]


def plain_variants(texts):
    n = Counter()
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{i}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    words = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found, forms = {}, {}
    for w in words:
        found[w] = sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x))
        if found[w] and words[found[w][0]] >= 5 * words[w]:
            forms[w] = found[w][0]
    out = []
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, words[w], len(found[w]), words.get(forms.get(w))))
    return sorted(out)


@pytest.mark.parametrize("most", [2**16, 3])
def test_spelling_variants_equal_comparing_all_words(spark, most):
    texts = ODD_TEXTS[:-1] + made_texts(1, 300, 120) + ["aaaaaa aaaaaaa aaaaaab " * 40, "aaaaaaaa " * 7,
                                                          "planet " * 6 + "planets " * 30 + "planetsy " * 200]
    want = plain_variants(texts)
    assert sum(x[1] is not None for x in want) > 10 and any(x[1] not in (None, x[2]) for x in want)
    assert rows(spelling.spelling_variants(texts_table(spark, texts), most), key=lambda r: r[0]) == want


def test_near_words_equal_edit_distance():
    words = sorted({"".join(p) for n in range(1, 6) for p in itertools.product("ab", repeat=n)} | {"acb", "cab", "abc", "bbbbbbb"})
    common = [0, *(spelling._shared_letters(a, b) for a, b in zip(words, words[1:]))]
    edits = lambda w: {w[:i] + c + w[i + j:] for i in range(len(w) + 1) for j in (0, 1) for c in ("", "a", "b", "c")} - {w}
    for word in words:
        assert [words[i] for i in spelling.near_words(word, words, common)] == [w for w in words if w in edits(word)]


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(texts_table(spark, [None, "", "once upon"])).count() == 0


def plain_ranking(texts, items, k=10):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(
            str.maketrans(spelling.UPPER, spelling.LOWER)))
    found = [Counter(words(t)) for t in texts]
    N, L = sum(map(bool, found)), sum(c.total() for c in found)
    df = Counter(w for c in found for w in c)
    out = []
    for item, text in items.items():
        scores = []
        for d, c in enumerate(found):
            m = 100 - 90 + (90 * c.total() * N) // max(1, L)
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * (
                (1000000000 * c[w]) // (1000 * c[w] + 8 * m)) for w in set(words(text)) if c[w])
            if score > 0:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("bytes_per_pass", [2**21, 2000])
def test_best_documents_equal_scoring_all(spark, bytes_per_pass):
    texts = ODD_TEXTS + made_texts(2, 400, 60)
    texts += texts[20:40]
    items = dict(enumerate([None, "", "nowhere", "É×÷ÿ naïve word", *made_texts(3, 12, 30)[:6], *made_texts(2, 12, 60)]))
    table = spark.createDataFrame([*items.items(), (3, "word")], "item_id long, text string")
    got = lexical_search.best_documents(texts_table(spark, texts).repartition(3), table, bytes_per_pass=bytes_per_pass)
    assert rows(got, key=lambda r: r[:2]) == plain_ranking(texts, items)


def test_search_leaves_out_documents_that_cannot_matter():
    import numpy as np
    r = np.random.default_rng(5)
    search = lexical_search.Search([np.array([3, 40]), np.array([7])], np.arange(1, 201) * 50, 5000, 50000, 10)
    for block in range(5):
        sizes = np.full(1000, 10)
        words = np.sort(np.stack([r.choice(200, 10, replace=False) for _ in range(1000)]), axis=1).ravel()
        search.add(np.arange(1000) + 1000 * block, np.full(1000, 10), sizes, words, r.integers(1, 6, 10000))
    assert 20 <= search.scored < 2000


def test_best_documents_of_empty_tables(spark):
    docs, items = texts_table(spark, ["one two"]), spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 1


def test_quality_of_unseen_texts(spark):
    good = made_texts(4, 300, 60)
    bad = [re.sub(r"(\w)\b", r"\1%%", t) if i % 2 else " ".join(w + " " + w + " " + w for w in t.split()) for i, t in enumerate(made_texts(5, 200, 60))]
    kinds = [1] * len(good) + [0] * len(bad)
    keep = [i for i, t in enumerate(good + bad) if len(t) > 60]
    docs = spark.createDataFrame([(i, (good + bad)[i], "extra") for i in keep] + [(9000, None, ""), (9001, "", ""), (None, "x", "")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, kinds[i], 0) for i in keep] + [(9000, 1, 0), (77777, 0, 0), (1, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    got = quality.scored_texts(docs, labels).collect()
    assert len(got) == len(keep) + 3 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 9000]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got if r["doc_id"] is not None)
    assert len(unseen) > 60 and sum(r["predicted"] == kinds[r["doc_id"]] for r in unseen) > 0.95 * len(unseen)


def test_quality_without_labels_or_texts(spark):
    docs = texts_table(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.scored_texts(docs, labels).collect()} == {0.5}
    assert quality.scored_texts(docs.limit(0), labels).count() == 0
