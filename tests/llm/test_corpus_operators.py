"""Each corpus operator against a plain computation over small tables, odd rows included.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffmetrics.llm import (components, decontamination, language, licenses, mixing, personal_data, sharding, simhash,
                              storage, token_store, vector_search, warc)

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards box with liquid jugs near old stone bridges".split()
LONG = " ".join(WORDS[i * i % len(WORDS)] for i in range(30000))
ODD_TEXTS = [None, "", " \n\t", "É. ÉTÉ, naïve! It's 3.14, isn't it?", "<|endoftext|> <|ENDOFTEXT|>. x", "a b c\x1cd",
             "İstanbul, İ. \U0001f600 éa", "same text twice here", "same text twice here", "...,,, a.. b,c d.e.", LONG]


def texts_table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)]))


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(words))


def test_token_store_equals_direct_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + [prose(i, 50) + ",. " + prose(i, 3).title() for i in range(40)]
    got = {r["doc_id"]: r for r in token_store.token_ids(spark, texts_table(spark, texts), path).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids)), text
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()), text
        start += len(ids)


def test_token_store_lookup_of_missing_null_and_repeated_keys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(7, "one"), (None, "lost"), (7, "two words"), (3, "x")], "doc_id long, text string")
    store = token_store.write_token_store(docs, path)
    asked = spark.createDataFrame([(7,), (3,), (8,), (None,)], "key long")
    assert sorted(r["key"] for r in store.find(asked).collect()) == [3, 7]
    assert token_store.token_ids(spark, docs.limit(0), path).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20000))
    function = token_store.PerfectHash.from_bytes(token_store.PerfectHash.build(keys).to_bytes())
    assert sorted(function.slots(keys)) == list(range(len(keys)))


def test_licences_by_sentences(spark):
    mit = ". ".join(licenses.SENTENCES[k][0] for k in ("mit-grant", "mit-condition", "mit-warranty"))
    texts = [None, "", "Plain prose about a license.", "Text.\nReleased under the MIT License.\nMore",
             "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0!! And so on", mit.replace(" copy", "\ncopy") + ".",
             licenses.SENTENCES["mit-condition"][0] + ".", "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."]
    got = {r["doc_id"]: r["licences"] for r in licenses.licences(texts_table(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["Apache"], 5: ["MIT"], 6: [], 7: ["CC-BY", "CC-BY-NC"]}


MIT_TEXT = """The MIT License (MIT)
Copyright (c) 2020 Example Authors
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_TEXT = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES.
"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def test_licences_of_wrapped_and_commented_texts(spark):
    two_clauses = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", BSD_TEXT)
    company = BSD_TEXT.replace("the University", "Example Inc.")
    whole = [(MIT_TEXT, "MIT"), (BSD_TEXT, "BSD-3-Clause"), (two_clauses, "BSD-2-Clause"), (company, "BSD-3-Clause"),
             (APACHE_HEADER, "Apache"), (GPL_HEADER, "GPL"), (GPL_HEADER.replace("software:", "software;").replace(
                 "Foundation, either", "Foundation; either"), "GPL"),
             ("                                 Apache License\n                           Version 2.0, January 2004\n", "Apache"),
             ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", "GPL"),
             ("SPDX-License-Identifier: MIT\nimport os", "MIT"), ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause")]
    signs = ["", "# ", " * ", "// "]
    texts = [re.sub("(?m)^", sign, text) for text, _ in whole for sign in signs]
    got = {r["doc_id"]: r["licences"] for r in licenses.licences(texts_table(spark, texts)).collect()}
    assert got == {i: [whole[i // len(signs)][1]] for i in range(len(texts))}


def test_each_known_licence_sentence_is_found(spark):
    known = [(k, t.replace("#", "3").replace("*", "Some Body")) for k, texts in licenses.SENTENCES.items() for t in texts]
    got = {r["doc_id"]: r["sentences"] for r in licenses.licences(texts_table(spark, [t + "." for _, t in known])).collect()}
    assert got == {i: [k] for i, (k, _) in enumerate(known)}


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "", "<b>" + LONG] + [f"<i>{prose(i, 40)}</i>" for i in range(60)]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(spark, pages).collect()}
    first: dict[bytes, int] = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        at = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, "response" if at == i else "revisit", None if at == i else at)
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


def test_no_payload_is_lost_when_page_ids_repeat(spark):
    # Made-up pages; page 2 was fetched twice with different contents.
    pages = spark.createDataFrame([(1, None, "A"), (2, None, "A"), (2, None, "B"), (3, None, "B"), (3, None, "C")],
                                  "page_id long, url string, html string")
    got = {(r["page_id"], r["payload_digest"]): (r["record_type"], r["refers_to"]) for r in warc.archive_pages(spark, pages).collect()}
    digest = lambda text: warc.sha1_base32(text.encode())
    assert got == {(1, digest("A")): ("response", None), (2, digest("A")): ("revisit", 1), (2, digest("B")): ("response", None),
                   (3, digest("B")): ("revisit", 2), (3, digest("C")): ("response", None)}


def test_archives_are_read_by_a_task_each(spark):
    pages = spark.range(0, 12, 1, 6).selectExpr("id as page_id", "cast(null as string) as url", "repeat(cast(id as string), 50) as html")
    folder, archives = warc.write_archives(pages)
    found = warc.read_archives(folder, archives)
    assert archives.count() > 3 and found.rdd.getNumPartitions() == archives.count()
    assert len({r["task"] for r in found.select(F.spark_partition_id().alias("task")).collect()}) > archives.count() / 2


def test_damaged_archives_are_refused():
    class Kept(io.BytesIO):
        def close(self):
            pass

    out = Kept()
    writer = warc.ArchiveWriter(out)
    for i in range(400):
        writer.add(warc.record_bytes(i, "http://a.example/", prose(i, 60).encode(), None, "2024-01-01T00:00:00Z"))
    writer.close()
    data = out.getvalue()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    records = list(warc.read_records(io.BytesIO(data), 100))
    assert [warc.parse_record(r)["page_id"] for r in records] == list(range(400))
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(data[:-3])))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(records[0].replace(b"Content-Length: ", b"Content-Length: 1", 1))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(records[0][:-9] + b"#" + records[0][-8:])


def shared_targets(sizes: dict) -> dict:
    """Weights 1, 2, 3 in turn over the names; what is above three times a size is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total, full = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        out = {s: 3 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        if not (over := {s for s in names if s not in full and out[s] > 3 * sizes[s]}):
            return out
        full |= over


def test_mix_meets_targets(spark):
    texts, sources = [], []
    for i in range(300):
        texts.append(prose(i, i % 90 * 3))
        sources.append(["big", "big", "big", "é", "tiny", None, "zz"][i % 7 if i % 35 == 4 or i % 7 != 4 else 0])
    texts[:3], sources[:3] = [None, " ", LONG], ["only-null", "only-null", "big"]
    docs = texts_table(spark, texts, source=sources, number=sources, part=sources)
    got = {r["doc_id"]: r for r in mixing.taken_words(docs).collect()}
    assert got == {r["doc_id"]: r for r in mixing.taken_words(docs.repartition(3)).collect()}
    sizes: dict = {}
    taken: dict = {}
    for i, (t, s) in enumerate(zip(texts, sources)):
        size = len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
        assert got[i]["size"] == size and 0 <= got[i]["taken"] <= 3 * size
        sizes[s], taken[s] = sizes.get(s, 0) + size, taken.get(s, 0) + got[i]["taken"]
    targets = shared_targets(sizes)
    for i, s in enumerate(sources):
        assert got[i]["source_size"] == sizes[s] and got[i]["target"] == pytest.approx(targets[s])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS, s
    assert mixing.taken_words(docs.limit(0)).count() == 0
    mixed = mixing.mixed_texts(docs, mixing.BLOCK_WORDS)
    assert mixed.columns == docs.columns
    words = {r["doc_id"]: len((r["text"] or "").split()) for r in mixed.collect()}
    assert words == {i: r["taken"] for i, r in got.items() if r["taken"]}


def test_mix_sends_no_slots_to_every_task(spark):
    docs = texts_table(spark, [prose(i, 200) for i in range(20)], source=["a"] * 20)
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    blocks = mixing.mixture(storage.stored(mixing.source_plan(sizes)))
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [number" in plan
    assert plan.count("BroadcastExchange") <= 1, "only the totals of the parts are few whatever the size of the corpus"


def test_mixed_texts_keep_documents_without_id(spark):
    docs = spark.createDataFrame([(None, prose(1, 90), "a"), (None, prose(2, 90), "a"), (3, prose(3, 90), "a")],
                                 "doc_id long, text string, source string")
    mixed = mixing.mixed_texts(docs, 30).collect()
    taken = sum(r["taken"] for r in mixing.taken_words(docs, 30).collect())
    assert taken and sum(len(r["text"].split()) for r in mixed) == taken
    assert any(r["doc_id"] is None for r in mixed)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    got = language.predicted_languages(docs).join(docs, "doc_id").where("held_out and lang is not null and text is not null")
    rows = got.collect()
    assert len(rows) > 200 and sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows)
    assert sum(r["rejected"] for r in rows) <= 0.01 * len(rows)
    model = language.train(docs)
    odd = texts_table(spark, [None, "", "123 ... !", "the end of the thing"])
    rows = odd.select("doc_id", model.column("text").alias("r")).orderBy("doc_id").collect()
    assert [r["r"]["lang_pred"] for r in rows[:3]] == ["und"] * 3 and all(r["r"]["rejected"] for r in rows[:3])
    assert rows[3]["r"]["lang_pred"] in model.languages and 0 <= rows[3]["r"]["score"] <= 1


@pytest.mark.parametrize("learned", [["fr"], ["en", "fr"], ["de", "en", "es"]])
def test_texts_in_other_languages_are_rejected(spark, data_root, learned):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 200")
    model = language.train(docs.where(~language.held_out() & docs["lang"].isin(learned)))
    rows = docs.where(language.held_out()).select("lang", model.column("text").alias("r")).collect()
    known = [r["r"]["rejected"] for r in rows if r["lang"] in learned]
    foreign = [r["r"]["rejected"] for r in rows if r["lang"] not in learned]
    assert len(known) > 10 and sum(known) <= 0.02 * len(known)
    assert len(foreign) > 10 and sum(foreign) >= 0.95 * len(foreign)


def test_languages_without_labels(spark):
    docs = texts_table(spark, ["some words", "", None, "123"]).withColumn("lang", F.lit(None).cast("string"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"], r["rejected"]) for r in language.predicted_languages(docs).collect()}
    assert got == {0: ("und", 0.0, False), 1: ("und", 0.0, True), 2: ("und", 0.0, True), 3: ("und", 0.0, True)}
    assert language.predicted_languages(docs.limit(0)).count() == 0


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "FIRST_CANDIDATES", 40)
    r = np.random.default_rng(3)
    vectors = [x.tolist() for x in r.normal(size=(600, 12)).round(1)]
    vectors[5:40] = [vectors[5]] * 35
    odd = {50: None, 51: [1.0, None], 52: [float("nan")] * 12, 53: [], 54: [2.5], 55: [float("inf")], 100: vectors[5]}
    vectors = [odd.get(i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {}
    for row in vector_search.nearest_vectors(df).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in enumerate(vectors)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in range(0, 600, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    few = vector_search.nearest_vectors(df.where("vec_id in (0, 1, 50)")).collect()
    assert [(r["query_id"], r["vec_id"]) for r in few] == [(0, 1)]


def test_vector_search_stops_early_where_few_components_decide():
    r = np.random.default_rng(4)
    # Components get smaller and smaller, and few are large.
    vectors = (r.pareto(2, size=(5000, 12)) * 1000 / 4.0 ** np.arange(12)).astype(np.int64)
    lists = vector_search.SortedLists(np.arange(5000), vectors)
    for i in range(20):
        ids, scores = lists.best(vectors[i], i, 10)
        every = vectors @ vectors[i]
        every[i] = -1
        assert ids.tolist() == np.lexsort((np.arange(5000), -every))[:10].tolist() and scores.tolist() == every[ids].tolist()
        # With the k-th score known from elsewhere only better ones come back.
        assert lists.best(vectors[i], i, 10, int(scores[3]))[0].tolist() == ids[scores >= scores[3]].tolist()
    assert lists.scored < 40 * 5000 / 4


def plain_overlap(text, items):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = find(text), set(), set()
    for item, t in items:
        own = find(t)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_equals_window_search(spark, monkeypatch):
    r = random.Random(5)
    few = lambda n: " ".join(r.choice("ab") for _ in range(n))
    items = [(i, few(n)) for i, n in enumerate([12, 15, 10, 9, 3, 11, 30, 1])] + [
        (20, prose(1, 25)), (21, prose(1, 25)), (22, prose(1, 14)), (23, "É b-C d"), (24, ""), (25, None), (26, "x yy zz")]
    texts = [few(n) for n in range(0, 60, 3)] + [
        None, "", prose(2, 40) + " " + prose(1, 25) + ". " + prose(3, 40), prose(1, 25).upper().replace(" ", " - "),
        prose(4, 60), " ".join(prose(1, 25).split()[5:14]), "Ä É! B c (D)", LONG]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.AUTOMATON_WORDS, 30):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        got = {x["doc_id"]: x for x in decontamination.contamination(texts_table(spark, texts), bench).collect()}
        for i, text in enumerate(texts):
            n, hit, found = plain_overlap(text, items)
            names = ",".join(sorted(map(str, found)))
            assert tuple(got[i])[1:] == (n, hit, len(found), hashlib.sha256(names.encode()).hexdigest(), hit > 0), (i, text)
    docs = texts_table(spark, [texts[22], prose(4, 60), None, prose(1, 25)], found=list("abcd"), doc=list("efgh"))
    kept = {x["doc_id"]: x for x in decontamination.cleaned(docs, bench.where("item_id >= 20")).collect()}
    assert set(kept) == {0, 1, 2} and kept[1]["text"] == prose(4, 60) and kept[1]["doc"] == "f" and kept[2]["text"] is None
    assert kept[0]["text"].split() == (prose(2, 40) + " . " + prose(3, 40)).split()


def plain_spans(text):
    out = []
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    for kind, pattern, good in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text or "") if good(m[0])]
    return out


def test_personal_data_keeps_every_strict_span(spark):
    r = random.Random(9)
    bits = ["a.b@c.de", "x@y", "@", "+1 (555) 010-9999", "+4", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
            ".", "..", " ", " ", "é", "😀", "\n", "12", "0", "_", "%", "word", "x@y.z.w_q@r.st", "007.1.02.255", "+", "-", "(", "1.2.3.4.5.6.7.8"]
    texts = [None, "", "1" * 5000, "a" * 20000 + "@b.c", "tel: (0211) 555 0199 or 0211 555 0199, mail jo [at] example [dot] com"] + [
        "".join(r.choice(bits) for _ in range(r.randint(1, 25))) for _ in range(1500)]
    rows = personal_data.personal_data(texts_table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row["doc_id"]])
        line = [f"{k}:{s}:{e}" for k, s, e in want]
        assert row["base_sha256"] == hashlib.sha256(",".join(line).encode()).hexdigest(), texts[row["doc_id"]]
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(x[0] == k for x in want) for k in personal_data.KINDS]
        assert set(line) <= set(row["spans"].split(",")) or not line


def test_labeler_reliability_is_recovered():
    r, counts, truth = random.Random(2), {}, 0
    for _ in range(20000):
        true = r.random() < 0.4
        votes = "".join("0" if r.random() < 0.2 else "12"[(r.random() < p) != true] for p in (0.95, 0.9, 0.6, 0.85))
        counts[votes] = counts.get(votes, 0) + 1
        truth += true
    found = personal_data.estimate(counts)
    assert found.share == pytest.approx(truth / 20000, abs=0.03)
    right = [t["1"] / (t["1"] + t["2"]) for t in found.true]
    assert right == pytest.approx([0.95, 0.9, 0.6, 0.85], abs=0.05)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    names = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return names


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 300) for i in range(30)]
    texts = ODD_TEXTS + base + [" ".join(b.split()[:k] + ["new"] + b.split()[k + 1:]) for b in base for k in (20, 150)] + base[:3]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(texts_table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints)


def test_close_fingerprints_at_every_block_count(spark, monkeypatch):
    r = random.Random(4)
    values = {r.getrandbits(64) for _ in range(300)}
    for v in list(values):
        for _ in range(r.randint(0, 4)):
            v ^= sum(1 << b for b in r.sample(range(64), r.choice((3, 4, 4, 5))))
            values.add(v)
    values = sorted(values)
    df = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fp long")
    want = plain_components(values)
    for blocks in (5, 6, 8):
        monkeypatch.setattr(simhash, "block_count", lambda *_: blocks)
        nodes = {r["node"] % 2**64: r["component"] for r in components.connected_components(simhash.close_fingerprints(df)).collect()}
        groups: dict = {}
        for v, w in zip(values, want):
            groups.setdefault(w, set()).add(nodes.get(v, v - 2**64 if v >= 2**63 else v))
        assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ODD_TEXTS + [prose(i, i % 50 + 20) for i in range(3000)] + ["copy of one text"] * 900
    rows = sharding.even_shards(texts_table(spark, texts, group=texts, shard=texts), 12).collect()
    assert len(rows) == len(texts)
    size, slots, place = [0] * 12, {}, {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert place.setdefault(data, r["shard"]) == r["shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(size)[:-1]  # the long text has a shard of its own
    assert rest[-1] - rest[0] < 0.1 * rest[-1]
    few = sharding.even_shards(texts_table(spark, ["a", "b", "c", "a"]), 40).collect()
    assert len({r["shard"] for r in few}) == 3
    assert sharding.even_shards(texts_table(spark, ["a"]).limit(0)).count() == 0


def test_contiguous_shards_have_the_smallest_capacity(spark):
    r = random.Random(8)
    sizes = [r.randint(10, 60) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(sizes)), "group long, size long")
    shard = dict(map(tuple, sharding.contiguous_shards(df, 7).collect()))
    order = [shard[i] for i in range(60)]
    assert order == sorted(order) and set(order) == set(range(7))

    def needed(capacity):
        used, fill = 1, 0
        for s in sizes:
            used, fill = (used + 1, s) if fill + s > capacity else (used, fill + s)
        return used

    best = next(c for c in range(max(sizes), sum(sizes)) if needed(c) <= 7)
    assert max(sum(s for s, o in zip(sizes, order) if o == k) for k in range(7)) == best


def test_labelers_add_credentials_accounts_and_ids_but_no_other_codes(spark):
    # All keys, tokens, numbers and addresses are made up for this test; the account number is a published example.
    r = random.Random(12)
    code = lambda n, signs="0123456789abcdef": "".join(r.choice(signs) for _ in range(n - 4)) + "1a2b"
    kept = ["api_key = \"%s\"" % code(40), "password=%s" % code(18), "key AKIA%s here" % "7Q2WX9KD3MZ5RT8B", "IBAN: DE89 3704 0044 0532 0130 00",
            "SSN: 123-45-6789", "mail jo [at] example [dot] com"]
    other = ["commit %s" % code(40), "sha256: %s" % code(64), "IBAN: DE88 3704 0044 0532 0130 00", "id 000-12-0000", "see chapter2of-the-manual",
             "covid19-vaccination", "photo %s.jpg" % code(24), "ring2024-conference"]
    other += [code(30) for _ in range(40)]
    common = [f"write to a{i}@b.org, 10.0.0.{i} or +1 (212) 555-0{100 + i}" for i in range(50)]
    rows = {x["doc_id"]: x for x in personal_data.personal_data(texts_table(spark, kept + other + common)).collect()}
    added = [rows[i]["n_added"] for i in range(len(rows))]
    assert added == [1] * len(kept) + [0] * (len(other) + len(common))
    kinds = [rows[i]["spans"].split(":")[0] for i in range(len(kept))]
    assert kinds == ["secret", "secret", "secret", "account", "national_id", "email"]
    start, end = map(int, rows[0]["spans"].split(":")[1:])
    assert kept[0][start - 1] + kept[0][end] == '""'
