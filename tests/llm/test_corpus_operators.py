"""The corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topup_analytics.llm import compression_quality, decision_list, near_duplicates
from topup_analytics.llm.bag_minhash import signatures
from topup_analytics.llm.components import components
from topup_analytics.llm.cuckoo import CuckooFilter
from topup_analytics.llm.cutting_stock import solve
from topup_analytics.llm.decontamination import benchmark_overlap
from topup_analytics.llm.licences import licence_notices
from topup_analytics.llm.line_dedup import frequent_keys, line_references, without_documents, without_frequent_lines
from topup_analytics.llm.main_text import main_text, with_main_text
from topup_analytics.llm.near_duplicates import near_duplicate_groups
from topup_analytics.llm.packing import packed_sequences
from topup_analytics.llm.passage_dedup import without_repeated_passages
from topup_analytics.llm.sharding import interleaved_shards
from topup_analytics.llm.text_statistics import with_statistics

SCHEMA = "doc_id long, text string, source string, n_words string, size int"
BOILERPLATE = "This line of boilerplate stands in a great many documents."


def word_text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = word_text(1, 50)
    texts = [f"{word_text(i, 30)}\n{BOILERPLATE}\n{word_text(100 + i, 40)}" for i in range(10, 18)]
    texts += [f"{word_text(30, 60)} {shared}", f"{shared}\t{word_text(31, 20)}", word_text(32, 12), word_text(32, 12)]
    texts += [None, "", " \n\n ", "again " * 90, "Released under the MIT License.", "é" * 3000]
    rows = [(i, text, ["a", "a", "b", None][i % 4], "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("size", [35, 100])
def test_repeated_passages(spark, docs, rows, size):
    long = word_text(50, 300)
    more = [(90 + i, f"{word_text(60 + i, 40)} {long} {word_text(70 + i, 9)}", None, None, i) for i in range(2)]
    rows, docs = [*rows, *more], docs.unionByName(spark.createDataFrame(more, SCHEMA))
    split = [(row[0], (row[1] or "").split()) for row in rows]
    seen = Counter(tuple(w[i : i + size]) for _, w in split for i in range(len(w) - size + 1))
    want = []
    for doc_id, words in split:
        starts = [i for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1]
        gone = {j for i in starts for j in range(i, i + size)}
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = without_repeated_passages(docs, size).select("doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert sum(w[2] for w in want) > 100


def test_frequent_lines_and_their_undoing(spark, docs):
    got = {r.doc_id: r for r in without_frequent_lines(docs).collect()}
    assert [i for i in range(8) if got[i].n_dropped] == list(range(7))  # the last one keeps the line
    assert BOILERPLATE not in got[0].text and BOILERPLATE in got[7].text
    assert got[12].text is None and got[12].n_lines == 1
    references = line_references(docs)
    fewer = without_documents(references, spark.createDataFrame([(i,) for i in range(4)], "doc_id long"))
    assert frequent_keys(references).count() == 1 and frequent_keys(fewer).count() == 0


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 4000)
    made = CuckooFilter(2000)  # too small for all, so some keys go to the stash
    made.insert(keys)
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert made.contains(keys).all()
    made.delete(keys[:3000])
    assert made.contains(keys[3000:]).all() and made.contains(keys[:3000]).mean() < 0.01


def test_near_duplicates(spark):
    base = word_text(5, 200).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (20, 90, 150)]
    texts = [" ".join(base), *near, near[0], " ".join(base[:60] + word_text(6, 140).split()), word_text(7, 3), None, ""]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 7, 8: 7}


def test_one_row_stays_of_repeated_and_unnamed_near_duplicates(spark):
    a, b, c = (word_text(i, 60) for i in (40, 41, 42))
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (7, c), (7, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, got)) == Counter([(3, a), (None, b), (7, c)])


def test_near_duplicates_of_a_large_group_equal_brute_force(spark):
    draw = random.Random(8)
    base = [*word_text(9, 120).split(), *["again"] * 20, *word_text(10, 60).split()]
    texts = []
    for _ in range(150):
        words = list(base)
        for k in draw.sample(range(len(base)), draw.randint(2, 9)):
            words[k] = word_text(draw.random(), 1)
        texts.append(" ".join(words))
    bags = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            if (a & bags[j]).total() >= 0.8 * (a | bags[j]).total() and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == dict(enumerate(group))
    assert 10 < len(set(group)) < 140


def test_texts_of_shared_sentences_are_seldom_compared(spark, monkeypatch):
    draw, compared = random.Random(3), []
    stock = [word_text(1000 + i, 12) for i in range(60)]
    texts = [" ".join(stock[k] for k in sorted(draw.sample(range(60), 42))) for _ in range(600)]
    verified = near_duplicates._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    texts.append(texts[0].replace(" ", " extra ", 1))
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got}[600] == {r.doc_id: r.group_id for r in got}[0]
    assert sum(compared) < 0.1 * 600 * 599 / 2


def test_sketches_keep_pairs_at_the_least_similarity(spark):
    draw = np.random.default_rng(4)
    bags = []
    for _ in range(300):  # 160 common shingles of 200
        common, rest = draw.integers(0, 2**62, 160), draw.integers(0, 2**62, 40)
        bags += [np.concatenate([common, rest[:20]]), np.concatenate([common, rest[20:]])]
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(bags, pa.list_(pa.int64()))], ["node", "bag"])
    rows = [tuple(r[c] for c in near_duplicates.SKETCH) for part in near_duplicates._sketches([batch]) for r in part.to_pylist()]
    names = [*near_duplicates.SKETCH, *(f"other_{c}" for c in near_duplicates.SKETCH)]
    alike = near_duplicates._alike(0.8)
    assert spark.createDataFrame([a + b for a, b in zip(rows[::2], rows[1::2], strict=True)], names).where(alike).count() == 300
    assert spark.createDataFrame([a + b for a, b in zip(rows[::2], rows[2::2])], names).where(alike).count() == 0


def test_signatures_estimate_weighted_similarity():
    weights = np.random.default_rng(0).integers(1, 9, (2, 300))
    element = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    made = signatures(np.repeat([0, 1], 300), np.tile(element, 2), weights.ravel(), 2, 2000)
    want = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((made[0] == made[1]).mean() - want) < 0.05


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 9), (5, 5), (20, 3)]
    got = {r.node: r.group for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {2: 1, 3: 1, 20: 1, 8: 7, 9: 7}


def test_packing_is_whole_and_gapless(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packed_sequences(docs, folder).collect()
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    found = Counter()
    for p in pieces:
        found[p.doc_id] += p.length
        assert p.doc_tokens == lengths[p.doc_id]
    copies = Counter(r.doc_id for r in docs.collect())
    assert found == {d: n * copies[d] for d, n in lengths.items()}
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_patterns_fill_sequences():
    demand = np.random.default_rng(2).integers(0, 5000, 256)
    patterns = solve(demand, 256)
    used = np.zeros(257)
    for p in patterns:
        assert (p.lengths * p.counts).sum() <= 256
        used[p.lengths] += p.counts * p.uses
    assert (used[1:] <= demand).all()
    assert (used * np.arange(257)).sum() >= 0.99 * 256 * sum(p.uses for p in patterns)


def test_shards_are_even_and_mixed(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "x").alias("source"))
    got = interleaved_shards(docs, 7, bins=16).collect()
    for shard in range(7):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine))) and len(mine) in (142, 143)
        assert abs(sum(r.source == "x" for r in mine) - 666 / 7) <= 2


def test_benchmark_passages_in_blocks(spark, docs, rows):
    first = " ".join(rows[8][1].split()[5:25]).upper()
    items = spark.createDataFrame([(1, first), (2, word_text(999, 30)), (3, None), (4, "again!")], "item_id long, text string")
    for block_bytes in (1 << 20, 64):
        got = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_overlap(docs, items, block_bytes=block_bytes).collect()}
        assert got[8] == (20, ["1"]) and got[15] == (90, ["4"]) and got[12] == (0, [])
        assert sum(n > 0 for n, _ in got.values()) == 2


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_benchmark_overlap_equals_brute_force(spark, block_bytes):
    draw = random.Random(12)
    # Few different words, so that windows repeat within and across items.
    texts = [" ".join(draw.choices("aB", k=draw.randint(0, 60))) for _ in range(40)] + ["Same " * 4000, None, "é-1"]
    items = [" ".join(draw.choices("ab", k=n)) for n in (14, 14, 30, 3)] + ["same " * 4000, "É", None, "é 1"]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, words in enumerate(map(split, items)):
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = {}
    for doc, words in enumerate(map(split, texts)):
        spans = [(i, n) for n in range(1, 11) for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
        hit = {j for i, n in spans for j in range(i, i + n)}
        held = set().union(*(windows[tuple(words[i : i + n])] for i, n in spans))
        want[doc] = (len(words), len(hit), sorted(held))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = benchmark_overlap(docs, benchmark, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_statistics_and_rules(spark, docs):
    got = {r.doc_id: r for r in with_statistics(docs).collect()}
    assert (got[15].n_words, got[15].n_repeat_words) == (90, 90) and got[12].n_words == got[13].n_words == 0
    x = np.random.default_rng(4).random((900, 6))
    bad = (x[:, 2] > 0.8) | ((x[:, 0] > 0.7) & (x[:, 5] < 0.3))
    rules = decision_list.learn(x, bad)
    caught = np.logical_or.reduce([decision_list.covers(rule, x) for rule in rules])
    assert (caught & ~bad).mean() < 0.02 and (caught & bad).sum() > 0.9 * bad.sum()
    assert decision_list.with_verdict(docs, []).where("doc_id = 12 AND kept").count() == 0


def test_rules_are_precise_at_the_labels_own_class_ratio(spark, monkeypatch):
    monkeypatch.setattr(decision_list, "PER_CLASS", 300)
    short, long = (" ".join(a * 2 + b * n for a in "abcdef" for b in "ghijkl") for n in (2, 6))
    # Made up: 300 bad texts and 50 of 3,300 good ones have long words, so "long words" is 86 % precise.
    rows = [(i, long if i < 350 else short, int(i >= 300)) for i in range(3600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert decision_list.fit(docs, docs.select("doc_id", "label")) == []
    clear = docs.where("doc_id < 300 OR doc_id >= 350")
    assert len(decision_list.fit(clear, clear.select("doc_id", "label"))) == 1


def test_compression_scores_held_out_texts(spark):
    texts = [(i, word_text(i, 150) if i % 2 else word_text(i, 150).upper() + "!!") for i in range(200)]
    docs = spark.createDataFrame([*texts, (200, ""), (201, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    got = compression_quality.scored(docs, compression_quality.fit(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got if 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in got)


def test_main_text(spark):
    article = "<h1>Title &amp; more</h1><p>One\n  <b>bold</b> word.<br>Next</p>"
    page = f"<nav>Menu</nav><div class='ad'>Buy</div><article>{article}<div id=comments>Me too</div></article><footer>x</footer>"
    assert main_text(page) == "Title & more\n\nOne bold word. Next"
    plain = f"<div><a href=/>x</a><a href=/>y</a><a href=/>z</a></div><p>{word_text(1, 80)}</p><p>{word_text(2, 80)}</p>"
    assert main_text(plain) == f"{word_text(1, 80)}\n\n{word_text(2, 80)}"
    teasers = "".join(f"<article><a href=/{i}><img><b>Read</b> <i>this</i></a></article>" for i in range(6))
    assert main_text(f"<div><p>{word_text(1, 80)}</p><p>{word_text(2, 80)}</p></div>{teasers}") == main_text(plain)
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p")], "page_id long, html string")
    assert [(r.text, r.n_chars) for r in with_main_text(pages).collect()] == [("", 0)] * 3


BODY = "".join(f"<p>{word_text(i, 40)}</p>" for i in range(3))
BODY_TEXT = "\n\n".join(word_text(i, 40) for i in range(3))


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='page with-sidebar'><nav>Menu</nav>{BODY}<div class=sidebar>Buy this</div></div>",
        f"<div class='social-science'>{BODY}</div><div class='cookie-notice'>We use cookies</div>",
        f"{BODY}<div id='reader-comments'>{BODY * 3}</div>",
        f"<div class='cookie-notice'>{BODY * 3}</div><article>{BODY}</article>",
        f"<p class='ad'>Buy now{BODY.replace('</p>', '')}",
        f"<ul><li class=share>Share{BODY.replace('</p>', '').replace('<p>', '<li>')}</ul>",
        f"<table><tr class=ad><td>Buy now<tr>{BODY.replace('</p>', '').replace('<p>', '<td>')}</table>",
    ],
)
def test_main_text_of_pages_with_odd_names_and_open_tags(page):
    assert main_text(page) == BODY_TEXT


def test_licence_notices(docs):
    assert [(r.doc_id, r.licence) for r in licence_notices(docs).collect()] == [(16, "MIT")]


def test_licence_texts_in_common_layouts(spark):
    apache = """# Copyright 2020 Jane Doe
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at

#     http://www.apache.org/licenses/LICENSE-2.0

# Unless required by applicable law or agreed to in writing, software"""
    bsd = """Copyright (c) 2020, Jane Doe. All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    terms = """  You may not impose any further restrictions on the exercise of the
rights granted or affirmed under this License.  For example, you may
not impose a license fee, royalty, or other charge for exercise of
rights granted under this License, and you may not initiate litigation
(including a cross-claim or counterclaim in a lawsuit) alleging that
any patent claim is infringed by making, using, selling, offering for
sale, or importing the Program or any portion of it."""
    # Made-up holder of the rights.
    texts = [apache, bsd, gpl, "Copyright 2020 Jane Doe. Licensed under CC BY 4.0.", "All rights reserved. See the list.", terms]
    found = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {(0, "Apache-2.0"), (1, "BSD"), (2, "GPL-3.0-or-later"), (3, "CC-BY-4.0"), (5, "GPL-3.0-only")}
    assert {(r.doc_id, r.licence) for r in found} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [without_repeated_passages(none), without_frequent_lines(none), near_duplicate_groups(none)]
    results += [packed_sequences(none, os.environ["TOKENIZER_DIR"]), interleaved_shards(none), licence_notices(none)]
    results += [benchmark_overlap(none, items), with_statistics(none)]
    assert [df.count() for df in results] == [0] * len(results)
