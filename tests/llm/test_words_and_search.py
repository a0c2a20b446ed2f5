"""Token ids, ranked search and spelling variants against plain Python on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topup_analytics.llm.byte_pairs import SHORT, Decoder, Encoder, Vocabulary, decoded_text, token_ids
from topup_analytics.llm.jobs import TOKENIZER_FILE
from topup_analytics.llm.ranked_search import ranked_documents
from topup_analytics.llm.spelling import pivots, spelling_variants
from topup_analytics.llm.tokens import token_ids as packing_ids

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def odd_texts() -> list[str]:
    """Made-up texts of ordinary words, repeated letters, rare characters, white space and token names."""
    draw = random.Random(5)
    texts = ["", " ", "a" * 5000, "x <|endoftext|> y<|endoftext|>", "don't  stop\n\n\tnow ", "É́ ½ ٣ 漢字 🙂‍🙂 ㈻0"]
    kinds = ["aab ", "-=_ \n\t'st", "the in of and  ", "".join(map(chr, range(1, 0x600)))]
    texts += ["".join(draw.choices(kinds[i % 4], k=draw.randint(1, 60))) for i in range(400)]
    return [*texts, "".join(chr(draw.choice([draw.randrange(1, 0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(3000))]


def test_token_ids_are_those_of_the_library_and_decode_to_the_text(spark, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    texts = odd_texts()
    rows = [(i, text, "clash") for i, text in enumerate([*texts, None, texts[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    found = docs.withColumn("ids", token_ids("text", vocabulary)).withColumn("back", decoded_text("ids", vocabulary)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "") and row.tokens == "clash"


def test_packing_uses_the_same_ids(vocabulary):
    known = Tokenizer.from_file(vocabulary)
    for text in odd_texts()[:-1]:
        ids = packing_ids(text, os.path.dirname(vocabulary)).tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids


def test_broken_characters_and_unknown_ids_are_decoded(spark, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    first_half = known.encode("漢", add_special_tokens=False).ids[:1]
    rows = [(first_half,), ([64, None, 10**6],), (None,), ([],)]
    found = spark.createDataFrame(rows, "ids array<int>").select(decoded_text("ids", vocabulary)).collect()
    assert [r[0] for r in found] == [known.decode(first_half), "a", "", ""]


def test_long_texts_are_encoded_in_parts(vocabulary, monkeypatch):
    monkeypatch.setattr("topup_analytics.llm.byte_pairs.PART", 50)
    monkeypatch.setattr("topup_analytics.llm.byte_pairs.REMEMBERED", 30)
    known = Tokenizer.from_file(vocabulary)
    texts = [" ".join(odd_texts()[:60]), "word \n  another\t" * 40]
    assert [len(ids) // 4 for ids in Encoder(vocabulary).encode(texts)] == [
        len(known.encode(t, add_special_tokens=False).ids) for t in texts
    ]


def test_short_words_are_encoded_together(vocabulary, monkeypatch):
    monkeypatch.setattr(Vocabulary, "_last_token", None)
    known = Tokenizer.from_file(vocabulary)
    draw = random.Random(8)
    letters = ["ab", "etaoins", "etaoinshrdlucmfwyp", "éüßчита漢字"]
    # Made-up words; the repeated letters hold pairs that overlap.
    texts = ["".join(draw.choices(letters[i % 4], k=draw.randint(1, SHORT // 3))) for i in range(3000)]
    texts += ["a" * n for n in range(1, SHORT)]
    found = Encoder(vocabulary).encode_array(pa.array(texts)).to_pylist()
    assert found == [known.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("rows", [[], [None], [[]], [[64], None, [], [64, -1, 65]]])
def test_few_or_no_ids_are_decoded(vocabulary, rows):
    ids = pa.array([[0], *rows], pa.list_(pa.int32())).slice(1)
    expected = ["".join({64: "a", 65: "b"}.get(i, "") for i in row or ()) for row in rows]
    assert Decoder(vocabulary).decode_array(ids).to_pylist() == expected


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").encode().lower().decode())


def best_documents(docs: list, items: list, top: int) -> Counter:
    """Scores of all documents for all items, one by one."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = Counter()
    for item, text in dict.fromkeys(items):
        scored = []
        for doc_id, c in counts:
            length = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = 0
            for t in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            scored += [(-score, doc_id)] if score > 0 else []
        out.update((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("topup_analytics.llm.ranked_search.BATCH", 16)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 80)))) for i in range(300)]
    docs += [(300 + i, "W3, w40; w59 é") for i in range(30)] + [(400, None), (401, ""), (402, "w1 " * 5000), docs[5]]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(15)]
    items += [(20, "w59 É é W40"), (21, None), (22, "--"), (23, "unheard"), (20, "w59 É é W40"), (20, "w7")]
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(4),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash")),
        top=5,
        block_bytes=block_bytes,
    )
    assert Counter(map(tuple, found.collect())) == best_documents(docs, items, 5)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "words")], "item_id string, text string")
    assert ranked_documents(none, items).collect() == []
    assert ranked_documents(none, items.limit(0)).schema.fieldNames() == ["item_id", "rank", "doc_id", "score"]


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(1)
    for _ in range(500):
        places = sorted(draw.sample(range(12), draw.randint(3, 8)))
        cost = {place: draw.randint(1, 9) for place in places}
        a, b = pivots(places, [cost[p] for p in places])
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(places, 2) if y - x >= 2)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "Ñandúes", "ñandúes"]
    counts = {word: 5 * 6 ** draw.randint(0, 3) + draw.randint(-1, 3) for word in words}
    counts |= {"gardens": 200, "gartens": 35, "gartans": 6}  # the last one's form has a form
    texts = [f"{word}, " * (n // 2) for word, n in counts.items()]
    texts += [f"{word.upper() if word.isascii() else word}7" * (n - n // 2) for word, n in counts.items()]
    rows = [(text, "clash") for text in [*texts, None, "", texts[0]]]
    found = spelling_variants(spark.createDataFrame(rows, "text string, n string").repartition(5))

    seen = Counter(w for text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    seen = {word: n for word, n in seen.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in seen if one_apart(word, other)] for word in seen}
    form = {word: min(others, key=lambda o: (-seen[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if seen[other] >= 5 * seen[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, n, len(near[w]), form.get(w), seen.get(form.get(w)), root(w)) for w, n in seen.items()}
    got = found.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert root("gartans") == "gardens" != form["gartans"]


def test_no_words_no_variants(spark):
    none = spark.createDataFrame([(None,), ("",), ("seldom",)], "text string")
    assert spelling_variants(none).count() == 0
    assert spelling_variants(none.limit(0)).count() == 0
