"""Tokens, pseudonyms and benchmark passages: round trips, laws and brute force."""

from __future__ import annotations

import os
import random
import re
import time

import tiktoken

from tapeworks.llm import bpe, decontaminate, pii

# Invented personal data, made up for these tests.
PRIVATE = 'card 4018 7097 6143 0345, call +1 (452) 555-7764 or mail Ann.B@example.org from 10.0.0.1 on 1984-02-29; password=hunter22'


def test_tokens_equal_the_library(odd_docs, no_docs, spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_docs.where("doc_id != 8")  # the library takes minutes for one word of 50,000 letters
    texts = [r["text"] or "" for r in docs.select("text").collect()]
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert [list(r["ids"]) for r in rows] == [library.encode_ordinary(t) for t in texts]
    assert [bytes(r["decoded"]).decode() for r in rows] == texts
    assert sorted(map(repr, bpe.encode(docs, ranks, back=True).collect())) == sorted(map(repr, rows))
    assert bpe.encode(no_docs, ranks).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r["decoded"] for r in bpe.decode(nothing, ranks).orderBy("doc_id").collect()] == [None, b""]


def test_merges_equal_one_word_at_a_time(monkeypatch):
    draw = random.Random(2)
    tokens = [bytes([c]) for c in b"abc"] + list({bytes(draw.choices(b"abc", k=n)) for n in (2, 2, 2, 2, 3, 3, 3, 4, 4, 5) for _ in range(3)})
    ranks = {t: i for i, t in enumerate(tokens)}

    def alone(word):
        parts = [word[i:i + 1] for i in range(len(word))]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    words = [bytes(draw.choices(b"abc", k=draw.randrange(1, 12))) for _ in range(400)]
    for longest in (1, 6, 1000):  # all, some or none merged one by one
        monkeypatch.setattr(bpe, "LONG_PIECE", longest)
        tokens, first = bpe.merge_all(words, bpe.merges_of(ranks))
        assert [tokens[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [alone(w) for w in words]


def test_very_long_words_take_seconds(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    texts = ["x" * 1_000_000, "".join(draw.choices("etaoinshr", k=300_000)), "".join(draw.choices("etaoinshr", k=3000)) + " end"]
    start = time.monotonic()
    rows = bpe.decode(bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), ranks), ranks).collect()
    assert time.monotonic() - start < 60
    assert [bytes(r["decoded"]).decode() for r in sorted(rows)] == texts
    assert next(list(r["ids"]) for r in rows if r["doc_id"] == 2) == library.encode_ordinary(texts[2])


def test_pseudonyms_keep_format_and_links(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, PRIVATE), (2, "again 4018709761430345 and 4018709761430346, version 4.0."), (3, "31/02/1999 300.1.1.1")], "doc_id long, text string")
    one, two, three = [r["text"] for r in pii.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    for value in ("4018 7097", "555-7764", "example.org", "10.0.0.1", "1984-02-29", "hunter22"):
        assert value not in one
    card = one[5:24]
    digits = [int(c) for c in card if c.isdigit()]
    assert [i for i, c in enumerate(card) if c == " "] == [4, 9, 14]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert card.replace(" ", "") in two and "4018709761430346, version 4.0." in two  # linked; a wrong check digit stays
    assert three == "31/02/1999 300.1.1.1"
    assert pii.pseudonymize(docs, "other").first()["text"] != one
    kept = pii.pseudonymize(odd_docs, "k", changes="n")
    assert [r[:4] for r in map(tuple, kept.collect())] == [tuple(r) for r in odd_docs.collect()]
    assert pii.pseudonymize(no_docs, "k").count() == 0


def test_long_secrets_are_replaced_to_their_end(spark):
    secret = "eyJhbGciOi." + "aB3-_x9." * 20_000  # made up for this test
    docs = spark.createDataFrame([(1, f"a token={secret} b"), (2, f"api_key: '{secret[:1500]}', c")], "doc_id long, text string")
    one, two = [r["text"] for r in pii.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"a token=<secret-[0-9a-f]{12}> b", one)
    assert re.fullmatch(r"api_key: <secret-[0-9a-f]{12}>, c", two)


def test_long_telephone_numbers_keep_their_format(spark):
    draw = random.Random(9)  # made-up numbers
    numbers = ["+" + "".join(draw.choices("0123456789", k=k)) for k in range(5, 24) for _ in range(4)] + ["+99 9999999999999999", "+99 0000000099999999"]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)] + [(1000, "+" + "7" * 40)], "doc_id long, text string")
    new = [r["text"] for r in pii.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    assert [re.sub("[0-9]", "0", n) for n in new[:-1]] == [re.sub("[0-9]", "0", n) for n in numbers]
    assert len(set(new)) == len(set(numbers)) + 1 and sum(a != b for a, b in zip(new, numbers, strict=False)) > len(numbers) * 0.9


def test_permutation_hits_every_value_once(spark):
    from pyspark.sql import functions as F
    moved = spark.range(400).select(pii.permute(F.col("id"), F.lit(20), "k", "test").alias("x"))
    assert sorted(r["x"] for r in moved.collect()) == list(range(400))


def test_changed_passages_are_found(spark, odd_docs, no_docs):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    items = [(i, " ".join(word() for _ in range(20 + i % 30))) for i in range(60)]
    docs, want = [], set()
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 5):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(2)] = [word()] if draw.random() < 0.7 else []
        docs.append((i, " ".join([*(word() for _ in range(80)), *words, *(word() for _ in range(80))]).upper()))
        want.add((i, i))
    docs += [(1000 + i, " ".join(word() for _ in range(200))) for i in range(60)]
    benchmark = spark.createDataFrame(items + [(None, "x"), (900, None), (901, "two words")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    assert decontaminate.remove_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0 == decontaminate.find_leaks(odd_docs, benchmark.limit(0)).count()
