"""Removal of repeated passages against brute force on small rows."""

import hashlib
import random
from collections import Counter

import pytest

from claimsmith.llm import repeated_bytes
from claimsmith.llm.repeated_bytes import remove_repeated_bytes
from claimsmith.llm.repeated_words import remove_repeated_words


def brute_force(texts, length, words):
    units = [(t or "").encode().split() if words else (t or "").encode() for t in texts]
    seen = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        gone = set()
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept = [u[i] for i in range(len(u)) if i not in gone]
        spans = sum(1 for i in gone if i - 1 not in gone)
        left = b" ".join(kept) if words else bytes(kept)
        digest = hashlib.sha256(left).hexdigest()
        out.append((len(u), len(gone), digest) if words else (len(u), len(gone), spans, digest))
    return out


def corpus(seed):
    """Made-up texts with copies, shared passages, edits, periodic and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "a\xa0b"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [words(rng.randint(10, 60)) for _ in range(5)]
    texts = [None, "", "  \n", "x", "a" * 700, "ab " * 200, "a" * 230]
    for _ in range(60):
        text = words(rng.randint(0, 80))
        for passage in rng.sample(shared, rng.randint(0, 2)):
            cut = rng.randint(0, len(text))
            text[cut:cut] = passage[rng.randint(0, 3) :]
        texts.append(" ".join(text))
        if rng.random() < 0.4:
            edited = list(text)
            for _ in range(rng.randint(0, 2)):
                if edited:
                    edited[rng.randrange(len(edited))] = "edit"
            texts.append("\n".join(edited))
            texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("operator,length,words", [(remove_repeated_words, 35, True), (remove_repeated_words, 5, True), (remove_repeated_bytes, 200, False), (remove_repeated_bytes, 30, False), (remove_repeated_bytes, 5, False)])
def test_same_as_brute_force(spark, operator, length, words, seed):
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in operator(docs, length).collect()}
    want = dict(enumerate(brute_force(texts, length, words)))
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_repeated_rows_and_empty_table(spark, operator):
    text = " ".join(str(i) for i in range(1000, 1100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, "alone")], "doc_id long, text string")
    rows = sorted((r[0] or 0, r["n_removed"]) for r in operator(docs).collect())
    size = 100 if operator is remove_repeated_words else len(text)
    assert rows == [(0, 0), (0, size), (1, size), (1, size), (2, 0)]
    assert operator(docs.limit(0)).collect() == []


@pytest.mark.parametrize("operator,length,words", [(remove_repeated_words, 35, True), (remove_repeated_bytes, 200, False)])
def test_repeated_rows_meet_other_texts(spark, operator, length, words):
    """Made-up documents: rows delivered three times, each with a passage that
    stands in another document too."""
    rng = random.Random(7)
    draw = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    rows = []
    for i in range(30):
        passage = draw(60)
        rows += [(2 * i if i % 3 else None, " ".join(draw(20) + passage + draw(20)))] * 3
        rows.append((2 * i + 1, " ".join(draw(30) + passage + draw(30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in operator(docs, length).collect())
    want = Counter((doc_id, w[1], w[-1]) for (doc_id, _), w in zip(rows, brute_force([t for _, t in rows], length, words)))
    assert got == want


def test_common_passage_in_different_surroundings(spark, monkeypatch):
    """No task sorts more stretches around one gram than it may; the result
    is the same.  The documents are made up."""
    rng = random.Random(9)
    draw = lambda n: " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))
    passage, edges = draw(60), [draw(8) for _ in range(40)]
    texts = [f"{draw(30)} {rng.choice(edges)} {passage} {rng.choice(edges)} {draw(30)}" for _ in range(300)]
    sizes = []

    def sort(pieces, length, plain=repeated_bytes.sort_suffixes):
        sizes.extend(r["count"] for r in pieces.groupBy("key").count().collect())
        return plain(pieces, length)

    monkeypatch.setattr(repeated_bytes, "SORTED_TOGETHER", 20, raising=False)
    monkeypatch.setattr(repeated_bytes, "sort_suffixes", sort)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(brute_force(texts, 200, False)))
    assert max(sizes, default=0) <= 20
