"""Encoding against the tokenizers library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from claimsmith.llm.bpe import Codec, digest_tokens, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [
    "", " ", "Hello World", "a\x0bb\x0cc\x1cd\x85e\xa0f g", "it's we'll 's ''s !'s", "<|endoftext|>x<|startoftext|> y", "e ́ é İ ΑΣ Σ",
    "日本語のテキスト 123 ½", "🙂🙂👩‍👩‍👧 ok", "​­", "ǅ ß ﬁ ẞ",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def same(codec, plain, text):
    want = plain.encode(text, add_special_tokens=False).ids
    ids, decoded = codec.encode(text.encode())
    assert np.frombuffer(ids, "<u4").tolist() == want, text[:200]
    assert decoded.decode() == plain.decode(want, skip_special_tokens=False)


def test_same_as_library(data_root, plain, definition):
    codec = Codec(definition)
    texts = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    for text in ODD + texts:
        same(codec, plain, text)


@pytest.mark.parametrize("piece", [1, 7, 100])
def test_joined_pieces_of_unsplit_text(plain, definition, piece):
    rng = random.Random(piece)
    codec = Codec(definition, piece)
    parts = ["a", "the", "'s", "'", "!", "1", "é", "日本", "🙂", "ing", "tion", "é", "\xa0", "'ll", "###", "X"]
    for kind in range(60):
        some = rng.sample(parts, rng.randint(1, len(parts)))
        same(codec, plain, "".join(rng.choices(some, k=rng.randint(1, 400))))
    same(codec, plain, "<|endoftext|>".join("ab" * 50 for _ in range(5)))


def test_rows(spark, plain):
    docs = spark.createDataFrame([(1, "Some Text", 5), (1, "Some Text", 5), (None, None, None)], "doc_id long, text string, ids int")
    ids = plain.encode("Some Text", add_special_tokens=False).ids
    assert sorted(tuple(r) for r in encode_texts(docs, PATH).collect() if r.doc_id) == [(1, 2, ids)] * 2
    rows = {r.doc_id: r for r in digest_tokens(docs, PATH).collect()}
    assert rows[None].n_tokens == 0 and rows[None].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[1].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_texts(docs.limit(0), PATH).collect() == []
