"""The recurrent network: gradients, held-out accuracy and odd rows."""

import os

import numpy as np
import pytest

from claimsmith.llm.languages import Network, _pieces, name_languages, train


def test_gradients():
    """Backpropagation agrees with small changes of the weights."""
    network = Network(["a", "b", "c"], 3)
    words, _ = _pieces([b"hello", b"de", b"abcabcabc"])
    label = np.eye(3)[[0, 1, 2]]

    def loss():
        chances = network._label(words)[0]
        return -(np.log(chances) * label * (words.T > 0)[:, :, None]).sum()

    chances, _, traces = network._label(words)
    error = (chances - label) * (words.T > 0)[:, :, None]
    down = error @ network.out[:-1].T
    found = network.layers[0].learn(words, traces[0], down[:, :, :16]) + network.layers[1].learn(words[:, ::-1], traces[1], down[::-1, :, 16:])
    weights = [w for layer in network.layers for w in (layer.into, layer.back)]
    for weight, gradient in zip(weights, found):
        for place in np.argsort(-np.abs(gradient).ravel())[:3]:
            at = np.unravel_index(place, weight.shape)
            weight[at] += 1e-2
            up = loss()
            weight[at] -= 2e-2
            slope = (up - loss()) / 2e-2
            weight[at] += 1e-2
            assert slope == pytest.approx(gradient[at], rel=0.05, abs=0.02)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = {r.doc_id: r for r in name_languages(docs, train(docs)).collect()}
    rows = [r for r in docs.select("doc_id", "lang").collect() if got[r.doc_id].held_out]
    assert len(got) == docs.count() and len(rows) > 150
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in rows]) > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "12 34 !", "en"), (3, "the cat " * 30, "en"), (4, "der Hund " * 30, "de"), (None, "x" * 5000, None), (3, "the cat " * 30, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = train(docs, rounds=30)
    got = sorted((r.doc_id or 0, r.lang_pred) for r in name_languages(docs, network).collect())
    assert len(got) == 6 and got[1:3] == [(1, "und"), (2, "und")] and all(0 <= r.score <= 1 for r in name_languages(docs, network).collect())
    assert name_languages(docs.limit(0), train(docs.limit(0))).collect() == []
    assert {r.lang_pred for r in name_languages(docs, train(docs.limit(0))).collect()} == {"und"}
