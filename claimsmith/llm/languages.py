"""Names the language of texts with a small recurrent network over bytes.

Two gated recurrent layers read each word's bytes, one from either end, and
label every byte with a chance for each language; a text gets the mean over all
its bytes.  A task reads equal words once.  The network is trained with numpy by
backpropagation through time on a bounded sample of documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 24  # bytes read in one go; longer words are cut
_HIDDEN = 16
_REMEMBERED = 200_000  # words whose chances a task holds before it starts anew


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Layer:
    """A gated recurrent layer; byte 0 stands for the end of a shorter word."""

    def __init__(self, rng: np.random.Generator):
        self.into = (rng.standard_normal((256, 3 * _HIDDEN)) * 0.3).astype(np.float32)
        self.back = (rng.standard_normal((_HIDDEN, 3 * _HIDDEN)) * 0.3).astype(np.float32)

    def read(self, words: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of the words (one a row), and what the
        gates did, for ``learn``.  A word's end clears nothing, it only waits."""
        h = np.zeros((len(words), _HIDDEN), np.float32)
        states, trace = np.empty((words.shape[1], len(words), _HIDDEN), np.float32), []
        for t in range(words.shape[1]):
            x, own = self.into[words[:, t]], h @ self.back
            z, r = _sigmoid(x[:, :_HIDDEN] + own[:, :_HIDDEN]), _sigmoid(x[:, _HIDDEN : 2 * _HIDDEN] + own[:, _HIDDEN : 2 * _HIDDEN])
            new = np.tanh(x[:, 2 * _HIDDEN :] + r * own[:, 2 * _HIDDEN :])
            z = z * (words[:, t] > 0)[:, None]
            trace.append((h, z, r, new, own[:, 2 * _HIDDEN :]))
            h = h + z * (new - h)
            states[t] = h
        return states, trace

    def learn(self, words: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights from the errors of all states."""
        into, back = np.zeros_like(self.into), np.zeros_like(self.back)
        later = np.zeros((len(words), _HIDDEN), np.float32)
        inputs = np.empty((words.shape[1], len(words), 3 * _HIDDEN), np.float32)
        for t in reversed(range(words.shape[1])):
            h, z, r, new, own = trace[t]
            d = errors[t] + later
            d_new = d * z * (1 - new * new)
            live = (words[:, t] > 0)[:, None]
            d_z = d * (new - h) * z * (1 - z) * live
            d_r = d_new * own * r * (1 - r)
            inputs[t] = np.concatenate((d_z, d_r, d_new), 1)
            gates = np.concatenate((d_z, d_r, d_new * r), 1)
            back += h.T @ gates
            later = d * (1 - z) + gates @ self.back.T
        order = np.argsort(words.T, axis=None, kind="stable")
        values, first = np.unique(words.T.ravel()[order], return_index=True)
        into[values] = np.add.reduceat(inputs.reshape(-1, 3 * _HIDDEN)[order], first, axis=0)
        return [into, back]


class Network:
    def __init__(self, languages: list[str], seed: int):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(rng), Layer(rng)]
        self.out = (rng.standard_normal((2 * _HIDDEN + 1, len(languages))) * 0.1).astype(np.float32)

    def _label(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Chances for each byte: steps x words x languages."""
        ahead, one = self.layers[0].read(words)
        behind, two = self.layers[1].read(words[:, ::-1])
        both = np.concatenate((ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)), 2)
        scores = both @ self.out
        chances = np.exp(scores - scores.max(axis=2, keepdims=True))
        chances /= chances.sum(axis=2, keepdims=True)
        return chances, both, [one, two]

    def chances(self, words: np.ndarray) -> np.ndarray:
        """Per word, the sum of its bytes' chances for each language.  Words of
        like length are read together, no further than the longest of them."""
        sums, lengths = np.zeros((len(words), len(self.languages)), np.float32), (words > 0).sum(axis=1)
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(words), 4096):
            some = order[at : at + 4096]
            own = words[some, : lengths[some[-1]]]
            sums[some] = (self._label(own)[0] * (own.T > 0)[:, :, None]).sum(axis=0)
        return sums

    def fit(self, words: np.ndarray, labels: np.ndarray, rounds: int, seed: int, batch: int = 512) -> None:
        """Adam on the mean cross-entropy of all bytes."""
        rng = np.random.default_rng(seed)
        weights = [w for layer in self.layers for w in (layer.into, layer.back)] + [self.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, rounds + 1):
            some = rng.integers(0, len(words), batch)
            own, label = words[some], labels[some]
            chances, both, traces = self._label(own)
            live = (own.T > 0)[:, :, None]
            error = (chances - np.eye(len(self.languages), dtype=np.float32)[label]) * live / live.sum()
            down = error @ self.out[:-1].T
            gradients = self.layers[0].learn(own, traces[0], down[:, :, :_HIDDEN])
            gradients += self.layers[1].learn(own[:, ::-1], traces[1], down[::-1, :, _HIDDEN:])
            gradients.append(np.einsum("twi,twc->ic", both, error))
            rate = 0.01 * min(1.0, 2 * (1 - (step - 1) / rounds))
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def _pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, the longer ones cut, and each row's word."""
    cut = [(w[at : at + _STEPS], i) for i, w in enumerate(words) for at in range(0, len(w), _STEPS)]
    rows = np.array([c for c, _ in cut], f"S{_STEPS}").view(np.uint8).reshape(-1, _STEPS)
    return rows, np.array([i for _, i in cut], np.int64)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, documents: int = 400, words: int = 60, rounds: int = 500, seed: int = 1) -> Network:
    """Learns from up to ``documents`` labelled documents of each language and
    ``words`` words spread over each of them; held-out documents and those
    without a doc_id are not looked at."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~_held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents).select("doc_id").distinct()
    every = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    spread = F.expr(f"filter(words, (w, i) -> i % greatest(1, size(words) div {words}) = 0)")
    sampled = usable.join(F.broadcast(chosen), "doc_id").select("lang", every.alias("words")).select("lang", F.slice(spread, 1, words).alias("words"))
    rows = sorted((r.lang, tuple(w[:200] for w in r.words or ())) for r in sampled.collect())
    languages = sorted({lang for lang, _ in rows})
    network = Network(languages, seed)
    found, of = _pieces([w.encode() for _, own in rows for w in own])
    labels = np.array([languages.index(lang) for lang, own in rows for _ in own], np.int64)[of] if len(of) else of
    if len(languages) > 1 and len(found):
        # Every language weighs the same, however many documents have it.
        places = [np.flatnonzero(labels == i) for i in range(len(languages))]
        even = np.concatenate([np.resize(p, max(map(len, places))) for p in places if len(p)])
        network.fit(found[even], labels[even], rounds, seed)
    return network


def name_languages(docs: DataFrame, network: Network) -> DataFrame:
    """The language of every whole text.

    Returns for each row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) ``held_out``, ``lang_pred`` and its ``score``, the mean chance
    over all bytes.  A text that is null or has no letter is ``und`` with score
    0, as is every text if the network knows no language.  An empty table gives
    an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        sums = np.zeros((0, max(1, len(network.languages))))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                if len(numbers) > _REMEMBERED:
                    numbers, sums = {}, sums[:0]
                known = len(numbers)
                some = batch.slice(at, 1024)
                letters = some["letters"].to_numpy(zero_copy_only=False).astype(bool) & bool(network.languages)
                texts = [t.encode().split() if t and l else [] for t, l in zip(some["text"].to_pylist(), letters.tolist())]
                at_word = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
                rows, of = _pieces(list(itertools.islice(numbers, known, None)))
                sums = np.concatenate((sums, np.zeros((len(numbers) - known, sums.shape[1]))))
                if len(rows):
                    np.add.at(sums, known + of, network.chances(rows))
                total = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums[at_word], axis=0)))
                ends = np.cumsum([0] + [len(words) for words in texts])
                own = total[ends[1:]] - total[ends[:-1]]
                share = own.max(axis=1) / np.maximum(own.sum(axis=1), 1e-9)
                best = pa.array(network.languages + ["und"]).take(pa.array(np.where(letters, own.argmax(axis=1), len(network.languages))))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["held_out"], best, pc.cast(pa.array(np.where(letters, np.clip(share, 0, 1), 0.0)), pa.float64())],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", _held_out().alias("held_out"), "text", letters.alias("letters"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
