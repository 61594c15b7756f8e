"""Distances between sources against plain Python over every term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from claimsmith.llm import divergence
from claimsmith.llm.divergence import compare_sources

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, place int"


def made_up():
    rng = random.Random(5)
    words = [f"w{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(60)] + ["Été", "日本", "ÀB"]
    rows = []
    for i in range(260):
        s = rng.choice(["a", "b", "c", None])
        own = words[:40] if s == "a" else words[20:]
        text = rng.choice(["-", " ", "1"]).join(rng.choices(own, k=rng.randint(0, 40))).title()
        rows.append((i, text, rng.choice(["en", "en", "fr", None]), s, 1, "x", 2))
    rows += [(900, None, "en", "silent", 1, "x", 2), (901, "only one", "xx", "a", 1, "x", 2), (902, "1", "xx", "b", 1, "x", 2)]
    return rows + rows[:30]


def brute_force(rows, least, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, i, v, k) for k, (i, v) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "_SCATTERED", block)
    rows = made_up()
    got = [tuple(r) for r in compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 10, 10)


def test_empty(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
