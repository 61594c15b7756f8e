"""Usual forms of words against plain Python over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from claimsmith.llm.spelling import Filters, group_spellings

SCHEMA = "doc_id long, text string, term string, n int"


def made_up():
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(6, 9))) for _ in range(40)] + ["aaaaaaa", "ÿzÿzÿz", "a" * 300]
    words = Counter()
    for s in stems:
        for times in (400, 60, 9, 5, 4):
            words[s] += times
            at = rng.randrange(len(s))
            s = rng.choice([s[:at] + s[at + 1 :], s[:at] + rng.choice("abcÿ") + s[at:], s[:at] + rng.choice("abÀ") + s[at + 1 :]])
    all_words = [w.upper() if i % 7 == 0 and w.isascii() else w for i, w in enumerate(words.elements())]
    rng.shuffle(all_words)
    return [(i, rng.choice([" ", "1", "ā", "\n"]).join(all_words[i * 50 : i * 50 + 50]), "x", 1) for i in range(len(all_words) // 50 + 1)] + [(-1, None, "x", 1)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(rows):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[o], o) for o in n if one_edit(w, o)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("limit", [None, 64])
def test_matches_brute_force(spark, monkeypatch, limit):
    if limit:  # one block for each length: nearly every edit passes
        monkeypatch.setattr(Filters.__init__, "__defaults__", (limit,))
    rows = made_up()
    got = [tuple(r) for r in group_spellings(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    want = brute_force(rows)
    assert len(want) > 80 and any(w[1] and w[2] != w[1] for w in want)
    assert len(got) == len(set(got)) and set(got) == want


def test_empty(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
