"""Groups of near duplicates and components against brute force."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from claimsmith.llm import near_duplicates
from claimsmith.operators.graph import components
from claimsmith.llm.near_duplicates import Rule, _blocks, group_near_duplicates, keep_one_of_each, may_be_in


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, rng.randint(101, 400)) for _ in range(200)]
    links += [(rng.randint(500, 900), rng.randint(500, 900)) for _ in range(250)] + [(7, 7), (950, 950)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(groups(nodes, [x for x in links if x[0] != x[1]]).items())
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []


def shingles(text, words):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = lower.encode().split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


@pytest.mark.parametrize("words,percent,seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_same_as_brute_force(spark, words, percent, seed):
    """Chains of edits, copies, shared passages, and texts of all lengths."""
    rng = random.Random(seed)
    draw = lambda n: [f"W{rng.randrange(3000 if words > 1 else 60)}" for _ in range(n)]
    passage = draw(40)
    texts = [None, "", " \n", "One", "one", "two words", "É a b c d e f", "é a b c d e f"]
    for _ in range(70):
        text = draw(rng.choice([3, 8, 12, 20, 40, 90, 200]))
        if rng.random() < 0.3:
            text += passage
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 1, 4])):
            for _ in range(rng.randint(0, 1 + len(text) // 60)):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 2)] = draw(rng.randint(0, 2))
            texts.append("\n".join(text).upper())
    ids = rng.sample(range(10_000), len(texts))
    sets = {i: shingles(t, words) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(ids, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, node string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}
    assert {r.doc_id for r in keep_one_of_each(docs, words, percent).collect()} == set(want.values())


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text + " "), (None, None), (1, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 5), (1, 1), (5, 5), (5, 5), (7, 5)]
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    """Also of rows that share a doc_id or have none; another text with the
    doc_id of a near copy stays."""
    text, other = "a b c d e f g", "h i j k l m n"
    rows = [(5, text), (5, text), (None, text), (7, text + " "), (None, None), (1, None), (9, other), (9, text), (None, "o p q"), (None, "o p q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = sorted(map(tuple, keep_one_of_each(docs).collect()), key=str)
    assert left == sorted([(5, text), (None, None), (1, None), (9, other), (None, "o p q")], key=str)


def test_few_pairs_of_a_large_loose_group_are_checked(spark, monkeypatch):
    """Copies with many edits: each is linked to some of the others only."""
    from claimsmith.llm import near_duplicates

    rng = random.Random(4)
    base = [f"w{i}" for i in range(140)]
    texts = []
    for _ in range(500):
        own = list(base)
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            own[rng.randrange(140)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    sets = [shingles(t, 4) for t in texts]
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    want = groups(range(500), [(a, b) for a in range(500) for b in range(a) if similar(a, b)])
    checked, check = [], near_duplicates.check_pairs
    monkeypatch.setattr(near_duplicates, "check_pairs", lambda pairs, *a: checked.append(pairs.count()) or check(pairs, *a))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs, 4, 85).collect()}
    assert got == want
    assert sum(checked) < 30 * 500, checked


def test_steps_go_when_used(spark):
    """Only what tells the rows to keep stays stored, not sketches and blocks."""
    from claimsmith.config import shared_dir

    steps = Path(shared_dir(spark).removeprefix("file:")) / "claimsmith-steps"
    before = set(steps.glob("*"))
    docs = spark.createDataFrame([(i, f"a b c d e f g {i % 3}") for i in range(9)], "doc_id long, text string")
    left = keep_one_of_each(docs, 1, 80)
    stored = [spark.read.parquet(str(p)).columns for p in set(steps.glob("*")) - before]
    assert len(stored) <= 4 and not any({"text", "sketch", "key"} & set(names) for names in stored)
    assert left.count() == 3


def test_sets_meet_in_rare_blocks():
    """A set of 100 shingles may differ in 25 from a linked one, so 26 blocks
    are enough in its band; those with nothing but common shingles come last."""
    rule, rng = Rule(5, 80), np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 20, np.uint64), rng.integers(0, 2**63, (2, 80), np.uint64)
    common = np.zeros(1 << 22, np.uint8)
    common[shared % np.uint64(1 << 22)] = 200
    hashes = np.concatenate([np.sort(np.concatenate((shared, o))) for o in own])
    keys, sets = _blocks(hashes, np.array([0, 100, 200]), rule, common)
    assert np.bincount(sets).max() <= 2 * 26
    assert not set(keys[sets == 0]) & set(keys[sets == 1])


def test_only_crowded_blocks_take_turns(spark, monkeypatch):
    """Small groups of loose copies are compared where they meet: components
    are searched before and after that, and not for turns of other centres."""
    rng, searches = random.Random(5), []
    monkeypatch.setattr(near_duplicates, "components", lambda links: searches.append(1) or components(links))
    rows = []
    for group in range(4):
        words = [f"w{group}x{i}" for i in range(200)]
        for copy in range(20):
            own = list(words)
            for i in rng.sample(range(200), 12):
                own[i] = f"v{group}x{copy}x{i}"
            rows.append((len(rows), " ".join(own)))
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(r.component_id for r in got) == list(range(80))
    assert len(searches) == 2


def test_only_rows_that_may_match_are_left_to_join(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS uid")
    wanted = rows.where("id % 100 = 0").select("uid")
    found = may_be_in(rows, "uid", wanted)
    assert found.columns == ["id", "uid", "maybe"]
    assert found.count() == 20_000
    ids = {r.id for r in found.where("maybe").select("id").collect()}
    assert ids >= set(range(0, 20_000, 100))
    assert len(ids) < 250
    assert not may_be_in(rows, "uid", wanted.limit(0)).where("maybe").count()


def test_rows_of_no_group_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2 if i < 4 else i}x{j}" for j in range(30))) for i in range(40)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each(docs.coalesce(1)).withColumn("part", spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in kept) == [0, 2, *range(4, 40)]
    # They stay in the one partition that they were in.
    assert len({r.part for r in kept if r.doc_id >= 4}) == 1
