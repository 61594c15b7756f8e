"""Formatted conversations read back as they were, whatever they hold."""

import itertools
import re

from pyspark.sql import functions as F

from claimsmith.llm.chat import digest_conversations, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, place int"
# Made-up turns that hold the template's own control strings.
PARTS = ["", "###", "### ", "#", "\\", "\n", "</turn>", "\n</turn>\n", " : ", "é日", "### user : x"]


def made_up():
    texts = ["".join(p) for p in itertools.product(PARTS, repeat=3)] + [None, "long " * 200_000]
    roles = ["user", "assistant", "a : b", "###", "x\\", ":", "", None, "\n</turn>\n", "a\\: b"]
    return [(i // 5, i % 5, roles[i % 7 if i % 3 else i % len(roles)], t, "x", 1) for i, t in enumerate(texts)]


def by_conversation(rows):
    out = {}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(c, []).append((role or "", text or ""))
    return out


def test_turns_and_loss_texts_read_back(spark):
    rows = made_up()
    want = by_conversation(rows)
    df = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = df.withColumn("turns", read_turns(F.col("formatted"))).collect()
    assert {r.conv_id for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert [tuple(t) for t in r.turns] == want[r.conv_id]
        assert r.n_turns == len(want[r.conv_id])
        data = r.formatted.encode()
        under_mask = [data[s.start : s.end].decode() for s in r.loss_spans]
        plain = [re.sub(r"\\(\\*)(#{3,}|</turn>)", r"\1\2", t) for t in under_mask]
        assert plain == [t for role, t in want[r.conv_id] if role == "assistant"]


def test_texts_without_control_strings_stay_as_they_are(spark):
    rows = [(1, 1, "assistant", "b # \\ : c", "", 0), (1, 0, "user", "a", "", 0)]
    (r,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert r.formatted == "### user : a\n</turn>\n### assistant : b # \\ : c\n</turn>\n"


def test_order_ties_repeats_and_empty(spark):
    rows = [(1, None, "user", "z", "", 0), (1, 2, "user", "b", "", 0), (1, 2, "user", "a", "", 0), (1, 2, "user", "a", "", 0)]
    df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    (r,) = df.select(read_turns(F.col("formatted"))["text"].alias("t")).collect()
    assert r.t == ["a", "a", "b", "z"]
    assert digest_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
