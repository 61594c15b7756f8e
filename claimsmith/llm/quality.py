"""Quality rules for documents, with a verdict on the hosts they come from.

Every document is measured by rules on its own text.  The share of a host's
documents that fail is drawn towards the rate of all hosts by a beta prior
fitted to them, so a host with few documents isn't judged by chance.  Hosts
whose shrunken rate is too high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Works ``value`` out once for all its uses in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words in windows of eight that occur twice or more in the text."""
    size = F.lit(_WINDOW)

    def windows(hashes: Column) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.size(hashes) - size + 1), lambda i: F.xxhash64(F.slice(hashes, i, size)))
        return F.when(F.size(hashes) >= size, every).otherwise(F.array().cast("array<bigint>"))

    def places(grams: Column) -> Column:
        """Where the repeated windows start, in order."""
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return _let(
            ordered,
            lambda all_: F.sort_array(
                F.transform(
                    F.filter(
                        all_,
                        lambda x, i: F.coalesce(x["g"] == F.get(all_, i - 1)["g"], F.lit(False))
                        | F.coalesce(x["g"] == F.get(all_, i + 1)["g"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        """Each window adds the words up to the next one's start, eight at most."""
        added = F.transform(starts, lambda s, j: F.least(size, F.coalesce(F.get(starts, j + 1) - s, size)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)

    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: _let(
            windows(hashes),
            lambda grams: F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
                _let(places(grams), covered)
            ),
        ),
    )


def measure(text: Column) -> Column:
    """A struct of counts over the whole text, and whether it fails the rules.

    ``base_failed`` holds for under 20 words, or over 30% of the words in
    repeated windows.  ``failed`` adds: a symbol for every tenth word, a third
    of the lines repeated, or shouting in every fifth word.
    """
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        _let(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).cast("long").alias("n"), _repeat_words(words).alias("repeats")),
        ).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("symbols"),
        _let(
            with_word,
            lambda lines: F.struct(
                F.size(lines).cast("long").alias("n"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("repeats"),
            ),
        ).alias("lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2}\p{Lu}*")).alias("shouts"),
    )

    def judge(c: Column) -> Column:
        n = c["words"]["n"]
        base = (n < 20) | (100 * c["words"]["repeats"] > 30 * n)
        more = (10 * c["symbols"] > n) | (3 * c["lines"]["repeats"] > c["lines"]["n"]) | (5 * c["shouts"] > n)
        return F.struct(
            n.alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["symbols"].alias("n_symbols"),
            c["lines"]["repeats"].alias("n_dup_lines"),
            c["words"]["repeats"].alias("n_repeat_words"),
            base.alias("base_failed"),
            (base | more).alias("failed"),
        )

    return _let(counts, judge)


def judge_hosts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per host (``host``, null being one): documents, failures, shrunken
    failure rate, and whether it is ``trusted``.

    The beta prior has the mean and the spread (by the method of moments) of
    the hosts' own rates; it weighs as much as one to 1,000 documents.
    """
    hosts = materialize(measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed")))
    rate = F.col("n_failed") / F.col("n")
    overall = hosts.agg(
        (F.sum("n_failed") / F.sum("n")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    )
    between = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-12))
    weight = F.least(F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0)), F.lit(1000.0))
    shrunken = (F.col("n_failed") + F.col("mean") * weight) / (F.col("n") + weight)
    return hosts.crossJoin(F.broadcast(overall)).select("host", "n", "n_failed", shrunken.alias("host_rate")).withColumn(
        "trusted", F.col("host_rate") <= max_rate
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of every document and whether to keep it.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``, ``source``;
    other columns are ignored).  A null text has no words and fails; rows
    without a source form a host of their own; an empty table gives an empty
    result.
    """
    measured = materialize(
        docs.select("doc_id", F.col("source").alias("host"), measure(F.col("text")).alias("m")).select("doc_id", "host", "m.*")
    )
    hosts = judge_hosts(measured).select(F.col("host").alias("own_host"), "host_rate", "trusted")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("own_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & F.col("trusted")).alias("kept"), "host_rate",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules and come from trusted hosts, with
    all their columns.  Texts are measured twice rather than moved.

    A null or blank text fails, so its row goes; rows without a source form a
    host of their own; repeated rows stay or go together; an empty table gives
    an empty one; other columns may have any name.  Texts are measured whole,
    however long.
    """
    failed = measure(F.col("text"))["failed"]
    hosts = judge_hosts(docs.select(F.col("source").alias("host"), failed.alias("failed")))
    bad = hosts.where(~F.col("trusted")).select(F.col("host").alias("bad_host"))
    good = docs.where(~failed).select(F.col("source").alias("host"), F.struct("*").alias("doc"))
    return good.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left_anti").select("doc.*")
