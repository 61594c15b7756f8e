"""How much the sources of a language differ in their vocabulary.

A source's profile gives each kept term of its language a smoothed share.
Profiles are compared pair by pair without pairing up the sources that share a
term: in a block of terms, each source in turn scatters its terms through the
block's term-major index into one accumulator with a place for every peer.
Terms that a source lacks have its zero baseline as share; they are added up
from the baselines alone and corrected where both sources have the term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.llm.terms import count_terms

# Letters, and all characters beyond ASCII.
TERM = rb"[a-zA-Z\x80-\xff]+"
#: Entries of the term index that a task holds at once.
BLOCK = 1 << 20
_SCATTERED = 1 << 20


def _share(count: Column, total: Column, terms: Column) -> Column:
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)"))


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _accumulate(source: np.ndarray, share: np.ndarray, term: np.ndarray, base: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each source its part of the distances to all peers over a block.

    ``source`` and ``share`` hold the block's entries, ordered by ``term``,
    which counts from 0; ``base`` has the baseline of every source.  A distance
    is what both sources' rows hold for each other, added up.
    """
    starts = np.searchsorted(term, np.arange(term[-1] + 2))
    by_source = np.argsort(source, kind="stable")
    ends = np.searchsorted(source[by_source], np.arange(len(base) + 1))
    for g in np.flatnonzero(np.diff(ends)):
        own = by_source[ends[g] : ends[g + 1]]
        row = np.zeros(len(base), np.int64)
        values, times = np.unique(share[own], return_counts=True)
        step = max(1, _SCATTERED // len(base))
        for at in range(0, len(values), step):  # as if every peer lacked the terms
            row += times[at : at + step] @ _distance(values[at : at + step, None], base[None, :])
        first, last = starts[term[own]], starts[term[own] + 1]
        reach = np.cumsum(last - first)
        at = 0
        while at < len(own):  # peers that have them
            to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + _SCATTERED, "right")))
            sizes = (last - first)[at:to]
            before = np.cumsum(sizes) - sizes
            entry = np.arange(sizes.sum()) + np.repeat(first[at:to] - before, sizes)
            peer, p = source[entry], np.repeat(share[own[at:to]], sizes)
            change = -_distance(p, base[peer])
            both = peer > g  # counted in one of the two rows
            change[both] += _distance(p[both], share[entry[both]]) + _distance(base[g], base[peer[both]])
            np.add.at(row, peer, change)
            at = to
        row[g] = 0
        yield int(g), row


def _pair_distances(entries: DataFrame, bases: dict[str, np.ndarray]) -> DataFrame:
    """``lang``, ``source`` and ``peer`` (places in ``bases``) and the ``part``
    of their distance that the row of ``source`` holds."""
    names = ["lang", "source", "peer", "part"]

    def rows(block: pa.Table) -> Iterator[pa.RecordBatch]:
        new = np.ones(len(block), bool)
        for c in ("lang", "term"):
            column = block[c].combine_chunks()
            differs = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[1:] = differs if c == "lang" else new[1:] | differs
            if c == "lang":
                heads = np.flatnonzero(new)
        term = np.cumsum(new) - 1
        source, share = block["place"].to_numpy(), block["p"].to_numpy()
        for at, to in zip(heads, [*heads[1:], len(block)]):
            lang = block["lang"][int(at)].as_py()
            for g, row in _accumulate(source[at:to], share[at:to], term[at:to] - term[at], bases[lang]):
                peers = np.flatnonzero(row)
                columns = [pa.array([lang] * len(peers), pa.string()), pa.array(np.full(len(peers), g)), pa.array(peers), pa.array(row[peers])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                block = pa.Table.from_batches(held)
                last = pc.and_(pc.equal(block["term"], block["term"][-1]), pc.equal(block["lang"], block["lang"][-1]))
                cut = pc.index(last, True).as_py()  # the last term may go on in the next batch
                if cut:
                    yield from rows(block.slice(0, cut))
                held = block.slice(cut).to_batches()
        if held and sum(map(len, held)):
            yield from rows(pa.Table.from_batches(held))

    sorted_terms = entries.select("lang", "term", "place", "p").repartition("lang", "term").sortWithinPartitions("lang", "term")
    return sorted_terms.mapInArrow(run, "lang string, source long, peer long, part long")


def compare_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty and
    other columns are ignored.  Terms are runs of letters and of characters
    beyond ASCII, A-Z lower-cased.  A language keeps those in at least
    ``least_docs`` of its rows.  A group, or a language, with N occurrences of
    its V kept terms gives a term that it has c times the share
    ``1 + floor(1e9 (c + 2) / (N + 2 V))``; two shares p and q are
    ``floor((p - q)^2 / (p + q))`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the items are all other sources of the language, with the
    distance over all its kept terms.  In part ``term`` they are the
    ``top_terms`` terms that set the group most apart from its language, among
    those it uses more.  Ties are ordered by item.  A repeated row counts as
    another document.  An empty table gives an empty result.

    The sources (name and baseline) are sent to all tasks: the result has a row
    for each pair of them, so they are few.
    """
    own = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    term = Window.partitionBy("lang", "term")
    counts = count_terms(own, TERM, ("lang", "source"), ("lang",)).withColumns({
        "lang_n": F.sum("n").over(term), "docs": F.sum("n_docs").over(term), "first": F.min("source").over(term) == F.col("source"),
    })
    entries = materialize(counts.where(F.col("docs") >= least_docs).drop("n_docs", "docs"))

    langs = entries.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    groups = own.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = materialize(groups.withColumns({"place": place.cast("long"), "base": base.cast("long")}))

    bases: dict[str, np.ndarray] = {}
    for r in groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "base"))).alias("g")).toLocalIterator():
        bases[r.lang] = np.array([b.base for b in r.g], np.int64)

    shares = entries.join(groups, ["lang", "source"]).select(
        "lang", "source", "place", "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = F.expr("(p - q) * (p - q) div (p + q)")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart.alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    found = _pair_distances(shares, bases)
    both = found.unionByName(found.select("lang", F.col("peer").alias("source"), F.col("source").alias("peer"), "part"))
    found = both.groupBy("lang", F.col("source").alias("place"), F.col("peer").alias("peer_place")).agg(F.sum("part").alias("part"))
    peers = groups.select("lang", *[F.col(c).alias(f"peer_{c}") for c in ("source", "place", "base", "own_terms")])
    pairs = groups.join(peers, "lang").where("place != peer_place").join(found, ["lang", "place", "peer_place"], "left")
    # Terms that neither has; those of both were taken off twice.
    neither = F.expr("CASE WHEN terms > 0 THEN (terms - own_terms - peer_own_terms) * ((base - peer_base) * (base - peer_base) div (base + peer_base)) ELSE 0 END")
    pairs = pairs.select(
        "lang", "source", F.lit("pair").alias("part"), F.col("peer_source").alias("item"),
        (F.coalesce("part", F.lit(0)) + neither).cast("long").alias("value"),
    )
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(terms)
