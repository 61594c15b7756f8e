"""Joins documents whose sets of word shingles overlap almost fully.

A document's shingles flip bits of a sketch, so shingles that two documents
share cancel out and the sketches differ in no more bits than the documents
differ in shingles.  A sketch is cut into one block more than two linked
documents of that size may differ by, so they agree in at least one block
(pigeonhole).  Documents of a size band use the same cut and are joined on
equal blocks; what passes a short sketch's bound is checked on the shingles.

Each document is joined on its rarest blocks only.  If two documents may differ
in d blocks, the first d + 1 of each, in an order that is the same for all, have
one in common.  Which shingles are common is estimated from some of the texts:
any order finds every link, a good one brings fewer documents together in vain.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize, temporary_steps
from claimsmith.operators.graph import components
from claimsmith.llm.hashing import Part, Prefixes, Words, mix, parts
from claimsmith.llm.repeats import lists

_WIDE, _SHORT = 64, 16  # words of 64 bits in the sketches that bound a difference
_CENTRES = 4  # sets of a block that all others are compared with in a turn
_CROWD = 16  # pairs that are compared inside a block in the time that one takes in a turn, which moves it
_BAND = 1.6  # largest size over smallest size in a band
_SAMPLE, _SAMPLE_CHARS = 4000, 10_000  # texts that tell common shingles, and what is read of each
_SLOTS = 1 << 22  # counters of shingles in these texts
_MARKS = 1 << 19  # rows of 64 bits that tell which hashes a table may hold
_HEAD = pa.struct([("key", pa.int64()), ("many", pa.bool_())])
_MET = pa.struct([("key", pa.int64()), ("centre", pa.int64())])


class Rule:
    """Shingles of ``words`` words; linked from ``percent`` % Jaccard similarity."""

    def __init__(self, words: int, percent: int):
        self.words, self.percent = words, percent

    def most_apart(self, size: int) -> int:
        """Shingles that only one of two linked sets holds, if the smaller
        set has ``size``: the union is at most 100/percent times as large."""
        return size * (100 - self.percent) // self.percent

    def bands(self, largest: int) -> np.ndarray:
        """The largest size of each band."""
        tops = [1]
        while tops[-1] < largest:
            tops.append(max(tops[-1] + 1, int(tops[-1] * _BAND)))
        return np.array(tops)

    def sets(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes of each text, sorted by text, and where
        each text's end.  Fewer words than a shingle make one of their own."""
        words = Words(part, lower=True)
        starts, ends = words.text_starts, words.text_ends
        prefixes, sizes = Prefixes(words.hashes), ends - starts
        counts = np.where(sizes >= self.words, sizes - self.words + 1, (sizes > 0).astype(np.int64))
        text = np.repeat(np.arange(len(sizes)), counts)
        first = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        hashes = prefixes.run(first, np.minimum(first + self.words, ends[text]))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        text, hashes = text[new], hashes[new]
        return hashes, np.searchsorted(text, np.arange(len(sizes) + 1), "left")


def _set_ids(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have the same."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
    return mix(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def _uid() -> Column:
    return F.xxhash64("doc_id", "text").alias("uid")


def may_be_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with the column ``maybe``: false if their hash in ``column`` is
    surely not in that column of ``wanted``.

    A join with few of many wide rows then shuffles hardly more than these.  The
    hashes are sent to all tasks as bits, a few megabytes however many there are.
    """
    row, bit = F.pmod(F.shiftright(column, 6), F.lit(_MARKS)), F.col(column).bitwiseAND(63).cast("int")
    marks = wanted.groupBy(row.alias("_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    found = rows.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    return found.withColumn("maybe", F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))).drop("_row", "_marks")


def common_shingles(docs: DataFrame, rule: Rule) -> np.ndarray:
    """How often shingles occur in a sample of the texts, up to 254 times, by
    the remainder of their hash; a few megabytes whatever the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array((rule.sets(part)[0] % np.uint64(_SLOTS)).astype(np.int32))], ["slot"])

    share = min(1.0, _SAMPLE / max(1, docs.count()))
    texts = docs.select(F.left("text", F.lit(_SAMPLE_CHARS)).alias("text")).sample(share, seed=1)
    counted = texts.mapInArrow(run, "slot int").groupBy("slot").agg(F.least(F.count(F.lit(1)), F.lit(254)).alias("n")).where("n > 1").toArrow()
    found = np.zeros(_SLOTS, np.uint8)
    found[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return found


def _blocks(hashes: np.ndarray, ends: np.ndarray, rule: Rule, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch blocks that each set is joined on, and their sets.

    A set takes part in its own band and in the one below if it holds linked
    sets.  It sends one block more than it may differ in from any set it can be
    linked to there: first those with a rare shingle, then those with several,
    and empty ones last.
    """
    sizes = np.diff(ends)
    tops = rule.bands(int(sizes.max(initial=1)))
    own = np.searchsorted(tops, sizes)
    lowest = np.searchsorted(tops, -(-sizes * rule.percent // 100))
    seen = common[hashes % np.uint64(_SLOTS)]
    keys, sets = [], []
    for below in range(int((own - lowest).max(initial=0)) + 1):
        taking = np.flatnonzero((own - below >= lowest) & (sizes > 0))
        band = own[taking] - below
        apart = rule.most_apart(tops[band])
        blocks = apart + 1 + (apart + 1) // 8
        first = np.cumsum(blocks) - blocks
        counts = sizes[taking]
        token = np.arange(counts.sum()) + np.repeat(ends[taking] - (np.cumsum(counts) - counts), counts)
        h = hashes[token]
        block = np.repeat(first, counts) + ((h >> np.uint64(33)).astype(np.int64) % np.repeat(blocks, counts))
        order = np.argsort(block, kind="stable")
        held = np.bincount(block, minlength=int(blocks.sum()))
        total = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(h[order])) if len(h) else np.zeros(0, np.uint64)))
        upto = np.cumsum(held)
        value = total[upto] ^ total[upto - held]
        of = np.repeat(np.arange(len(taking)), blocks)
        place = np.arange(len(of)) - first[of]
        key = mix(value ^ mix((place.astype(np.uint64) << np.uint64(8)) + band[of].astype(np.uint64) + np.uint64(1)))
        rarest = np.full(len(of), 255, np.uint64)
        if len(h):
            rarest[held > 0] = np.minimum.reduceat(seen[token][order], (upto - held)[held > 0])
        rank = (rarest << np.uint64(56)) | ((held < 2).astype(np.uint64) << np.uint64(55)) | (key >> np.uint64(9))
        # In a band below, the other set is the smaller one and no larger than the band's top.
        differ = rule.most_apart(counts) if not below else (100 - rule.percent) * (counts + tops[band]) // (100 + rule.percent)
        sent = np.lexsort((rank, of))[place <= np.minimum(differ, apart)[of]]
        keys.append(key[sent])
        sets.append(taking[of[sent]])
    return np.concatenate(keys), np.concatenate(sets)


def _sketches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The wide sketch of each set, as rows of 64-bit words."""
    n, found = np.diff(ends), [np.zeros((0, _WIDE), np.int64)]
    for at in range(0, len(n), 256):
        some = n[at : at + 256]
        own = hashes[ends[at] : ends[at + len(some)]]
        bit = (mix(own) % np.uint64(64 * _WIDE)).astype(np.int64) + np.repeat(np.arange(len(some)), some) * 64 * _WIDE
        odd = (np.bincount(bit, minlength=len(some) * 64 * _WIDE) % 2).astype(np.uint8)
        found.append(np.packbits(odd, bitorder="little").view("<i8").reshape(-1, _WIDE))
    return np.concatenate(found)


def _meetings(keys: np.ndarray, nodes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of a block key and a set in a batch, ordered by row:
    key, row, the least set with that key, whether the pair's own set is that
    one, and whether there are others."""
    order = np.lexsort((nodes, keys))
    keys, nodes, rows = keys[order], nodes[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, rows = keys[new], nodes[new], rows[new]
    head = np.ones(len(keys), bool)
    head[1:] = keys[1:] != keys[:-1]
    first, group = np.flatnonzero(head), np.cumsum(head) - 1
    many = np.diff(np.append(first, len(keys)))[group] > 1
    by_row = np.argsort(rows, kind="stable")
    return tuple(c[by_row] for c in (keys, rows, nodes[first][group], head, many))


def shingle_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per row: the size and number (``node``) of its shingle set, its sketch,
    and the block keys to join it on; stored, so texts are hashed once.

    What a batch holds more than once meets there already: only the least set
    with a key is sent to others (``heads``), the rest name it (``met``).  So a
    common block is shuffled once a batch.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, rule))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, _WIDE), np.int64)], []
            for part in parts(batch["text"]):
                hashes, ends = rule.sets(part)
                own = _set_ids(hashes, ends)
                sizes.append(np.diff(ends))
                ids.append(own)
                sketches.append(_sketches(hashes, ends))
                once = np.zeros(len(own), bool)
                once[np.unique(own, return_index=True)[1]] = True
                keys, sets = _blocks(hashes, ends, rule, common.value)
                keys, sets = keys[once[sets]], sets[once[sets]]
                found.append((keys, own[sets], sets + part.first))
            size, node, sketch = (np.concatenate(c) for c in (sizes, ids, sketches))
            keys, nodes, rows = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
            key, row, centre, head, many = _meetings(keys, nodes, rows)
            ends_of = lambda mask: np.searchsorted(row[mask], np.arange(len(batch) + 1), "left")
            whole = pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["uid"], pa.array(size), pa.array(node),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * _WIDE), pa.array(sketch.ravel())),
                    lists(ends_of(head), _HEAD, [key[head], many[head]]),
                    lists(ends_of(~head), _MET, [key[~head], centre[~head]]),
                ],
                ["doc_id", "uid", "size", "node", "sketch", "heads", "met"],
            )
            for at in range(0, len(whole), 512):
                yield whole.slice(at, 512)

    schema = "doc_id long, uid long, size long, node long, sketch array<long>, heads array<struct<key:long,many:boolean>>, met array<struct<key:long,centre:long>>"
    return materialize(docs.select("doc_id", _uid(), "text").mapInArrow(run, schema))


def shared_blocks(sets: DataFrame) -> DataFrame:
    """Sets (``node``) with a block (``key``) that another set has too, and
    the least set they meet there (``centre``)."""
    by_key = Window.partitionBy("key")
    heads = (
        sets.select("node", F.inline("heads"))
        .select("key", "node", "many", F.min("node").over(by_key).alias("centre"), F.max("node").over(by_key).alias("last"))
        .where("many or centre <> last")
    )
    columns = ["key", "node", "centre"]
    return heads.select(columns).union(sets.select("node", F.inline("met")).select(columns))


def _allows(rule: Rule, bits: Column) -> Column:
    """Whether ``a`` and ``b`` may be linked if their sketches differ in so many bits."""
    return (100 + rule.percent) * bits <= (100 - rule.percent) * (F.col("a_size") + F.col("b_size"))


def _near(rule: Rule, words: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` allow a link."""
    bits = [F.bit_count(F.get("a_sketch", F.lit(i)).bitwiseXOR(F.get("b_sketch", F.lit(i)))) for i in range(words)]
    return _allows(rule, functools.reduce(Column.__add__, bits))


def _folded(sketch: str) -> Column:
    """A wide sketch laid over itself; it still bounds the difference."""
    layers = lambda i: [F.get(sketch, F.lit(j)) for j in range(i, _WIDE, _SHORT)]
    return F.array(*[functools.reduce(Column.bitwiseXOR, layers(i)) for i in range(_SHORT)])


def check_pairs(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                sides = []
                for name in ("a", "b"):
                    # Pairs with the same text stand together; it is hashed once.
                    _, one, which = np.unique(some[name].to_numpy(), return_index=True, return_inverse=True)
                    own = []
                    for part in parts(some[f"{name}_text"].take(pa.array(one))):
                        hashes, ends = rule.sets(part)
                        own += [hashes[i:j] for i, j in zip(ends[:-1], ends[1:])]
                    sides.append([own[i] for i in which])
                linked = []
                for x, y in zip(*sides, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= rule.percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([some["a"], some["b"]], ["a", "b"]).filter(pa.array(linked))

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text"))
    return materialize(pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_text", "b_text").mapInArrow(run, "a long, b long"))


def _apart(placed: DataFrame) -> DataFrame:
    """The blocks in which components still meet, how many sets they hold
    (``n``), and how many pairs of these are in different components."""
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    keys = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.count(F.lit(1)).alias("parts"))
    return materialize(keys.where("parts > 1").select("key", "n", ((F.col("n") * F.col("n") - F.col("same")) / 2).cast("long").alias("pairs")))


def link_sets(docs: DataFrame, met: DataFrame, known: DataFrame, rule: Rule) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked to another, from
    the blocks they share (``met``) and their sizes and sketches (``known``).

    Sets that meet in a block are checked against one of them, its centre, and
    pairs within a component need no check.  In a large group of copies that
    differ in many places, a centre is linked to few, so other centres take
    turns in crowded blocks while that joins components.  Pairs of sets that
    meet and are still in different components are then checked one by one, so
    no link between components is missed.
    """
    size_fits = F.greatest("a_size", "b_size") * rule.percent <= F.least("a_size", "b_size") * 100

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs in any order, those that are similar enough."""
        pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        nodes = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node"))
        compared = may_be_in(known, "node", nodes(pairs)).where("maybe")
        sketch = lambda name: compared.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
        fits = size_fits & _near(rule, _WIDE)
        pairs = materialize(pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(fits).select("a", "b"))
        wanted = materialize(known.select("uid", "node").join(nodes(pairs).distinct(), "node"))
        texts = may_be_in(docs.select(_uid(), "text"), "uid", wanted).where("maybe").join(wanted, "uid")
        return check_pairs(pairs, materialize(texts.groupBy("node").agg(F.first("text").alias("text"))), rule)

    joined = components(linked(met.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))))
    turn, before = 0, None
    while True:
        placed = met.select("key", "node").join(joined, "node", "left")
        placed = materialize(placed.select("key", "node", F.coalesce("component", "node").alias("component")))
        open_keys = _apart(placed)
        crowded = open_keys.where(F.col("pairs") > _CROWD * _CENTRES * F.col("n")).select("key", "pairs")
        pairs = crowded.agg(F.sum("pairs")).first()[0] or 0
        if not pairs or before is not None and pairs > 0.8 * before:
            break
        turn, before = turn + 1, pairs
        inside = placed.join(crowded.select("key"), "key")
        draws = [F.min_by(F.struct("node", "component"), F.xxhash64(F.lit(turn * _CENTRES + i), "node")) for i in range(_CENTRES)]
        centres = inside.groupBy("key").agg(F.array_distinct(F.array(*draws)).alias("centres"))
        centres = materialize(centres.select("key", F.explode("centres").alias("centre")))
        tries = placed.join(centres, "key").where("component <> centre.component").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        joined = components(joined.select("node", "component").union(linked(tries)))
    placed = placed.join(open_keys.select("key"), "key", "left_semi")

    # A short sketch says nothing about a large set, whose bits are evenly mixed.
    # Pairs of large sets get a join of their own: the loop over wide sketches
    # keeps Spark from compiling the join that has it in its condition.
    size = F.col("size") > 32 * _SHORT
    columns = known.select("node", "size", size.alias("large"), _folded("sketch").alias("sketch"), F.when(size, F.col("sketch")).alias("wide"))
    rest = materialize(placed.join(columns, "node"))
    met_again = (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component")) & size_fits & _near(rule, _SHORT)
    differing = F.aggregate(F.zip_with("a_wide", "b_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)

    def meeting(rows: DataFrame, fits: Column, names: list[str]) -> DataFrame:
        side = lambda name: rows.select("key", *[F.col(c).alias(f"{name}_{c}") for c in names])
        return side("a").join(side("b"), "key").where(met_again & fits).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))

    names = ["node", "component", "size", "sketch"]
    last = meeting(rest, ~(F.col("a_large") & F.col("b_large")), [*names, "large"])
    last = last.union(meeting(rest.where("large"), _allows(rule, differing), [*names, "wide"]))
    return components(joined.select("node", "component").union(linked(last)))


def _placed_rows(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per row its ``doc_id``, ``uid``, set ``size`` and ``component``; what is
    stored on the way goes as soon as it has been used."""
    spark = docs.sparkSession
    with temporary_steps(spark) as keep:
        with temporary_steps(spark) as keep_for_links:
            sets = shingle_sets(docs, rule)
            rows = keep_for_links(sets.select("doc_id", "uid", "size", "node"))
            sets = sets.where("size > 0")
            met = keep_for_links(shared_blocks(sets))
            known = sets.join(met.select("node").distinct(), "node", "left_semi")
            known = known.groupBy("node").agg(F.min(F.struct("uid", "size", "sketch")).alias("s"))
            known = keep_for_links(known.select("node", "s.*"))
        joined = link_sets(docs, met, known, rule)
        return keep(rows.join(joined, "node", "left").select("doc_id", "uid", "size", F.coalesce("component", "node").alias("component")))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that every document belongs to.

    Texts are lower-cased (A to Z) and cut at ASCII white space.  Two documents
    are linked if ``percent`` % or more of their distinct shingles of ``words``
    words are common to both; shorter texts count as one shingle.

    Returns for each row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) its ``n_shingles`` and ``component_id``, the least doc_id that
    links lead to, itself included.  A null or blank text has no shingles and
    no links; rows with a null doc_id take part but never name a group.  An
    empty table gives an empty result.
    """
    rows = _placed_rows(docs, Rule(words, percent))
    # Stored, so that the join below is a plain one, whose hot groups Spark splits.
    names = materialize(rows.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("name")))
    named = rows.join(names, "component", "left")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("name"))
    return named.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group one row stays, that with
    the least doc_id; rows without a doc_id come last, and of rows that share
    doc_id and text any one may stay.  Texts without words are in no group and
    stay.  Other columns are kept and may have any name; an empty table gives
    an empty one.

    Rows are told apart by a hash of doc_id and text, so no copy of the
    documents is stored.
    """
    rows = _placed_rows(docs, Rule(words, percent)).where("size > 0")
    rows = materialize(rows.groupBy("component", "doc_id", "uid").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "uid", "n"))
    kept = materialize(rows.groupBy("component").agg(first.alias("row")).select("row.uid", "row.n"))
    repeated = kept.where("n > 1").select("uid")
    gone = materialize(rows.select("uid").join(kept, "uid", "left_anti").union(repeated))
    keyed = may_be_in(docs.select(_uid(), F.struct("*").alias("doc")), "uid", gone)
    unsure = keyed.where("maybe")
    single = keyed.where("NOT maybe").union(unsure.join(gone, "uid", "left_anti"))
    one_of_many = unsure.join(repeated, "uid", "left_semi").dropDuplicates(["uid"])
    return single.union(one_of_many).select("doc.*")
