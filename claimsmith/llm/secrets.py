"""Finds credentials in documents and tells live ones from copied examples.

Patterns find candidates in each text.  How many owners hold a value, counted
over the whole corpus, separates an example that many have copied from a
credential that belongs to one of them.  Owners that hold it in the same
surroundings have copied a passage, not the value, and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the value, least length of the value.
_KINDS = [
    ("assign", _ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
    ("mixed", "[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
_NEAR = 30  # characters on either side that tell whether a passage was copied
_SPAN = "struct<start:int,end:int,kind:int,value:bigint>"


def _matches(text: Column, kind: int) -> Column:
    """Spans of a pattern's matches in code points, from the lengths of the
    matches and of the pieces between them."""
    _, pattern, group, least = _KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value"))
        valid = F.length(x["value"]) >= least
        if _KINDS[kind][0] == "mixed":
            valid &= x["value"].rlike("[0-9]") & x["value"].rlike("[a-z]") & x["value"].rlike("[A-Z]")
        spans = F.when(valid, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(zipped, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidates(text: Column) -> Column:
    """All candidate spans of a text: the firm kinds, then mixed strings of
    digits and letters in either case that lie outside them."""
    text = F.coalesce(text, F.lit(""))
    firm = F.concat(*[_matches(text, k) for k in range(3)])
    both = F.array(F.struct(firm.alias("firm"), _matches(text, 3).alias("mixed")))

    def join(x: Column) -> Column:
        outside = F.filter(x["mixed"], lambda m: ~F.exists(x["firm"], lambda f: (f["start"] < m["end"]) & (m["start"] < f["end"])))
        return F.sort_array(F.concat(x["firm"], outside))

    return F.get(F.transform(both, join), F.lit(0))


def _placed(text: Column, spans: Column) -> Column:
    """The spans with a hash of what stands before and after each."""

    def place(s: Column) -> Column:
        size = F.least(s["start"], F.lit(_NEAR))
        before = F.xxhash64(F.substring(text, s["start"] - size + 1, size))
        after = F.xxhash64(F.substring(text, s["end"] + 1, F.lit(_NEAR)))
        return F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "value")], before.alias("before"), after.alias("after"))

    return F.transform(spans, place)


def count_owners(spans: DataFrame) -> DataFrame:
    """How many owners hold each value (``value``, ``owners``), and how many
    do so on their own (``apart``): those with the same text before or after
    it count as one."""
    sides = F.array(*[F.struct(F.lit(i).alias("side"), c.alias("near")) for i, c in enumerate((F.xxhash64("owner"), F.col("before"), F.col("after")))])
    held = spans.select("value", F.xxhash64("owner").alias("owner"), F.inline(sides))
    first = held.groupBy("value", "side", "near").agg(F.min("owner").alias("owner")).select("value", "side", "owner").distinct()
    counts = first.groupBy("value", "side").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("value").agg(F.max(F.when(F.col("side") == 0, F.col("n"))).alias("owners"), F.min("n").alias("apart"))


def _judged(found: DataFrame, sources: DataFrame, max_owners: int) -> DataFrame:
    """Per ``row``, its spans with whether each is ``live``; ``sources`` holds
    the source of every document."""
    spans = found.where(F.size("spans") > 0).select("row", "owner", F.inline("spans"))
    total = sources.distinct().agg(F.count(F.lit(1)).alias("sources"))
    few = F.greatest(F.lit(max_owners), F.floor(F.col("sources") / 10))
    live = (F.col("owners") <= few) | ((F.col("apart") <= few) & (2 * F.col("owners") <= F.col("sources")))
    owners = count_owners(spans).crossJoin(total).select("value", live.alias("live"))
    return spans.join(owners, "value").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in _KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, max_owners: int = 2) -> DataFrame:
    """The credentials in every document.

    ``spans`` lists them as kind:start:end in code points: assignments to a
    secret's name, access keys and hexadecimal strings wherever they occur,
    and other mixed strings if they are live.  ``n_live`` counts the live
    spans, ``n_example`` the rest.

    A value is live if at most ``max_owners`` sources, or a tenth of all if
    that is more, hold it on their own.  Sources that share the passage around
    it count once, unless more than half of all sources hold the value.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``, ``source``;
    other columns are ignored).  A null text is empty; a null source is an
    owner like any other; an empty table gives an empty result.
    """
    found = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").alias("owner"), _placed(F.col("text"), candidates(F.col("text"))).alias("spans"))
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return (
        found.select("row", "doc_id")
        .join(_judged(found, found.select("owner"), max_owners), "row", "left")
        .select("doc_id", F.filter(spans, lambda s: (s["kind"] < 3) | s["live"]).alias("spans"))
        .select(
            "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
            F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
            F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"), F.size(F.filter("spans", lambda s: ~s["live"])).alias("n_example"),
        )
    )


def redact_secrets(docs: DataFrame, max_owners: int = 2, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every live credential replaced by ``mask``; examples that
    many sources hold stay (see ``find_secrets``).  Only texts with a candidate are moved.

    A null text stays null; a null source is an owner like any other; repeated
    rows are masked alike; an empty table gives an empty one; other columns are
    kept and may have any name.
    """
    named = docs.select(F.struct("*").alias("doc"), candidates(F.col("text")).alias("spans"))
    text, source = F.col("doc.text"), F.col("doc.source")
    holding = named.where(F.size("spans") > 0).select(F.xxhash64("doc.doc_id", text, source).alias("row"), "doc", "spans")
    found = materialize(holding.select("row", source.alias("owner"), _placed(text, F.col("spans")).alias("spans")).dropDuplicates(["row"]))
    live = _judged(found, docs.select("source"), max_owners).select("row", F.filter("spans", lambda s: s["live"]).alias("live"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        masked = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), masked.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    masked = holding.select("row", "doc").join(live, "row").select(F.col("doc").withField("text", F.aggregate("live", start, cut, rest)).alias("doc"))
    return named.where(F.size("spans") == 0).select("doc").union(masked).select("doc.*")
