"""Mixes documents so that each source gets a target share of the words.

Words are counted per source.  Targets follow from the weights of the sources;
a source whose target would pass a multiple of its size stops there, and the
excess goes to the others.  Each document is then emitted as often as its
source's rate says: its whole part always, its fraction as a chance that is
drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.operators.numbering import number_rows

WEIGHTS = (3, 1, 2)


def _size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def set_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source (``source``, ``source_size``) its ``target`` in words.

    Sources in order of their names, null last, take ``weights`` in turn.
    Together they get ``share`` of all words, in proportion to their weights,
    but none gets over ``most`` times its size; what that leaves over is dealt
    out again until no source is above.  Each round asks for two sums.
    """
    ordered = sizes.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    sources = materialize(number_rows(ordered, "place").withColumn("weight", weight).withColumn("top", F.col("source_size") * most))
    level, total = 0.0, share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("top") <= F.col("weight") * level
        capped, open_weight = sources.agg(F.sum(F.when(full, F.col("top")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        higher = (total - capped) / open_weight
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least("top", F.col("weight") * level).alias("target"))


def _copies(seed: int) -> Column:
    """The whole part of the rate, and one more with the chance of the rest."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def _with_target(rows: DataFrame, targets: DataFrame) -> DataFrame:
    own = targets.withColumnRenamed("source", "_source")
    return rows.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def plan_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many words the mix takes from every document.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``, ``source``;
    other columns are ignored) with its ``size`` in words, its source's
    ``source_size`` and ``target``, its ``copies`` and the words ``taken``.
    A null text has size 0; null is a source of its own; repeated rows are
    drawn alike; an empty table gives an empty result.
    """
    rows = materialize(docs.select("doc_id", "source", _size(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")))
    targets = set_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    return (
        _with_target(rows, targets)
        .withColumn("copies", _copies(seed))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the
    columns of ``docs``, which may have any name.

    A null text has size 0 and follows its source's rate; null is a source of
    its own; repeated rows are drawn alike; an empty table gives an empty one.
    """
    targets = set_targets(docs.select("source", _size(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size")))
    rows = docs.select("source", F.xxhash64("doc_id", "text").alias("draw"), F.struct("*").alias("doc"))
    drawn = _with_target(rows, targets).withColumn("copies", _copies(seed)).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
