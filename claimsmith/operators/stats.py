"""Aggregation helpers that stay bounded on skewed, very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group_cols, value_col: str, probs, names) -> DataFrame:
    """Exact, linearly interpolated percentiles per group (of all rows, as one
    row, without ``group_cols``); a group's values never meet in one task.

    Rows are counted per value.  A histogram of a few thousand ranges, each
    0.4% wide, tells from exact counts which ranges hold the wanted ranks, and
    only the values in those are put in order.
    """
    g, v = list(group_cols), value_col
    as_double = F.col(v).cast("double")
    # The logarithm never decreases, so ranges don't overlap.
    piece = F.floor(F.signum(as_double) * F.log1p(F.abs(as_double)) * 256)
    counted = df.where(F.col(v).isNotNull()).groupBy(*g, v).agg(F.count(F.lit(1)).alias("_f")).withColumn("_b", piece)
    in_order = Window.partitionBy(*g).orderBy("_b")
    histogram = counted.groupBy(*g, "_b").agg(F.sum("_f").alias("_bn")).withColumns({
        "_start": F.sum("_bn").over(in_order) - F.col("_bn"), "_n": F.sum("_bn").over(Window.partitionBy(*g)),
    })
    # Two 0-based ranks per percentile: floor and ceiling of (n - 1) p.
    ranks = []
    for k, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        for up in (0, 1):
            rank = F.least(F.floor(h) + up, F.col("_n") - 1).cast("bigint")
            ranks.append(F.struct(F.lit(k).alias("k"), F.lit(up).alias("up"), rank.alias("rank"), (h - F.floor(h)).alias("part")))

    def within(start, size):
        return lambda r: (r["rank"] >= start) & (r["rank"] < start + size)

    held = histogram.withColumn("_ranks", F.filter(F.array(*ranks), within(F.col("_start"), F.col("_bn"))))
    held = held.where(F.size("_ranks") > 0).select(*g, "_b", "_start", "_ranks")
    inside = counted.join(held, [*g, "_b"]).withColumn(
        "_at", F.col("_start") + F.sum("_f").over(Window.partitionBy(*g, "_b").orderBy(v)) - F.col("_f")
    )
    hits = inside.select(*g, as_double.alias("_v"), F.explode(F.filter("_ranks", within(F.col("_at"), F.col("_f")))).alias("_r"))
    low, high, part = [], [], []
    for k in range(len(names)):
        low.append(F.max(F.when((F.col("_r.k") == k) & (F.col("_r.up") == 0), F.col("_v"))))
        high.append(F.max(F.when((F.col("_r.k") == k) & (F.col("_r.up") == 1), F.col("_v"))))
        part.append(F.max(F.when(F.col("_r.k") == k, F.col("_r.part"))))
    return hits.groupBy(*g).agg(*[(a + f * (z - a)).alias(n) for a, z, f, n in zip(low, high, part, names)])


def sum_decimal(c) -> F.Column:
    """Exact decimal sum widened to decimal(38,2)."""
    return F.sum(c).cast("decimal(38,2)")


def pick_best_record(df: DataFrame, keys, preferences, columns=None) -> DataFrame:
    """One whole row per key: the row that sorts first by ``preferences``
    (Columns, ascending; end them with unique columns for a stable choice).

    This is a ``min_by`` aggregation, so each task reduces its share of a key
    before the shuffle and a key holding a large share of the rows never
    gathers them in one place.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    pref = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preferences)])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*columns), pref).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
