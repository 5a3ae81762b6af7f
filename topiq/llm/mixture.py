"""Mixing documents of several sources to target weights.

Documents of a source lie in a random but repeatable order. A source takes
them from the start until its budget of words is used up, over and over if
the budget is larger than the source. Positions come from prefix sums: over
slices of the order within a source, then over documents within a slice, so
no task sees more than a slice of the largest source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a slice, on average.
SLICE_ROWS = 5_000
#: Times that a source may be repeated.
MAX_EPOCHS = 3
#: Words for budgets: runs of anything but ASCII white space.
_TOKEN = r"[^\x20\x09-\x0D]+"


def token_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0)).cast("bigint")


def budgets(sizes: Sequence[int], weights: Sequence[float], total: float | None = None, max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Words to take from each source: shares of ``total`` (all words, unless given) by weight.

    No source gives more than ``max_epochs`` times its size; what is above is
    shared out among the others by weight, until no source is above.
    """
    left = float(sum(sizes) if total is None else total)
    made = [0.0] * len(sizes)
    free = [k for k in range(len(sizes)) if weights[k] > 0]
    while free:
        rate = left / sum(weights[k] for k in free)
        full = [k for k in free if weights[k] * rate >= max_epochs * sizes[k]]
        for k in full or free:
            made[k] = float(max_epochs * sizes[k]) if full else weights[k] * rate
            left -= made[k] if full else 0
        free = [k for k in free if k not in full] if full else []
    return made


def mix_sources(docs: DataFrame, weigh: Callable[[list], Sequence[float]], key: str = "doc_id", text: str = "text", source: str = "source",
                max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``(<key>, source, size, source_size, target, taken)``, one row per row of ``docs``.

    ``weigh`` gets the sources, ascending by code point with null last, and
    gives their weights. ``size`` counts the words of a text (0 for null),
    ``taken`` the words that the mix takes of it, repeats counted; the last
    document of a budget may be taken in part. One row per source comes to the
    driver: sources are named in a configuration of weights. The order depends
    on ``seed``, key and text only, so reruns agree; rows equal in all three
    take turns. Other columns aren't read.
    """
    sized = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), token_count(text).alias("size"), F.xxhash64(F.lit(seed), key, text).alias("place"))
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0]))
    targets = budgets([r[1] for r in totals], weigh([r[0] for r in totals]), max_epochs=max_epochs) if totals else []
    plan = [(k, r[0], r[1], target, max(1, -(-r[2] // SLICE_ROWS))) for k, (r, target) in enumerate(zip(totals, targets, strict=True))]
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "of int, named string, source_size bigint, target double, slices bigint"))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    placed = placed.withColumn("slice", F.pmod(F.shiftrightunsigned("place", 24), "slices"))
    slices = placed.groupBy("of", "slice").agg(F.sum("size").alias("slice_size"))
    before_slice = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("of", "slice", F.coalesce(F.sum("slice_size").over(before_slice), F.lit(0)).alias("before"))
    within = Window.partitionBy("of", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(slices, ["of", "slice"])
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - epochs * F.col("source_size") - F.col("before") - F.col("ahead")
    taken = epochs * F.col("size") + F.least(F.greatest(rest, F.lit(0)), "size")
    return placed.select(F.col("id").alias(key), "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
