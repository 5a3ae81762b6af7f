"""The text that follows each document in the order of a numeric key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task orders, on average, and the most parts that the order is cut into.
SLICE_ROWS, MOST_SLICES = 5_000, 1024


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, <text>, next_text)``, one row per row of ``docs``; after the last comes the first.

    Null keys come first, equal keys in the order of their texts, and null
    texts are empty. The order is cut into slices at some of the keys. The
    documents at a cut are also sent to the slice before it, so every slice
    knows what follows its last document, and no text moves more than once.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows, nulls, least = docs.agg(F.count("*"), F.count_if(F.col("id").isNull()), F.min("id")).first()
    slices = min(MOST_SLICES, max(1, -(-rows // SLICE_ROWS)))
    cuts = []
    if slices > 1:
        shares = [k / slices for k in range(1, slices)]
        cuts = sorted(set(docs.agg(F.percentile_approx("id", shares, 20 * MOST_SLICES)).first()[0] or []) - (set() if nulls else {least}))
    part = _slice(F.col("id"), cuts, 0)
    starts = F.col("id").isNull() if nulls else F.col("id") == F.lit(least)
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    before = F.struct((part - 1).alias("part"), F.lit(True).alias("guest"))
    last = F.struct(F.lit(len(cuts)).alias("part"), F.lit(True).alias("guest"))
    places = F.when(starts, F.array(own, last)).when(F.col("id").isin(cuts), F.array(own, before)).otherwise(F.array(own))
    order = Window.partitionBy("part").orderBy("guest", "id", "text")
    placed = docs.select("id", "text", F.explode(places).alias("place")).select("id", "text", "place.*")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("not guest").select(F.col("id").alias(key), F.col("text").alias(text), "next_text")


def _slice(key: Column, cuts: list, first: int) -> Column:
    """The number of cuts up to ``key``, found by halving."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key >= F.lit(cuts[middle]), _slice(key, cuts[middle + 1 :], first + middle + 1)).otherwise(_slice(key, cuts[:middle], first))
