"""Allow and block rules for URLs, decided by one sorted sweep.

A rule names a host, with all its subdomains, and the start of a path. Hosts
are written with their labels reversed, so the URLs that a rule covers below
one host are an interval of sorted keys. In a sweep over the keys of rules and
URLs in order, a rule is put on the stack where its interval opens and taken
off where it closes. Intervals nest, so the top of the stack is the most
specific rule in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: URLs of one host that a task sweeps, on average.
SWEEP_URLS = 20_000
_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _ASCII_UPPER, _ASCII_LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that
    fits decides (host and path together; then the longer host). Of equal
    rules the one whose verdict sorts last counts. Without a fitting rule,
    ``rule`` is null and the verdict ``otherwise``. Every row stays, repeated
    ones and those with null URLs too.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    rules = rules.where("host is not null and path is not null").groupBy(_reversed(F.col("host")).alias("site"), "path").agg(
        F.concat(F.first("host"), "path").alias("rule"), F.max("verdict").alias("verdict"))
    deepest = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 0
    urls = pages.where("host <> ''").select("host", "path").distinct()
    labels = F.reverse(F.split("host", r"\."))
    sites = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1)))), lambda n: F.concat_ws(".", F.slice(labels, 1, n)))
    below = urls.select("host", "path", F.explode(sites).alias("site")).join(rules.select("site").distinct(), "site", "left_semi")
    fits = _sweep(below, rules).groupBy("host", "path").agg(
        F.max(F.struct(F.length("top.rule").alias("long"), F.length("site"), F.col("top.rule").alias("rule"), F.col("top.verdict").alias("verdict"))).alias("best"))
    fits = fits.select("host", "path", "best.rule", "best.verdict")
    return pages.join(fits, ["host", "path"], "left").select(*[c for c in pages.columns], "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _reversed(host: Column) -> Column:
    return F.concat_ws(".", F.reverse(F.split(host, r"\.")))


def _sweep(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls (host, path, site)`` inside some rule's interval of their site, with ``top``, the innermost one.

    A site with very many URLs is swept in several parts, each with all the
    site's rules.
    """
    parts = urls.groupBy("site").agg(F.ceil(F.count("*") / SWEEP_URLS).alias("parts"))
    outer = rules.select("site", F.col("path").alias("outer_path"), F.struct(F.length("path").alias("depth"), "rule", "verdict").alias("outer"))
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    nested = rules.select("site", "path", F.explode(starts).alias("outer_path")).join(outer, ["site", "outer_path"])
    stacks = nested.groupBy("site", "path").agg(F.sort_array(F.collect_list("outer")).alias("stack"))
    # 0xFF is in no UTF-8 text: it sorts after everything that begins with the path.
    key = F.encode("path", "utf-8")
    opened = stacks.select("site", key.alias("key"), "stack")
    closed = stacks.select("site", F.concat(key, F.lit(b"\xff")).alias("key"), F.slice("stack", 1, F.size("stack") - 1).alias("stack"))
    borders = opened.union(closed).join(parts, "site").select(
        "site", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "key", "stack", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    points = urls.join(parts, "site").select(
        "site", F.pmod(F.xxhash64("host", "path"), "parts").alias("part"), key.alias("key"), F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"), "host", "path")
    order = Window.partitionBy("site", "part").orderBy("key", F.col("host").isNotNull())
    # Dealt anew: the joins before it have put all parts of a site together.
    swept = borders.union(points).repartition("site", "part").withColumn("stack", F.last("stack", ignorenulls=True).over(order))
    return swept.where("host is not null").select("host", "path", "site", F.try_element_at("stack", F.lit(-1)).alias("top")).where("top is not null")
