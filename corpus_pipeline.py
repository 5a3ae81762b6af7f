"""From raw documents to a training mix, in five stages.

Every stage gets what the one before it kept, as a table, and all but the last
return the columns of ``documents``.

1. ``quality``: documents whose chance of the best grade is low go.
2. ``language``: documents whose language isn't wanted, or can't be told well enough, go.
3. ``near_duplicates``: of each group of near copies the smallest id stays.
4. ``decontamination``: documents with a passage of a benchmark item go.
5. ``mixture``: how many words to take from each document, by source weights.

Models are fitted on the raw documents that carry labels.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm import jobs
from topiq.llm.decontamination import benchmark_hits
from topiq.llm.language import UNDETERMINED, fit_languages, identify_languages
from topiq.llm.mixture import mix_sources
from topiq.llm.near_duplicates import near_duplicates
from topiq.llm.quality import fit_quality, grade_documents
from topiq.llm.work import saved
from topiq.sources.tables import read_table

#: Languages that are kept (None: every one that some document states), and the least mean probability of a prediction.
LANGUAGES, LEAST_SCORE = None, 0.4

#: Words that a benchmark item must have for a document with it to go.
EVIDENCE_WORDS = 3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that reach the best grade with a chance of ``jobs.KEEP_CHANCE``; all, if no document is rated."""
    model = fit_quality(read_table(spark, tables_dir, "documents"), jobs.graded(read_table(spark, tables_dir, "labels")))
    return _kept(docs, lambda rows, key: grade_documents(rows, model, key).where(F.coalesce("top_chance", F.lit(1.0)) >= jobs.KEEP_CHANCE))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str,
                         languages: Collection[str] | None = LANGUAGES, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents predicted to be in one of ``languages`` with ``least_score`` or more; all, if no document states its language."""
    model = fit_languages(read_table(spark, tables_dir, "documents"))
    if model is None:
        return docs
    wanted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)
    if languages is not None:
        wanted &= F.col("lang_pred").isin(list(languages))
    return _kept(docs, lambda rows, key: identify_languages(rows, model, key).where(wanted))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, if any has one."""
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered")
    later = saved(near_duplicates(rows, "number", "row.text", exhaustive=True).where("number <> group_id"), "later")
    members = later.union(later.select(F.col("group_id").alias("number"), "group_id").distinct())
    members = members.join(rows.select("number", F.col("row.doc_id").alias("doc_id")), "number")
    first = members.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "number")).alias("first"))
    extra = members.join(first, "group_id").where("number <> first.number").select("number")
    return rows.join(extra, "number", "left_anti").select("row.*")


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item, or all words of a shorter one.

    Items of fewer than ``EVIDENCE_WORDS`` words stand in too many texts to be evidence.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    items = read_table(spark, tables_dir, "benchmark").where(words >= EVIDENCE_WORDS)
    return _kept(docs, lambda rows, key: benchmark_hits(rows, items, key).where("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` of every remaining document."""
    return mix_sources(docs, jobs.alternating_weights)


def _kept(docs: DataFrame, choose) -> DataFrame:
    """The rows of ``docs`` that ``choose(rows, key)`` returns. The whole row is the key, so nothing is joined."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return choose(rows, "row").select("row.*")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_clean_of_benchmarks),
    ("mixture", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
