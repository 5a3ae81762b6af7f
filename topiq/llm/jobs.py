"""Named jobs on the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each takes ``(spark, tables_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.llm import fingerprints, warc
from topiq.llm.decontamination import benchmark_hits
from topiq.llm.filter_audit import audit_filters
from topiq.llm.following import with_next_text
from topiq.llm.html_text import extract_main_text
from topiq.llm.language import fit_languages, identify_languages
from topiq.llm.lexical_search import best_documents
from topiq.llm.licenses import license_spans
from topiq.llm.mixture import mix_sources
from topiq.llm.near_duplicates import near_duplicates
from topiq.llm.piece_tokens import decode_ids, encode_texts, read_model
from topiq.llm.quality import fit_quality, grade_documents
from topiq.llm.url_filters import judge_urls
from topiq.llm.work import new_folder
from topiq.sources.tables import read_table

#: Weights of sources in alphabetical order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Rules for URLs: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Chance of the best grade from which a document is kept.
KEEP_CHANCE = 0.5


def alternating_weights(sources: list) -> list[int]:
    return [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(sources))]


def graded(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 2 for good documents that aren't toxic, 1 if either fails, 0 if both do."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def held_out(key: str) -> Column:
    """A third of the documents, by their key, that no language is learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how much of them, and a digest of the items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_spans(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    firsts = F.transform(phrases, lambda s: s["first"])
    labels = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))
    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels("spans").alias("labels"), F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state theirs."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), alternating_weights)
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list what the archives hold."""
    pages = read_table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    archives = warc.write_archives(warc.with_first_holder(pages), new_folder(pages, "warc"), warc.train_dictionary(pages))
    return warc.read_archives(archives).select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    both = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = extract_main_text(both, key="page")
    return texts.select(F.col("page.page_id").cast(kinds["page_id"]).alias("page_id"), "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: the group of each, with every link in large crowds."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), exhaustive=True)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell a half-replaced text and the next document apart.

    The edited text is the first half of a document followed by the beginning
    of the next one.
    """
    docs = read_table(spark, tables_dir, "documents")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    made = with_next_text(docs).mapInArrow(_compare_with_edited, schema)
    return made.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _compare_with_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    for whole in batches:
        for begin in range(0, len(whole), 1_000):
            batch = whole.slice(begin, 1_000)
            texts, following = batch.column(1), batch.column(2)
            edited = pa.array([t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts.to_pylist(), following.to_pylist(), strict=True)], pa.string())
            own, changed = fingerprints.bin_values(texts), fingerprints.bin_values(edited)
            # The next document is mostly the next row, whose values are there already.
            later = [np.roll(x, -1, axis=0) for x in own]
            other = np.append(np.flatnonzero(pc.not_equal(texts[1:], following[:-1]).to_numpy(zero_copy_only=False)), len(batch) - 1)
            for x, made in zip(later, fingerprints.bin_values(following.take(pa.array(other))), strict=True):
                x[other] = made
            columns = [batch.column(0), pc.cast(pc.utf8_length(texts), pa.int64()), edited, pa.array(fingerprints.packed(*own), pa.string()), pa.array(fingerprints.packed(*changed), pa.string()),
                       pa.array(fingerprints.likeness(own, changed)), pa.array(fingerprints.likeness(own, later))]
            yield pa.RecordBatch.from_arrays(columns, names)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of the best one, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, graded(read_table(spark, tables_dir, "labels")))
    return grade_documents(docs, model).withColumn("keep", F.coalesce(F.col("top_chance") >= KEEP_CHANCE, F.lit(True)))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, for every order of applying them."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and the decoded text.

    ``model`` is a SentencePiece model file, by default the one of 32,000 pieces in the folder ``TOKENIZER_DIR`` names.
    """
    tables = read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tables)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    rows = encoded.select(F.struct("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256")).alias("row"), "ids")
    return decode_ids(rows, tables, key="row").select("row.*", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select("item_id", "rank", "doc_id", "score")
