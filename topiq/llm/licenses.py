"""License notices in documents, found by voting on diagonals.

A template is a phrase or the text of a license notice. Every run of words in a
document is looked up among the runs of all templates by a hash of its first
two words, and the words themselves confirm it. A match of document word ``p``
with template word ``t`` votes for the diagonal ``p - t``, where a whole copy
of the template puts all its votes. A word put in or left out moves the rest
of the copy to a neighbouring diagonal, so neighbours are merged before a
span's share of the template decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that state a license, often without naming it, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
}

#: Words of a run. A template of fewer words is a single run.
GRAM_WORDS = 4
#: Diagonals this near each other belong to one copy with words put in or left out.
DRIFT_WORDS = 8
#: Share of a notice's runs that a span must hold.
MIN_SHARE = 0.6

#: A word of a lower-cased text. Lower-casing beyond ASCII changes no word's borders.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """``(<key>, n_words, spans)``, one row per different key of ``docs``.

    ``spans`` is an array of ``(template, label, phrase, first, last, share)``:
    the words where a phrase or notice stands, and the share of its runs found
    there (1.0 for phrases, which must stand complete). A null or empty text
    has no words and no spans. Other columns aren't read.
    """
    grams = F.broadcast(_template_grams(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices))
    words = docs.select(F.col(key).alias("id"), F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0)).alias("words"))
    runs = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(GRAM_WORDS)))
    runs = words.select("id", F.size("words").alias("n_words"), F.posexplode_outer(runs).alias("at", "run")).select("id", "n_words", "at", "run.*")
    same = [F.xxhash64("w0", "w1") == grams["gram"], F.col("w0") == grams["t0"], F.col("w1") == grams["t1"]]
    same += [grams[f"t{k}"].isNull() | (F.col(f"w{k}") == grams[f"t{k}"]) for k in range(2, GRAM_WORDS)]
    # The first word's row stays without a match: it carries documents that have none.
    votes = runs.join(grams, same, "left").where("template is not null or at is null or at = 0")
    votes = votes.select("id", "n_words", "template", "label", "phrase", "runs", "width", "at", (F.col("at") - F.col("template_at")).alias("diagonal")).repartition("id")
    lines = votes.groupBy("id", "template", "label", "phrase", "runs", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.min("at").alias("first"), F.max(F.col("at") + F.col("width") - 1).alias("last"), F.count_distinct("at").alias("votes"))
    by_place = Window.partitionBy("id", "template").orderBy("first", "diagonal")
    apart = F.col("phrase") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > DRIFT_WORDS) | (F.col("first") - F.lag("last").over(by_place) > DRIFT_WORDS)
    lines = lines.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    copies = lines.withColumn("copy", F.sum("apart").over(by_place)).groupBy("id", "template", "label", "phrase", "runs", "copy").agg(
        F.max("n_words").alias("n_words"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("votes").alias("votes"))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    span = F.struct("template", "label", "phrase", F.col("first").cast("bigint").alias("first"), F.col("last").cast("bigint").alias("last"), share.alias("share"))
    found = F.when(F.col("template").isNotNull() & (share >= MIN_SHARE), span)
    return copies.groupBy("id").agg(F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_list(found)).alias("spans")).withColumnRenamed("id", key)


def _template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of words of the templates: a table as small as their text."""
    rows = []
    for phrase, texts in ((True, phrases), (False, notices)):
        for template, label in texts.items():
            words = template.split()
            if len(words) < 2 or phrase and len(words) > GRAM_WORDS:
                raise ValueError(f"a phrase has 2 to {GRAM_WORDS} words, a notice 2 or more: {template}")
            runs = max(1, len(words) - GRAM_WORDS + 1)
            for at in range(runs):
                run = words[at : at + GRAM_WORDS]
                rows.append((template, label, phrase, runs, len(run), at, *run, *[None] * (GRAM_WORDS - len(run))))
    named = ", ".join(f"t{k} string" for k in range(GRAM_WORDS))
    made = spark.createDataFrame(rows, f"template string, label string, phrase boolean, runs int, width int, template_at int, {named}")
    return made.withColumn("gram", F.xxhash64("t0", "t1"))
