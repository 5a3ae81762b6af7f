"""Operators on documents and pages, against plain statements of what they return.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import tables
from topiq.llm import fingerprints, jobs, warc, work
from topiq.llm import near_duplicates as near_duplicate_steps
from topiq.llm.decontamination import benchmark_hits
from topiq.llm.following import with_next_text
from topiq.llm.html_text import BLOCKS, _grow, extract_main_text, main_text, text_blocks
from topiq.llm.language import identify_languages, train_language_model
from topiq.llm.licenses import license_spans
from topiq.llm.mixture import budgets, mix_sources
from topiq.llm.multi_pattern import MultiPattern
from topiq.llm.near_duplicates import near_duplicates, overlap
from topiq.llm.quality import grade_documents, train_quality_model
from topiq.llm.url_filters import _sweep, judge_urls
from topiq.llm.weighted_minhash import signatures
from topiq.llm.words import shingles, word_hashes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
DOCS = "doc_id bigint, text string, source string, n_hit string, group_id string, host string"
ODD_TEXTS = [None, "", " \n", "!!!", "a", "One two", "x" * 300_000, "Straße ÉTÉ 中文 naïve", "a b c d e f g h i j k l " * 2_000]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def bag(text):
    w = words(text)
    return Counter(tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(1, len(w)))))


def docs_of(spark, texts, source=lambda k: "s"):
    """Documents with columns that clash with names that operators use."""
    return spark.createDataFrame([(k, t, source(k), "x", "y", "z") for k, t in enumerate(texts)], DOCS)


def random_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_words_and_shingles_match_a_regular_expression():
    texts = [*ODD_TEXTS, "b", "c d"]
    seen = {}
    for made, parts in ((word_hashes(pa.array(texts)), words), (shingles(pa.array(texts)), lambda t: list(bag_in_order(t)))):
        hashes, first = made
        for k, text in enumerate(texts):
            want = parts(text)
            assert first[k + 1] - first[k] == len(want)
            for part, value in zip(want, hashes[first[k] : first[k + 1]].tolist(), strict=True):
                assert seen.setdefault(part, value) == value
    assert len(set(seen.values())) == len(seen)


def bag_in_order(text):
    w = words(text)
    return [tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(1, len(w))))]


def test_multi_pattern_search_finds_every_occurrence():
    rng = random.Random(3)
    for _ in range(60):
        patterns = list({"".join(rng.choice("ab c") for _ in range(rng.choice([1, 2, 3, 7, 9, 14, 30]))).encode() for _ in range(rng.randrange(30))})
        text = b"".join(rng.choice([*patterns, b"a", b"c "]) for _ in range(rng.randrange(600)))
        starts, found = MultiPattern(patterns).find(text)
        want = sorted((at, k) for k, p in enumerate(patterns) for at in range(len(text)) if text.startswith(p, at))
        assert sorted(zip(starts.tolist(), found.tolist(), strict=True)) == want


def test_benchmark_hits_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    items = [(k, random_text(rng, n, 50)) for k, n in enumerate([30, 12, 10, 9, 2, 1])] + [(0, "extra of item zero"), (7, None), (8, ""), (None, "id less words")]
    texts = [random_text(rng, 60, 50) for _ in range(20)] + [f"x {t} y!" for _, t in items if t] + [items[0][1].replace(" ", "\n--").upper(), *ODD_TEXTS]
    want = {}
    for k, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, other in items:
            v = words(other)
            for at in range(max(len(v) - 9, min(1, len(v)))):
                window = v[at : at + 10]
                for p in range(len(w) - len(window) + 1):
                    if w[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found |= {str(item)} - {"None"}
        want[k] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (16 << 20, 100):  # all windows at once, and in several turns
        monkeypatch.setattr("topiq.llm.decontamination.BLOCK_BYTES", size)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs_of(spark, texts), benchmark).collect()}
        assert got == want


def test_license_phrases_match_brute_force_and_notices_survive_edits(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software with no restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    texts = ["MIT License, mit LICENSE", "the mit-license; Apache license", "GNU general public\nlicense v3", "general public", "mit licenses", notice, f"a b {notice}", *ODD_TEXTS]
    got = {r.doc_id: r for r in license_spans(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        w = words(text)
        want = [p for phrase in ("mit license", "apache license", "general public license") for n in [len(phrase.split())] for p in range(len(w)) if w[p : p + n] == phrase.split()]
        assert got[k].n_words == len(w)
        assert sorted(s["first"] for s in got[k].spans if s.phrase) == sorted(want)
    assert [s.label for s in got[5].spans] == ["mit"] and got[6].spans[0]["first"] == 2


def held_out_rows(spark, columns):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null")
    return [r for r in docs.join(jobs.graded(spark.read.parquet(f"{folder}/labels.parquet")), "doc_id", "left").orderBy("doc_id").select("doc_id", "text", *columns).collect()]


def test_languages_of_held_out_documents(spark):
    rows = held_out_rows(spark, ["lang"])
    learn, test = ([r for r in rows if r.lang and (r.doc_id % 3 == 1) == held] for held in (False, True))
    model = train_language_model([r.text for r in learn], [r.lang for r in learn])
    texts = [r.text for r in test] + ODD_TEXTS
    got = {r.doc_id: r for r in identify_languages(docs_of(spark, texts), model).collect()}
    assert np.mean([got[k].lang_pred == r.lang for k, r in enumerate(test)]) > 0.97
    odd = [got[len(test) + k].lang_pred for k in range(len(ODD_TEXTS))]
    assert odd[:4] == ["und"] * 4 and "und" not in odd[4:]
    assert {r.lang_pred for r in identify_languages(docs_of(spark, ["a"]), None).collect()} == {"und"}
    signs = ["½", "²", "Ⅷ ①", "_1", "ª", "中"]  # numbers and letters beyond ASCII
    assert [r.lang_pred == "und" for r in identify_languages(docs_of(spark, signs), model).orderBy("doc_id").collect()] == [True] * 4 + [False] * 2


def test_quality_of_held_out_documents(spark):
    rows = [r for r in held_out_rows(spark, ["grade"]) if r.grade is not None]
    learn, test = ([r for r in rows if (r.doc_id % 3 == 1) == held] for held in (False, True))
    model = train_quality_model([r.text for r in learn], [r.grade for r in learn])
    got = {r.doc_id: r for r in grade_documents(docs_of(spark, [r.text for r in test] + ODD_TEXTS), model).collect()}
    assert np.mean([(got[k].top_chance >= 0.5) == (r.grade == 2) for k, r in enumerate(test)]) > 0.93
    assert np.mean([got[k].top_chance >= 0.5 for k, r in enumerate(test) if r.grade == 2]) > 0.97
    assert [got[len(test) + k].expected_grade for k in range(3)] == [0, 0, 0]


def test_mixture_meets_its_targets_and_repeats(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randrange(1, 80)) for _ in range(400)] + ODD_TEXTS
    source = lambda k: [None, "b", "a", "é", "b", "b"][k % 6]
    for part in (5_000, 20):
        jobs_rows = [sorted(mix_sources(docs_of(spark, texts, source), jobs.alternating_weights).collect()) for _ in range(2)]
        assert jobs_rows[0] == jobs_rows[1] and len(jobs_rows[0]) == len(texts), part
        taken = defaultdict(int)
        for r in jobs_rows[0]:
            assert r.size == len(re.findall(r"[^\x20\x09-\x0d]+", texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
            taken[r.source] += r.taken
        assert all(abs(taken[r.source] - r.target) <= 1 for r in jobs_rows[0])
    assert budgets([10, 1000], [5, 1]) == [30.0, 980.0] and budgets([0, 0], [1, 1]) == [0.0, 0.0]


def test_archives_return_what_was_written(spark):
    pages = [(k, f"http://a.example/{k}", h) for k, h in enumerate(["<p>one</p>", None, "<p>one</p>", "", "ü\r\n\r\nWARC/1.1", *[f"<p>page {k}</p>" * 20 for k in range(200)]])] + [(3, None, "")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    held = warc.with_first_holder(frame)
    archives = warc.write_archives(held, work.new_folder(frame, "warc"), warc.train_dictionary(frame))
    got = warc.read_archives(archives).collect()
    text = {str(k): (h or "").encode() for k, _, h in pages}
    assert Counter(r.id for r in got) == Counter(str(k) for k, _, _ in pages)
    first = {}
    for k, _, h in sorted(pages, key=lambda p: p[0]):
        first.setdefault(h or "", str(k))
    for r in got:
        payload = text[r.id]
        holder = first[payload.decode()]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.id else ("revisit", holder))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload


def test_url_rules_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "xexample.org", "com", "Shop.COM", "org.", ""]
    paths = ["", "/", "/e", "/es/", "/es/x", "/es/é", "/en/1", "/en/12"]
    urls = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?a=://b/", "#x")] + [None, "", "no scheme", "http://example.org/es/"] * 3
    for rules in (jobs.URL_RULES, [(h, p, rng.choice(["allow", "block"])) for h in hosts[:6] for p in paths[1:] if rng.random() < 0.5], []):
        frame = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
        got = judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        assert len(got) == len(urls)
        for r in got:
            found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
            host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
            fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert (r.host, r.path) == (host, path)
            assert (r.rule, r.verdict) == (max(fit)[2:] if fit else (None, "allow")), r.url


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("<article><h1>A &amp; B</h1><p>c<b>d</b>  e<br>f<p>g</article><footer>h</footer>", "A & B cd e f g"),
    ("<nav>menu <article>still here</article>", "still here"), ("<article>1 &lt; 2 < 3<script>x='<p>'</script><!-- no --></article>", "1 < 2 < 3"),
    ("<article>text<div class='ad-box'>buy</div><section id=comments><article>first!</article></section></article>", "text"),
    ("<body class='has-sidebar'><div class=cookie-notice>" + "we use cookies " * 9 + "</div><div><p>" + "long enough " * 12 + "</p></div><ul><li><a>x</a></ul>", ("long enough " * 12).strip()),
])
def test_main_text_of_pages(html, text):
    assert main_text(html) == text


LONG = "what earlier studies found about it and where they differ from this one " * 2


@pytest.mark.parametrize("part", [
    f"<section class='related-work'><h2>Earlier work</h2><p>{LONG}</p></section>", f"<p class=search-theory>{LONG}</p>", f"<p hidden>{LONG}</p>", f"<svg><path d='1'><p>{LONG}</p>",
    f"<noscript><p>{LONG}</p>", f"<svg><p>{LONG}</p><svg><text>no</text></svg>",
])
def test_articles_stay_whole(part):
    want = "Title " + ("Earlier work " if "Earlier" in part else "") + LONG + "The end."
    assert main_text(f"<nav><a>x</a></nav><article><h1>Title</h1>{part}<p>The end.</p></article><footer>f</footer>") == want


def test_words_and_links_decide_where_nothing_is_marked(monkeypatch):
    links = "<ul>" + "<li><a href=x>More about this</a></li>" * 4 + "</ul>"
    pages = [f"<div>{links}</div><div><h1>Some title here</h1><p>{LONG}</p><p>{LONG}</p></div><div>{links}</div>", f"<article><p>{LONG}</p><div class=related>{links}</div></article>",
             f"<table><tr><td>{links}<td><p>{LONG}<p>{LONG}</table>", "a < b"]
    want = [f"Some title here {LONG}{LONG}".strip(), LONG.strip(), f"{LONG}{LONG}".strip(), "a < b"]
    assert [main_text(page) for page in pages[:3]] == want[:3]
    assert text_blocks("<p>a</p>< 5 apples")[-1][0] == "< 5 apples" and [b[0] for b in text_blocks("<p>a</p><p cla")] == ["a"]
    blind = BLOCKS.copy()
    blind[:, :6] = 0  # without the columns of words and links
    monkeypatch.setattr("topiq.llm.html_text._tree", lambda: _grow(blind))
    assert main_text(pages[0]) != want[0] and main_text(pages[2]) != want[2]


def test_page_texts_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, "<p>one two</p>" * 9, "clash"), (1, "<p>one two</p>" * 9, "clash"), (2, None, None), (None, "", "x")], "page_id bigint, html string, text string")
    got = extract_main_text(pages).collect()
    assert Counter(r.page_id for r in got) == Counter([1, 1, 2, None]) and [r.text for r in got if r.page_id != 1] == ["", ""]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_urls_of_one_large_site_are_swept_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("topiq.llm.url_filters.SWEEP_URLS", 50)
    urls = spark.range(2_000).selectExpr("id AS page_id", "concat('http://shop.example/', id) AS url")
    found = judge_urls(urls, spark.createDataFrame([("shop.example", "/1", "block")], "host string, path string, verdict string"))
    assert found.where("verdict = 'block'").count() == 1_111
    urls = found.where("host <> ''").select("host", "path", F.lit("example.shop").alias("site"))
    rules = spark.createDataFrame([("example.shop", "/", "shop.example/", "block")], "site string, path string, rule string, verdict string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    spark.conf.set(merging, "false")
    try:
        assert _sweep(urls, rules).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(merging)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**62, 300).astype(np.uint64)
    left, right = rng.integers(1, 40, 300), rng.integers(1, 40, 300)
    made = signatures(np.tile(elements, 2), np.concatenate([left, right]), np.repeat([0, 1], 300), 2, 4_000)
    assert abs((made[0] == made[1]).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 120) for _ in range(30)]
    for k in range(0, 30, 3):  # copies, from none to a few words changed
        for changed in (0, 1, 2, 3, 8):
            w = texts[k].split()
            for _ in range(changed):
                w[rng.randrange(len(w))] = "new"
            texts.append(" ".join(w).upper())
    texts += [*ODD_TEXTS, "!!!", "", None]
    group = list(range(len(texts)))
    bags = [bag(t) for t in texts]

    def top(k):
        return k if group[k] == k else top(group[k])

    for a in range(len(texts)):
        for b in range(a):
            either = sum((bags[a] | bags[b]).values())
            same = either and sum((bags[a] & bags[b]).values()) / either >= 0.8 or not either and texts[a] is not None and texts[a] == texts[b]
            if same and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.doc_id: r.group_id for r in near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {k: top(k) for k in range(len(texts))}
    pairs = [(a, b) for a in range(0, 60, 7) for b in range(60)]
    exact = [sum((bags[a] & bags[b]).values()) / sum((bags[a] | bags[b]).values()) for a, b in pairs]
    assert np.allclose(overlap(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs])), exact)


def test_fingerprints_estimate_similarity_and_order_is_whole(spark, monkeypatch):
    rng = random.Random(6)
    for share in (0, 0.5, 0.9, 1):
        left = random_text(rng, 2_000, 10**6).split()
        right = left[: int(2_000 * share)] + random_text(rng, 2_000 - int(2_000 * share), 10**6).split()
        a, b = set(bag(" ".join(left))), set(bag(" ".join(right)))
        made = [fingerprints.bin_values(pa.array([" ".join(x)])) for x in (left, right)]
        assert abs(fingerprints.likeness(*made)[0] - len(a & b) / len(a | b)) < 0.08
    monkeypatch.setattr("topiq.llm.following.SLICE_ROWS", 7)
    rows = [(k * 3, f"t{k}") for k in range(100)] + [(5, None), (None, "first")]
    got = {r.doc_id: r.next_text for r in with_next_text(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert got == {k: order[(n + 1) % len(order)][1] or "" for n, (k, _) in enumerate(order)}


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, [])
    items = spark.createDataFrame([], "item_id bigint, text string")
    for made in (benchmark_hits(docs, items), license_spans(docs), identify_languages(docs, None), mix_sources(docs, jobs.alternating_weights), near_duplicates(docs), grade_documents(docs, None), with_next_text(docs)):
        assert made.collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = work.saved(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert corpus_pipeline.mix(spark, docs, folder).count() == before


def test_small_groups_around_a_common_passage_are_found(spark):
    rng = random.Random(7)
    passage = random_text(rng, 300)
    texts = [f"{passage} {random_text(rng, 100, 10**6)}" for _ in range(40)]
    texts += [t.rsplit(" ", 2)[0] for t in texts[::10]]
    got = {r.doc_id: r.group_id for r in near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {k: k if k < 40 else (k - 40) * 10 for k in range(44)}


def test_pairs_in_a_large_family_of_unlike_texts_are_found(spark):
    rng = random.Random(8)
    passage = random_text(rng, 351, 10**6)  # 0.78 alike by the passage, 0.81 with eight more words
    texts = [f"{passage} {more} {random_text(rng, 41, 10**6)}" for more in (random_text(rng, 8, 10**6) for _ in range(60)) for _ in range(2)]
    for exhaustive in (False, True):
        got = {r.doc_id: r.group_id for r in near_duplicates(docs_of(spark, texts), exhaustive=exhaustive).collect()}
        assert got == {k: k - k % 2 for k in range(120)}


def crowd_with_pairs(monkeypatch):
    """Texts of which each is much like all others and linked with one, where long bands would show no link."""
    monkeypatch.setattr("topiq.llm.near_duplicates.MEETINGS", 10**6)
    rng = random.Random(8)
    passage = random_text(rng, 351, 10**6)
    return [f"{passage} {more} {random_text(rng, 41, 10**6)}" for more in (random_text(rng, 8, 10**6) for _ in range(60)) for _ in range(2)]


def test_document_groups_hold_every_link_of_a_crowd(spark, fresh_dir, monkeypatch):
    docs_of(spark, crowd_with_pairs(monkeypatch)).write.parquet(f"{fresh_dir}/documents.parquet")
    got = {r.doc_id: r.group_id for r in jobs.document_groups(spark, fresh_dir).collect()}
    assert got == {k: k - k % 2 for k in range(120)}


def rows_by_pass(monkeypatch):
    """Fills up with the rows that each pass starts from: last, the shingles by which texts may be linked."""
    made, apart = [], near_duplicate_steps._apart
    monkeypatch.setattr(near_duplicate_steps, "_apart", lambda members, groups: made.append(members.count()) or apart(members, groups))
    return made


def test_a_crowd_makes_few_rows_in_the_exhaustive_pass(spark, monkeypatch):
    made = rows_by_pass(monkeypatch)
    got = {r.doc_id: r.group_id for r in near_duplicates(docs_of(spark, crowd_with_pairs(monkeypatch)), exhaustive=True).collect()}
    assert got == {k: k - k % 2 for k in range(120)}
    assert made[-1] <= 120 * 8


@pytest.mark.parametrize("exhaustive", [False, True])
def test_copies_of_one_text_are_compared_about_once_each(spark, monkeypatch, exhaustive):
    rng = random.Random(10)
    original = random_text(rng, 300, 10**6).split()
    texts = [" ".join(original)]
    for _ in range(150):  # each with four words of its own
        copy = list(original)
        for k in rng.sample(range(300), 4):
            copy[k] = random_text(rng, 1, 10**6)
        texts.append(" ".join(copy))
    compared, verified = [], near_duplicate_steps._verified
    monkeypatch.setattr(near_duplicate_steps, "_verified", lambda docs, pairs, similarity: compared.append(pairs.count()) or verified(docs, pairs, similarity))
    got = {r.doc_id: r.group_id for r in near_duplicates(docs_of(spark, texts), exhaustive=exhaustive).collect()}
    assert got == dict.fromkeys(range(151), 0)
    assert sum(compared) <= 2 * 151


def test_pipeline_keeps_one_row_of_each_group(spark):
    rng = random.Random(9)
    a, b, c, d = (random_text(rng, 50) for _ in range(4))
    rows = [(2, a), (1, a), (3, b), (3, b), (None, c), (None, c), (1, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (3, b), (None, c), (1, d)])


def test_pipeline_keeps_one_of_each_pair_in_a_crowd(spark, monkeypatch):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs_of(spark, crowd_with_pairs(monkeypatch)), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 120, 2))


def test_pipeline_makes_few_rows_of_a_crowd(spark, monkeypatch):
    made = rows_by_pass(monkeypatch)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs_of(spark, crowd_with_pairs(monkeypatch)), "")
    assert kept.count() == 60 and made[-1] <= 120 * 8


def test_pipeline_removes_documents_with_short_benchmark_items(spark, fresh_dir):
    items = spark.createDataFrame([(1, "Which river runs through Vienna?"), (2, "The river")], "item_id bigint, text string")
    items.write.parquet(f"{fresh_dir}/benchmark.parquet")
    docs = docs_of(spark, ["He asked: which river runs through Vienna? Nobody knew.", "The river runs through Vienna."])
    assert [r.doc_id for r in corpus_pipeline.keep_clean_of_benchmarks(spark, docs, fresh_dir).collect()] == [1]
