"""Corpus operators on small made-up tables with NULLs, empty texts, repeated rows and copies."""

import base64
import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalens.llm import decontamination, mixing, near_duplicates, page_text, quality_rules, sharding, url_filter
from qalens.llm.words import word_hashes

#: A vocabulary of single bytes.
BYTES = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(words(i, 80)), "en", f"s{i % 3}", "clash") for i in range(20)]
    rows += [(30, rows[3][1], "en", None, None), (31, rows[3][1] + " more words", None, "s1", ""), (32, None, None, None, None), (33, "", "en", "s0", ""), (None, " ".join(words(99, 80)), "en", "s0", ""), rows[5], (34, "Two words", "en", "s0", "")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_word_hashes_tell_words_apart():
    text = "a b\xa0c  ab ba a\tb\n\x1fx".encode()
    hashes = dict(zip(text.split(), word_hashes(text).tolist()))
    assert len(word_hashes(text)) == len(text.split()) and len(set(hashes.values())) == len(set(text.split()))
    assert [hashes[w] for w in text.split()] == word_hashes(text).tolist()


def test_near_duplicates_match_all_pairs(spark, docs):
    found = near_duplicates.link_similar(docs).collect()
    assert len(found) == docs.count()
    component = {r.doc_id: r.component_id for r in found}
    assert (component[30], component[31], component[32], component[33], component[34]) == (3, 3, 32, 33, 34)
    assert all(component[i] == i for i in range(20))


def test_one_of_each_group_is_kept_without_sorting_all_texts(spark, docs, capsys):
    unnamed = docs.where("doc_id is null")
    kept = near_duplicates.keep_one_of_each_group(docs.unionByName(unnamed).unionByName(docs.where("doc_id = 7")))
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, *range(20), 32, 33, 34]
    kept.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "SortMergeJoin" not in plan and "Window" not in plan


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, 4).groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect()
    largest = max(r.size for r in docs.select((F.octet_length(F.coalesce("text", F.lit(""))) + 16).alias("size")).collect())
    assert all(r.n == r.m + 1 == r.d for r in rows)
    assert max(r.b for r in rows) - min(r.b for r in rows) <= 2 * largest


def test_mix_comes_near_its_targets(docs):
    mixed = mixing.mix_sources(docs)
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("c")).collect():
        assert abs(r.taken - r.target) <= 90 * 2 and r.c <= 2
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}


def test_quality_keeps_good_rows(docs):
    kept = {r.doc_id for r in quality_rules.keep_good_texts(docs).collect()}
    assert kept == {*range(20), 30, 31, None}
    assert quality_rules.TextFigures(b"a b c x a b c").n_repeat_words == 6


def test_benchmark_passages_are_found_reworded(spark, docs):
    item = words(7, 30)
    reworded = [*item[:10], "other", *item[11:]]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    leaky = spark.createDataFrame([(50, " ".join(words(200, 40) + reworded + words(201, 40)))], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs.select("doc_id", "text").union(leaky), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(7, 1), (50, 1)}


def test_benchmark_passages_are_found_however_common(spark):
    item, everyday = words(7, 30), words(8, 12)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(everyday)), (3, "absent words")], "item_id long, text string")
    for n in (60, 3000):  # every third text holds one item, and all of them hold the words of the other
        texts = [words(1000 + i, 30) + (item if i % 3 == 0 else []) + (everyday if i == 1 else everyday[::-1]) for i in range(n)]
        table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, benchmark).collect()}
        assert found == {(1, 2), *((i, 1) for i in range(0, n, 3))}


def test_latent_directions_come_from_all_documents(spark):
    texts = [" ".join(f"v{x}" for x in np.random.default_rng(i).integers(0, 8, 30)) for i in range(6000)]
    docs = spark.createDataFrame([(text,) for text in texts] + [(None,), ("",)], "text string")
    items = decontamination.Items([1], [word_hashes(b"v0 v1 v2 v3 v4 v5")], np.unique(word_hashes(b"v0 v1 v2 v3 v4 v5")))
    located = decontamination.located_words(docs, items.vocabulary)
    idf = decontamination.inverse_frequencies(located, 6, docs.count())
    assert idf[:6] == pytest.approx([np.log1p(6003 / (sum(word in word_hashes(t.encode()) for t in texts) + 1)) for word in items.vocabulary])
    windows = [np.bincount(decontamination.places(items.vocabulary, w), minlength=7) * idf for t in texts for w in np.split(word_hashes(t.encode()), [24])]
    windows.append(np.bincount(decontamination.places(items.vocabulary, items.words[0]), minlength=7) * idf)
    exact = np.linalg.svd(np.array(windows), full_matrices=False)[2][:6]
    found = decontamination.latent_directions(located, items, idf)[:, :6].T
    assert np.abs((found * exact).sum(axis=1)) == pytest.approx(np.ones(6), abs=1e-4)


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.net/en/x", "http://b.net/", "x://example.com/de/1", "no url", None, "http://adult-x.org/a", "http://m.org/fr/?q", "http://notexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.RULES, url_filter.unwanted_hosts(pages)).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", "example.com/de/", None, None, None, "org/fr/", None]
    assert [r.verdict for r in found] == ["allow", "block", "block", "allow", "allow", "block", "allow", "allow"]


def test_pages_lose_what_their_site_repeats(spark):
    page = lambda i: f"<body><div class=top>Made up slogan</div><div class=text><p>Story {i} &amp; more<p>Its  end {i * i}</div><nav>Menu</nav></body>"
    pages = spark.createDataFrame([(i, "http://h.example/", page(i)) for i in range(9)] + [(9, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {**{i: f"Story {i} & more\n\nIts end {i * i}" for i in range(9)}, 9: ""}


def test_pages_keep_text_that_only_copies_repeat(spark):
    page = lambda i: f"<article><p>Story {i}</p><ul><li>{'<li>'.join(f'Point {i} {k}' for k in range(i % 7 + 1))}</ul></article>"
    copy = "<article><p>Copied story</p><blockquote>Its quote</blockquote></article>"
    rows = [(i, f"http://h.example/{i}", page(i) if i < 12 else copy) for i in range(120)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].startswith(f"Story {i}\n\nPoint {i} 0") for i in range(12))
    assert {found[i] for i in range(12, 120)} == {"Copied story\n\nIts quote"}


def test_no_link_is_lost_among_texts_that_share_passages(spark):
    rng = np.random.default_rng(5)
    passage, texts = words(1, 60), []
    for i in range(60):  # a common passage, with own words before it and some of them in a near copy
        own = words(100 + i, int(rng.integers(3, 40)))
        texts += [own + passage, own[int(rng.integers(0, 4)) :] + passage + words(300 + i, int(rng.integers(0, 12)))]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    least = list(range(len(sets)))
    for _ in sets:  # smallest linked id, by repeated comparison of all pairs
        before = list(least)
        for i, x in enumerate(sets):
            least[i] = min(least[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y))
        if before == least:
            break
    assert 1 < len(set(least)) < len(sets)
    assert {r.doc_id: r.component_id for r in near_duplicates.link_similar(table).collect()} == dict(enumerate(least))


def test_mixed_rows_keep_columns_with_clashing_names(docs):
    rows = docs.withColumns({"copies": F.col("doc_id"), "Target": F.lit("own")})
    mixed = mixing.mixed_rows(rows)
    assert mixed.columns == rows.columns and mixed.count() > 0
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in rows.collect()}


def test_names_of_sections_and_of_what_surrounds_them(spark):
    page = (
        '<article><section id="related-work"><p>Made up work</p></section><div class="social-policy">Made up policy</div>'
        '<div class="share-buttons big">Share</div><div class=\'text sidebar-left\'>Left</div><div id=ad-2>Buy</div></article>')
    found = page_text.extract_text(spark.createDataFrame([(1, "http://h.example/", page)], "page_id long, url string, html string"))
    assert found.first().text == "Made up work\n\nMade up policy"
