"""Nearest neighbours, URL verdicts and the whole pipeline, over small rows made up here."""

import os

import numpy as np

import corpus_pipeline
from tickerlake.llm import jobs, neighbours, url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 8)) * 4
    points = centres[random.integers(0, 20, 1500)] + random.normal(size=(1500, 8))
    points[700:900] = points[700]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert vectors.count() == 1500
    got: dict = {}
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), most_sampled=600, most_in_bin=100)
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    hits = 0
    for query in range(0, 1500, 50):
        distances = np.sqrt(((points - points[query]) ** 2).sum(1))
        distances[query] = np.inf
        true = np.lexsort((np.arange(1500), distances))[:10]
        assert len(got[query]) == 10
        for vec_id, score in got[query]:
            assert abs(score - distances[vec_id]) < 1e-9
        hits += len(set(true.tolist()) & {v for v, _ in got[query]})
    assert hits >= 0.9 * 300
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_url_parts_rules_and_classifier(spark):
    urls = [
        "https://A.example.NET/en/x?q=1", "http://b.net/", "ftp://x.org/fr/1#t", "no-scheme.net/", None, "",
        "http://plain.example.com/a", "http://h.com?x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES, None).orderBy("page_id").collect()]
    assert got == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("b.net", "/", "net/", "block"),
        ("x.org", "/fr/1", "org/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("plain.example.com", "/a", None, "allow"),
        ("h.com", "", None, "allow"),
    ]
    rows = [(f"http://s{k}.example.com/a/b/{k}", False) for k in range(80)]
    rows += [(f"http://win-{k}{k}{k}-cash.example.com/?a={k}&b=2&c=3", True) for k in range(80)]
    classifier = url_filter.train_classifier(spark.createDataFrame(rows, "url string, blocked boolean"))
    new = spark.createDataFrame(
        [(1, "http://s999.example.com/a/b/7"), (2, "http://win-555777-cash.example.com/?a=9&b=1&c=4")],
        "page_id long, url string",
    )
    assert dict(url_filter.judge_urls(new, RULES, classifier).select("page_id", "verdict").collect()) == {1: "allow", 2: "block"}
    assert url_filter.train_classifier(spark.createDataFrame(rows[:5], "url string, blocked boolean")) is None


def test_suffix_record_counts_all_labelled_urls(spark):
    rows = [(f"http://s{k % 100}.example/{k}", k % 2 == 0) for k in range(1000)]
    classifier = url_filter.train_classifier(spark.createDataFrame(rows, "url string, blocked boolean"), most=50)
    seen = [round(np.expm1(r["suffix_seen"])) for r in classifier.suffixes.collect()]
    assert seen == [10] * 100


def test_unwanted_hosts_of_all_kinds_are_blocked(spark, tmp_dir):
    # Host names made up for this test.
    bad = ["free-bets.example.com", "m.ads-track.example.com", "adult-x.example.com", "casino-win.example.com"]
    good = ["blog.alphabet.example.com", "m.roads.example.com", "tracks.example.org", "plain.example.com"]
    urls = [f"https://{host}/{path}/{k}" for host in bad + good * 3 for path in ("en", "fr", "de") for k in range(12)]
    folder = os.path.join(tmp_dir, "pages.parquet")
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(folder)
    verdicts = jobs.url_verdicts(spark, tmp_dir).where("rule IS NULL").select("host", "verdict").distinct().collect()
    assert {tuple(v) for v in verdicts} == {(h, "block") for h in bad} | {(h, "allow") for h in good}


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.toArrow())
    assert 0.5 * before < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
