"""URL rules, vector search and near-duplicate vectors against plain Python versions."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.llm import close_vectors, top_k, url_rules
from tillroll.llm.components import connected_components


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1?x#y", "https://EXAMPLE.net/en", "http://example.com/de/", None, "",
            "ftp://x.org/fr/a/b", "x.org/fr/", "http://net/", "http://net", "http://fakeexample.com/de/1",
            "http://b.org?u=http://c.net/en/", "http://ÉX.net/é/#", "a://b://c.net/", "http:///en/",
            "http://deep.a.b.c.example.com/de/f/g/h/i\n/j", "http://example.net/en/"]
    pages = spark.createDataFrame([(i, u, "allow", "x") for i, u in enumerate(urls + urls[:2])],
                                  "page_id long, url string, verdict string, rule string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {
        i: plain_verdict(u, url_rules.RULES) for i, u in enumerate(urls + urls[:2])}
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).count() == 0
    with pytest.raises(PySparkException):
        url_rules.judge_urls(pages, url_rules.rule_table(spark, [("net", "/en", "block")])).collect()


def test_the_cost_of_a_url_follows_its_length(spark):
    long = "http://" + "a." * 20_000 + "example.net/en" + "/b" * 50_000
    pages = spark.createDataFrame([(1, long), (2, long.replace("/en", "/x"))], "page_id long, url string")
    start = time.monotonic()
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert found == {1: "example.net/en/", 2: "net/"}
    assert time.monotonic() - start < 30


def vectors(spark):
    """Random directions, near and exact copies of some, and vectors that take no part."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 24))
    near = rows[:40] + rng.normal(size=(40, 24)) * 0.12
    crowd = rows[50] + rng.normal(size=(80, 24)) * 0.05
    rows = [list(map(float, row)) for row in np.vstack([rows, near, crowd, rows[:10] * 3, rows[20:25]])]
    rows += [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.inf] + [1.0] * 23, [math.nan] * 24, [1.0] * 5]
    return spark.createDataFrame([(i, row, 0) for i, row in enumerate(rows)],
                                 "vec_id long, embedding array<double>, n_links int").repartition(3)


def fit(rows):
    return {r.vec_id: np.array(r.embedding, float) for r in rows
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}


@pytest.mark.parametrize("block", [256, 16])
def test_top_matches_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    known = fit(vectors(spark).collect())
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in
             top_k.top_matches(vectors(spark), F.col("vec_id") % 20 == 0).collect()}
    expected = {}
    for q in (i for i in known if i % 20 == 0):
        scores = sorted((-int(np.floor(known[q] * 256) @ np.floor(known[i] * 256)), i)
                        for i in known if i != q and len(known[i]) == len(known[q]))
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert found == expected


@pytest.mark.parametrize("crowd", [2048, 20])
def test_close_vectors_find_nearly_all_links(spark, monkeypatch, crowd):
    monkeypatch.setattr(close_vectors, "CROWD", crowd)
    rows = vectors(spark).collect()
    known = {i: v / np.linalg.norm(v) for i, v in fit(rows).items() if v.any()}
    links = {i: [j for j in known if j != i and len(known[i]) == len(known[j])
                 and known[i] @ known[j] >= 0.9] for i in known}
    found = {r.vec_id: r for r in close_vectors.close_vectors(vectors(spark)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= len(links.get(i, [])) for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(map(len, links.values())) > 5000
    for i, r in found.items():
        assert r.kept == (r.component_id == i) and r.component_id <= i
        assert i in known or (r.n_links == 0 and r.kept)
    assert close_vectors.close_vectors(vectors(spark).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [2048, 20])
def test_close_vectors_verify_all_pairs_that_meet(spark, monkeypatch, crowd):
    """With all vectors in one cell, no link may be missed, also none between two leaders' followers."""
    monkeypatch.setattr(close_vectors, "CROWD", crowd)
    monkeypatch.setattr(close_vectors, "cells", lambda directions: np.zeros((len(directions), 1), np.int64))
    # In each plane, the outer two vectors come first, and only the inner two join them.
    rows = np.zeros((48, 24))
    for plane in range(12):
        for place, angle in enumerate(np.radians([0, 60, 20, 40])):
            rows[4 * plane + place, 2 * plane:2 * plane + 2] = np.cos(angle), np.sin(angle)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in close_vectors.close_vectors(table).collect()}
    assert found == {i: ((1, 1, 2, 2)[i % 4], i - i % 4) for i in range(48)}


def loosely_linked(width=64):
    """Pairs and chains of unit vectors, each at a cosine of 0.90 to 0.97 to the one before."""
    rng = np.random.default_rng(5)
    rows = []
    for length in [2] * 600 + [5] * 100:
        row = rng.normal(size=width)
        rows.append(row / np.linalg.norm(row))
        for cosine in rng.uniform(0.9, 0.97, length - 1):
            aside = rng.normal(size=width)
            aside -= aside @ rows[-1] * rows[-1]
            rows.append(cosine * rows[-1] + math.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside))
    return np.array(rows)


def test_close_vectors_find_loose_links(spark):
    rows = loosely_linked()
    links = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in close_vectors.close_vectors(table).collect()}
    assert all(found[i] <= links[i] for i in found)
    assert sum(found.values()) >= 0.9 * links.sum() > 1500


def test_search_ignores_vectors_without_an_id_and_takes_an_empty_table(spark):
    rows = spark.createDataFrame([(0, [1.0]), (None, [9.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k.top_matches(rows, F.lit(True)).orderBy("query_id").collect()] == [
        (0, 1, 3, 2 * 256 ** 2), (3, 1, 0, 2 * 256 ** 2)]
    assert top_k.top_matches(rows.limit(0), F.lit(True)).count() == 0


def test_blocks_that_cannot_reach_a_query_are_skipped(monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(8, 32))
    vectors = np.floor(256 * (centres[rng.integers(8, size=2048)] + rng.normal(size=(2048, 32)) * 0.05))
    ids, scored, score = np.arange(2048), [], top_k.score_block
    monkeypatch.setattr(top_k, "score_block", lambda queries, block: (
        scored.append(len(queries)), score(queries, block))[1])
    best, found = top_k.search_shelf(ids, vectors, ids[::50], vectors[::50], 5)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(len(scores)), ids[::50]] = -np.inf
    assert (best == -np.sort(-scores, axis=1)[:, :5]).all()
    assert sum(scored) < 0.5 * len(scores) * 2048 / top_k.BLOCK
    # A query that did better elsewhere has no use for these blocks.
    scored.clear()
    top_k.search_shelf(ids, vectors, ids[::50], vectors[::50], 5, np.full(len(scores), 1e12))
    assert not scored


def plain_components(links):
    """Each node's smallest reachable node, by joining sets."""
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in root}


def test_components_of_hubs_chains_and_odd_links(spark):
    hub = [(5_000, i) for i in range(20_000) if i != 5_000]  # one node links to all others
    low_hub = [(30_000, i) for i in range(30_001, 40_000)]
    chain = [(i, i + 1) for i in range(50_000, 50_060)]
    rng = np.random.default_rng(2)
    random = [tuple(map(int, pair)) for pair in rng.integers(60_000, 61_000, (600, 2))]
    links = hub + low_hub + chain + random + hub[:5] + [(b, a) for a, b in chain[:5]]
    table = spark.createDataFrame(links + [(7, 7), (None, 3), (3, None)], "a long, b long").repartition(4)
    found = connected_components(table).collect()
    expected = plain_components((a, b) for a, b in links if a != b)
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert connected_components(table.limit(0)).count() == 0
