"""Vector search, vector duplicates and address rules on small made-up rows."""

import time

import numpy as np
from pyspark.sql import functions as F

from payscope.llm import embedding_dedup, neighbours, url_filter

VECTORS = "vec_id long, embedding array<float>, label int"


def make_vectors(spark, n=400, size=24):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(n, size))
    points[100:200] = points[0] + 0.2 * rng.normal(size=(100, size))
    points[200:240] = points[1]
    rows = [(i, [float(x) for x in p], i % 2 if i < 100 else 0) for i, p in enumerate(points.astype(np.float32))]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [float("inf")] * size]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None)]
    return spark.createDataFrame(rows, VECTORS), rows


def cosines(rows):
    good = [r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return good, x @ x.T


def test_links_and_groups_equal_all_pairs(spark):
    vectors, rows = make_vectors(spark)
    good, near = cosines(rows)
    labels = np.array([-1 if r[2] is None else r[2] for r in good])
    linked = (near >= 0.93 - 1e-12) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in good])
    for _ in good:
        group = np.minimum(group, np.where(linked, group, 10**9).min(1))
    want = {r[0]: (0, r[0], True) for r in rows}
    want |= {r[0]: (int(n), int(g), r[0] == g) for r, n, g in zip(good, linked.sum(1), group)}
    for chunk in (30, 5000):
        got = embedding_dedup.duplicate_vectors(vectors, chunk_points=chunk).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert embedding_dedup.duplicate_vectors(vectors.limit(0)).isEmpty()


def test_search_finds_nine_in_ten_and_orders_ties_by_id(spark):
    vectors, rows = make_vectors(spark)
    good, near = cosines(rows)
    ids = np.array([r[0] for r in good])
    found = {}
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in np.flatnonzero(ids % 10 == 0):
        best = [j for j in np.lexsort((ids, -near[i].round(12))) if j != i][:5]
        hits += len({x for x, _ in found[ids[i]]} & set(ids[best].tolist()))
        assert len(found[ids[i]]) == 5 and ids[i] not in {x for x, _ in found[ids[i]]}
    assert hits >= 0.9 * 5 * len(found)
    assert [x for x, _ in found[210]] == [1, 200, 201, 202, 203]
    assert neighbours.nearest_vectors(vectors.limit(0), F.lit(True)).isEmpty()


def test_few_vectors_give_five_neighbours_or_all_there_are():
    rng = np.random.default_rng(2)
    for n in range(2, 13):
        ids, points = np.arange(n), rng.normal(size=(n, 16))
        found = neighbours.search_block(ids, points, ids, points)
        assert np.bincount([q for q, _, _ in found], minlength=n).tolist() == [min(5, n - 1)] * n


def test_many_copies_of_one_vector_do_not_hide_the_neighbours_of_others():
    rng, n = np.random.default_rng(1), 8192
    points = rng.normal(size=(n, 64))
    points[:, 0] += 4  # a direction that all share
    points[: n // 3] = points[0]
    ids, asked = rng.permutation(n), np.arange(n // 3, n // 3 + 300)
    found = {(q, i) for q, i, _ in neighbours.search_block(ids, points, ids[asked], points[asked])}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (units[asked] @ units.T).round(12)
    near[np.arange(len(asked)), asked] = -2
    best = {(ids[i], ids[j]) for i, row in zip(asked, near) for j in np.lexsort((ids, -row))[:5]}
    assert len(found & best) >= 0.9 * len(best)


def test_rules_and_learned_verdicts(spark):
    urls = {
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/?x": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.example.com/fr": ("a.example.com", "/fr", "com/", "allow"),
        "http://b.net/es/x#y": ("b.net", "/es/x", "net/es/", "block"),
        "http://notexample.com?/en/": ("notexample.com", "", None, "allow"),
        "https://mega-casino-bets.org/a": ("mega-casino-bets.org", "/a", None, "block"),
        "https://city-library.org/a": ("city-library.org", "/a", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    for r, want in zip(rows, urls.values(), strict=True):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ((want[3],) if want[3] else ("allow", "block"))
    nothing = spark.createDataFrame([], "url string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(pages, (), nothing).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_model_judges_names_it_has_not_seen(spark):
    # Made-up site names; none of them is in the table that the model learns from.
    unwanted = ["royalcasinohall", "mega-poker-tables", "pillsdirect", "sexy-cams-live", "bannerserver", "quickloans-now", "slotsmania",
                "pornvault", "replicastore", "betting-tips-pro", "cheapviagrastore", "warezdepot"]
    ordinary = ["old-town-library", "chessfriends", "railwaymodels", "orchestra-north", "historytrail", "schoolbus-plan", "kitchentable",
                "village-museum", "weatherstation", "bookshelf-notes", "forestpath", "astronomynight"]
    pages = spark.createDataFrame([(i, f"https://www.{n}.org/a/{i}") for i, n in enumerate(unwanted + ordinary)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, ()).collect()}
    right = sum((verdicts[i] == "block") == (i < len(unwanted)) for i in verdicts)
    assert right >= 0.9 * len(verdicts)


def test_addresses_of_any_length_take_time_in_proportion(spark):
    pages = spark.createDataFrame([(1, "https://city-library.org/" + "books/" * 170_000), (2, "http://\U0001f600.org/é")], "page_id long, url string")
    begin = time.perf_counter()
    assert [r.verdict for r in url_filter.judge_urls(pages).orderBy("page_id").collect()][0] == "allow"
    assert time.perf_counter() - begin < 60
    grams = url_filter.with_ngrams(spark.createDataFrame([("aé\U0001f600", "/b")], "host string, path string")).first().ngrams
    text = "^aé\U0001f600 /b$"
    assert grams == [text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)]
