"""Estimates, samples, PageRank and models against brute force, exact counts and held-out quality."""

import numpy as np

from playlog.plans import approx, graph
from playlog.sources import tables


def test_daily_listener_estimates_within_five_percent(spark, sf01, duck):
    est = {r[0]: r[1] for r in approx.approx_daily_listeners(spark, sf01).collect()}
    exact = dict(duck.execute(approx.APPROX_DAILY_LISTENERS_EXACT_SQL).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_song_estimates_within_five_percent(spark, sf01, duck):
    est = {r[0]: r[1] for r in approx.approx_distinct_songs_by_state(spark, sf01).collect()}
    exact = dict(duck.execute(approx.APPROX_DISTINCT_SONGS_BY_STATE_EXACT_SQL).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_top_songs_cover_heavy_hitters_with_small_error(spark, sf01, duck):
    exact = {(a, s): n for a, s, n in duck.execute(approx.TOP_SONGS_EXACT_SQL).fetchall()}
    n = sum(exact.values())
    top = approx.approx_top_songs(spark, sf01).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    reported = {(r.artist, r.song) for r in top}
    assert all(p in reported for p, c in exact.items() if c > 0.02 * n)
    assert all(abs(r.est_plays - exact[(r.artist, r.song)]) <= 0.001 * n for r in top)


def test_misra_gries_bound_holds_when_counters_overflow(spark, sf01, duck):
    exact = {(a, s): c for a, s, c in duck.execute(approx.TOP_SONGS_EXACT_SQL).fetchall()}
    n = sum(exact.values())
    k = 20
    pairs = tables.listen_events(spark, sf01, ["artist", "song"]).where("artist IS NOT NULL AND song IS NOT NULL")
    est = {(r.artist, r.song): r.est for r in approx.heavy_hitters(pairs.repartition(5), k).collect()}
    assert 0 < len(est) <= 5 * k
    for pair, c in exact.items():
        e = est.get(pair, 0)
        assert c - n / (k + 1) - 1e-9 <= e <= c


def test_sample_is_reproducible_and_within_bounds(spark, sf01):
    s1 = approx.sample_plays_by_level(spark, sf01, seed=3)
    s2 = approx.sample_plays_by_level(spark, sf01, seed=3)
    assert sorted(map(str, s1.collect())) == sorted(map(str, s2.collect()))
    n = {r[0]: r[1] for r in tables.listen_events(spark, sf01).groupBy("level").count().collect()}
    k = {r[0]: r[1] for r in s1.groupBy("level").count().collect()}
    for level, total in n.items():
        assert abs(k.get(level, 0) - 0.01 * total) <= 4 * np.sqrt(0.0099 * total) + 1


def test_pagerank_matches_power_iteration(spark, sf01):
    nodes, edges = graph.song_transitions(tables.listen_events(spark, sf01))
    ids = [r.id for r in nodes.collect()]
    idx = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for r in edges.collect():
        m[idx[r.dst], idx[r.src]] += r.w
    out = m.sum(0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(len(ids), 1 / len(ids))
    for _ in range(1000):
        nx = 0.15 / len(ids) + 0.85 * (p @ x + x[out == 0].sum() / len(ids))
        done = np.abs(nx - x).sum() < 1e-10
        x = nx
        if done:
            break
    ranks = {(r.artist, r.song): r["rank"] for r in graph.song_transition_rank(spark, sf01).collect()}
    names = {r.id: (r.artist, r.song) for r in nodes.collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert max(abs(ranks[names[i]] - x[idx[i]]) for i in ids) < 1e-9


def test_pagerank_on_a_tiny_graph(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 1.0)], "src long, dst long, w double")
    r = {x.id: x["rank"] for x in graph.pagerank(nodes, edges).collect()}
    assert abs(sum(r.values()) - 1) < 1e-12 and r[2] > r[1] and abs(r[1] - r[3]) < 1e-12


def test_label_propagation_separates_disjoint_tastes(spark):
    # Made-up listeners: users 1-3 share songs a, b; users 4-6 share c, d; user 9 plays everything.
    rows = [(u, s, 3.0) for u in (1, 2, 3) for s in (101, 102)] + [(u, s, 3.0) for u in (4, 5, 6) for s in (103, 104)]
    rows += [(9, s, 1.0) for s in (101, 102, 103, 104)]
    edges = spark.createDataFrame(rows, "userId long, song_key long, w double")
    labels = {r.userId: r.label for r in graph.label_propagation(edges).collect()}
    assert labels[1] == labels[2] == labels[3]
    assert labels[4] == labels[5] == labels[6]
    assert labels[1] != labels[4]
