"""Similar artists against the exact similarity of all pairs, and on groups of artists with one audience."""

import os

import pytest
from row_checks import data_dir, duck_for

from playlog.plans import similar


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_estimates_find_the_similar_pairs(spark, size):
    exact = {(a, b): s for a, b, s in duck_for(data_dir(size)).execute(similar.ARTIST_SIMILARITY_EXACT_SQL).fetchall()}
    rows = similar.approx_artist_similarity(spark, data_dir(size)).collect()
    assert len({(r.artist_a, r.artist_b) for r in rows}) == len(rows)
    assert all(abs(r.similarity_est - exact[(r.artist_a, r.artist_b)]) < 0.25 for r in rows)

    first = {r.artist_b: r.artist_a for r in rows if r.same_listeners}
    found = {(r.artist_a, r.artist_b) for r in rows}

    def is_found(a, b):
        a, b = sorted((first.get(a, a), first.get(b, b)))
        return a == b or (a, b) in found

    wanted = [pair for pair, s in exact.items() if s >= 0.5]
    assert len(wanted) > 10
    assert sum(is_found(*pair) for pair in wanted) >= 0.9 * len(wanted)


def test_artists_with_one_audience_give_one_row_each(spark):
    same = [(f"a{i:03}", 1) for i in range(300)] * 2
    others = [("b", u) for u in range(10, 20)] + [("c", u) for u in range(10, 21)] + [(None, 1), ("d", None)]
    rows = similar.similar_artists(spark.createDataFrame(same + others, "artist string, userId long")).collect()
    assert sorted((r.artist_a, r.artist_b) for r in rows if r.artist_a != "b") == [("a000", f"a{i:03}") for i in range(1, 300)]
    (near,) = [r for r in rows if r.artist_a == "b"]
    assert (near.artist_b, near.listeners_a, near.listeners_b) == ("c", 10, 11)
    assert near.similarity_est > 0.7


def test_a_log_without_plays_has_no_similar_artists(spark):
    assert similar.similar_artists(spark.createDataFrame([], "artist string, userId long")).count() == 0
