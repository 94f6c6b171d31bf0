"""Each report against its reference statement, run in DuckDB over the same tables."""

import pytest
from playlog.operators.enrich import resolve_songs


def test_songs_are_resolved_with_one_lookup(spark):
    catalog = spark.createDataFrame(
        [("s3", "Abba", "One", "r1"), ("s1", "ABBA ", "one", "r2"), ("s2", "Abba", "One", "r3"), (None, "Abba", "Two", "r4"),
         ("s5", None, "One", "r5")],
        "song_id string, artist_name string, title string, artist_id string")
    plays = spark.createDataFrame(
        [(1, "Abba", "One"), (1, "Abba", "One"), (2, "abba", "ONE"), (3, "Abba", "Two"), (4, None, "One")],
        "userId int, artist string, song string")
    found = resolve_songs(plays, catalog, also=["artist_id"])
    rows = sorted((r.userId, r.song_id, r.artist_id, r.match) for r in found.collect())
    assert rows == [(1, "s2", "r3", "exact")] * 2 + [(2, "s1", "r2", "loose"), (3, None, None, "none"), (4, None, None, "none")]
    assert str(found._jdf.queryExecution().optimizedPlan()).count("Join") == 1
