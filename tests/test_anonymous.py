"""Released plays on a small log whose groups need each of the passes."""

from playlog.plans import anonymous


def test_plays_lose_only_what_singles_their_listeners_out(spark):
    # Made-up listeners; the agent of user 3 and the city of user 4 are theirs alone.
    people = [(1, "free", "F", "CA", "Fresno", "x"), (2, "free", "F", "CA", "Fresno", "x"),
              (3, "free", "F", "CA", "Fresno", "y"), (4, "free", "F", "CA", "Davis", "x"),
              (5, "paid", None, "CA", None, "x"), (6, "paid", None, "CA", None, "x"),
              (None, "paid", None, "CA", None, "x"), (None, "paid", "M", "NY", "Troy", "x")]
    plays = spark.createDataFrame(
        [("A", "s", 1.0, i, *p) for i, p in enumerate(people)] * 2,
        "artist string, song string, duration double, ts long, userId long, level string, gender string, state string, "
        "city string, userAgent string")
    got = {r.ts: tuple(r)[4:] for r in anonymous.anonymous_plays(plays, 2).collect()}
    shared = ("free", "F", "CA", "Fresno", "x", 1)
    no_gender = ("paid", None, "CA", None, "x", 1)
    # Users 3 and 4 are the only ones left after the first pass; they share level, gender and state.
    assert got == {0: shared, 1: shared, 2: ("free", "F", "CA", None, None, 3), 3: ("free", "F", "CA", None, None, 3),
                   4: no_gender, 5: no_gender, 6: no_gender}
    assert anonymous.anonymous_plays(plays, 2).count() == 14
    assert anonymous.anonymous_plays(plays, 7).count() == 0
    assert anonymous.anonymous_plays(plays.limit(0), 2).count() == 0
