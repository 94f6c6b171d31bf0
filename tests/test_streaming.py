"""Stream jobs on small files the tests write: restarts, late rows, replays.

Each test feeds files one by one (one file per micro-batch), stops, adds more
files and restarts from the same checkpoint.  All rows are made up.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.plans.rollups import read_rollup
from playlog.sources.bronze import bronze_from_table
from playlog.specs import LISTEN
from playlog.streaming import continuous, counters, ingest, stateful
from playlog.streaming.runner import drain, table_stream

UTC = dt.timezone.utc
T0 = 1772409600000  # 2026-03-02 00:00 UTC
MIN = 60_000

PLAY_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("song", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("sessionId", T.IntegerType()), T.StructField("auth", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("itemInSession", T.IntegerType()),
    T.StructField("city", T.StringType()), T.StructField("zip", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("userAgent", T.StringType()),
    T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    T.StructField("userId", T.LongType()), T.StructField("lastName", T.StringType()),
    T.StructField("firstName", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("registration", T.LongType()), T.StructField("tag", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def play(ts, user=1, item=0, arrived=None, state="CA", song="x"):
    return ("A", song, 200.0, ts, 10 + user, "Logged In", "free", item, "C", "01234", state, "ua", 0.0, 0.0,
            user, "L", "F", "F", 5, "grp-a", at(arrived if arrived is not None else (ts or T0)))


class Feed:
    """A folder that receives one Parquet file per call, with increasing file times."""

    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.root = tempfile.mkdtemp(prefix="playlog-feed-")
        self.folder = os.path.join(self.root, "in")
        os.makedirs(self.folder)
        self.n = 0

    def add(self, rows):
        tmp = os.path.join(self.root, f"tmp{self.n}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        target = os.path.join(self.folder, f"{self.n:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        t = 1_700_000_000 + self.n
        os.utime(target, (t, t))
        self.n += 1

    def stream(self):
        return table_stream(self.spark, self.folder, self.schema, max_files_per_trigger=1)

    def path(self, name):
        return os.path.join(self.root, name)


def codes(spark):
    return spark.createDataFrame([("CA ", "California")], "stateCode string, stateName string")


def test_silver_stream_restart_neither_loses_nor_repeats(spark):
    feed = Feed(spark, PLAY_SCHEMA)
    feed.add([play(T0 + 1), play(T0 + 1), play(None)])
    feed.add([play(T0 + 2, state="ZZ")])
    drain(continuous.start_silver_stream(feed.stream(), codes(spark), feed.path("out"), feed.path("cp")))
    feed.add([play(T0 + 86_400_000 + 3)])
    drain(continuous.start_silver_stream(feed.stream(), codes(spark), feed.path("out"), feed.path("cp")))
    out = continuous.read_silver_sink(spark, feed.path("out")).select(*LISTEN.silver_columns)
    rows = sorted((r.ts, r.stateName, r.date_id) for r in out.collect() if r.ts is not None)
    assert rows == [(T0 + 1, "California", "2026-03-02")] * 2 + [(T0 + 2, None, "2026-03-02"),
                                                                  (T0 + 86_400_003, "California", "2026-03-03")]
    assert out.where(F.col("ts").isNull() & F.col("date_id").isNull()).count() == 1


def test_minute_counter_counts_late_rows_in_their_window(spark):
    feed = Feed(spark, PLAY_SCHEMA)
    feed.add([play(T0 + 5), play(T0 + MIN + 5)])
    feed.add([play(T0 + 2 * MIN)])
    drain(counters.start_plays_per_minute(feed.stream(), feed.path("t"), feed.path("cp")))
    feed.add([play(T0 + 7, arrived=T0 + 5 * 86_400_000), play(None)])
    drain(counters.start_plays_per_minute(feed.stream(), feed.path("t"), feed.path("cp")))
    got = sorted(map(tuple, counters.read_minute_table(spark, feed.path("t")).collect()))
    assert got == [(T0, 2), (T0 + MIN, 1), (T0 + 2 * MIN, 1)]


def test_late_router_splits_at_day_close(spark):
    feed = Feed(spark, PLAY_SCHEMA)
    end = T0 + 86_400_000
    feed.add([play(T0 + 1, arrived=end + 10 * MIN - 1), play(T0 + 2, arrived=end + 10 * MIN)])
    feed.add([play(T0 + 3, arrived=end + 3 * 86_400_000), play(None, arrived=end + 3 * 86_400_000)])
    drain(counters.start_late_row_router(feed.stream(), feed.path("main"), feed.path("side"), feed.path("cp")))
    got = sorted(map(tuple, counters.late_rows_by_day(spark, feed.path("side"), PLAY_SCHEMA).collect()))
    assert got == [("2026-03-02", "2026-03-03", 1), ("2026-03-02", "2026-03-06", 1)]


def test_dedupe_keeps_first_arrival_across_batches_and_restarts(spark):
    schema = T.StructType([T.StructField("sessionId", T.IntegerType()), T.StructField("itemInSession", T.IntegerType()),
                           T.StructField("page", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("level", T.StringType()), T.StructField("arrived_at", T.TimestampType())])
    feed = Feed(spark, schema)
    feed.add([(1, 0, "Home", T0, "late", at(T0 + 2000)), (1, 0, "Home", T0, "first", at(T0 + 1000)),
              (None, None, None, None, "n1", at(T0 + 1000))])
    drain(stateful.start_first_arrival_dedupe(feed.stream(), feed.path("t"), feed.path("cp")))
    feed.add([(1, 0, "Home", T0, "replay", at(T0 + 9_000_000)), (None, None, None, None, "n2", at(T0 + 9_000_000)),
              (1, 1, "Home", T0 + 5, "other", at(T0 + 9_000_000))])
    drain(stateful.start_first_arrival_dedupe(feed.stream(), feed.path("t"), feed.path("cp")))
    got = sorted(r.level for r in stateful.read_deduped(spark, feed.path("t"), schema).collect())
    assert got == ["first", "n1", "other"]


def test_dedupe_shuffles_only_rows_that_occur_again(spark, monkeypatch):
    schema = T.StructType([T.StructField("sessionId", T.IntegerType()), T.StructField("itemInSession", T.IntegerType()),
                           T.StructField("page", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("arrived_at", T.TimestampType())])
    feed, written = Feed(spark, schema), []
    write = stateful.write_batch

    def record(df, *args, **options):
        written.append((str(df._jdf.queryExecution().executedPlan()).count("Exchange hashpartitioning"), options))
        write(df, *args, **options)

    monkeypatch.setattr(stateful, "write_batch", record)
    feed.add([(1, 0, "Home", T0, at(T0 + 1)), (1, 0, "Home", T0, at(T0 + 2)), (1, 1, "Home", T0, at(T0 + 2))])
    drain(stateful.start_first_arrival_dedupe(feed.stream(), feed.path("t"), feed.path("cp")))
    assert written == [(1, {"skip_empty": False, "rebalance": False})]
    assert stateful.read_deduped(spark, feed.path("t"), schema).count() == 2


def test_failed_login_alert_fires_once(spark):
    schema = T.StructType([T.StructField("userId", T.LongType()), T.StructField("ts", T.LongType()),
                           T.StructField("success", T.BooleanType()), T.StructField("arrived_at", T.TimestampType())])
    feed = Feed(spark, schema)
    a = at(T0)
    feed.add([(7, T0 + 1, False, a), (7, T0 + 1, False, a), (7, T0 + 2, False, a), (8, T0 + 1, True, a)])
    feed.add([(7, T0 + 3, False, a), (7, T0 + 11 * MIN, False, a)])
    feed.add([(7, T0 + 4, False, a), (None, T0 + 4, False, a)])
    drain(stateful.start_failed_login_alerts(feed.stream(), feed.path("s"), feed.path("cp")))
    assert sorted(map(tuple, stateful.alert_windows(spark, feed.path("s")).collect())) == [(7, T0, 4)]
    log = stateful.alert_log(spark, feed.path("s")).collect()
    assert [(r.userId, r.window_start, r.failures) for r in log] == [(7, T0, 3)]


def test_session_windows_merge_on_late_rows(spark):
    feed = Feed(spark, PLAY_SCHEMA)
    feed.add([play(T0), play(T0 + 10 * MIN), play(T0 + 50 * MIN), play(T0, user=2)])
    feed.add([play(T0 + 10 * MIN)])
    drain(stateful.start_session_windows(feed.stream(), feed.path("s"), feed.path("cp")))
    first = sorted(map(tuple, stateful.read_sessions(spark, feed.path("s")).collect()))
    assert first == [(1, T0, T0 + 10 * MIN, 2), (1, T0 + 50 * MIN, T0 + 50 * MIN, 1), (2, T0, T0, 1)]
    feed.add([play(T0 + 30 * MIN, arrived=T0 + 86_400_000)])
    drain(stateful.start_session_windows(feed.stream(), feed.path("s"), feed.path("cp")))
    after = sorted(map(tuple, stateful.read_sessions(spark, feed.path("s")).collect()))
    assert after == [(1, T0, T0 + 50 * MIN, 4), (2, T0, T0, 1)]


def test_session_windows_compare_only_plays_that_arrived_together(spark, monkeypatch):
    feed, compared, broadcast = Feed(spark, PLAY_SCHEMA), [], stateful.maybe_broadcast
    monkeypatch.setattr(stateful, "maybe_broadcast", lambda df: compared.append(df.count()) or broadcast(df))
    first, tagged = play(T0), list(play(T0))
    tagged[-5:-1] = None, "F", 5, "grp-a"  # the values of `first`, except for one that is missing
    other = list(play(T0))
    other[-5:-1] = "F", None, 5, "grp-a"
    feed.add([first, first, tuple(tagged), tuple(other)])
    feed.add([play(T0 + MIN, arrived=T0 + MIN)])
    feed.add([first, play(T0 + 2 * MIN, arrived=T0)])
    drain(stateful.start_session_windows(feed.stream(), feed.path("s"), feed.path("cp")))
    assert compared == [0, 0, 3]
    assert [tuple(r) for r in stateful.read_sessions(spark, feed.path("s")).collect()] == [(1, T0, T0 + 2 * MIN, 5)]


def test_live_login_rollup_survives_restarts_and_replays(spark):
    schema = bronze_from_table(spark.createDataFrame([], PLAY_SCHEMA), "auth").drop("landing_date").schema
    row = lambda ts, level="free", state="CA", success=True: (
        ts, 1, level, 0, "C", "01234", state, "ua", 0.0, 0.0, 7, "L", "F", None, 5, success, at(ts or T0))
    feed = Feed(spark, schema)
    run = lambda cp: drain(counters.start_rollup(feed.stream(), "auth", codes(spark), feed.path("r"), feed.path(cp)))
    feed.add([row(T0), row(T0), row(T0 + 1, None), row(None), row(T0 + 60 * MIN, state=None, success=None)])
    run("cp")
    feed.add([row(T0 + 2), row(T0 - 24 * 60 * MIN)])  # a late row comes with a new one
    run("cp")
    got = lambda: sorted(((r.hour, r.level, r.stateName, r.success, r["count"])
                          for r in read_rollup(spark, feed.path("r"), "auth").collect()), key=str)
    want = [(T0 - 24 * 60 * MIN, "free", "California", "true", 1), (T0, "free", "California", "true", 3),
            (T0, None, "California", "true", 1), (T0 + 60 * MIN, "free", None, None, 1)]
    assert got() == sorted(want, key=str)
    run("other")  # everything once more, into the same table
    assert got() == sorted(want, key=str)


def test_ingest_restart_keeps_objects_of_event_logs_only(spark):
    root = tempfile.mkdtemp(prefix="playlog-logs-")
    logs = os.path.join(root, "logs")

    def write_log(host, name, lines, age_days=0):
        d = os.path.join(logs, host)
        os.makedirs(d, exist_ok=True)
        p = os.path.join(d, name)
        with open(p, "w", encoding="utf-8") as f:
            for line_id, arrived_ms, text in lines:
                f.write(f"{line_id}\t{arrived_ms * 1000}\t{text}\n")
        t = 1_700_000_000 - age_days * 86_400
        os.utime(p, (t, t))

    # Made-up collector lines: good objects, a cut-off record, an array and a heartbeat.
    write_log("h1", "listen_events", [(1, T0, '{"ts": 1}'), (2, T0, '{"ts": 2'), (3, T0 + 86_400_000, ' {"a":\t"bc"} ')])
    write_log("h1", "heartbeat_events", [(4, T0, '{"ok": true}')])
    glob = os.path.join(logs, "*", "*")
    drain(ingest.start_ingest(spark, glob, os.path.join(root, "bronze"), os.path.join(root, "cp"), 1))
    write_log("h2", "status_change_events", [(5, T0, '{"ts": 5}'), (6, T0, "[1]"), (7, T0, "")], age_days=30)
    drain(ingest.start_ingest(spark, glob, os.path.join(root, "bronze"), os.path.join(root, "cp"), 1))
    got = sorted((r.line_id, r.kind, str(r.landing_date), r.line)
                 for r in ingest.read_bronze_lines(spark, os.path.join(root, "bronze")).collect())
    assert got == [(1, "listen", "2026-03-02", '{"ts": 1}'), (3, "listen", "2026-03-03", ' {"a":\t"bc"} '),
                   (5, "status", "2026-03-02", '{"ts": 5}')]


def test_gold_stream_restart_joins_every_play_once(spark):
    feed = Feed(spark, PLAY_SCHEMA)
    catalog = spark.createDataFrame(
        [("S1", "x", "A", "AR", "R", 2000, 1.0, 1, 0.5, -3.0, 1, 100.0, 0.1, 0.2),
         ("S2", "x", "A", "AR", "R", 2000, 1.0, 1, 0.5, -3.0, 1, 100.0, 0.1, 0.2)],
        "song_id string, title string, artist_name string, artist_id string, release string, year int, "
        "duration double, key int, key_confidence double, loudness double, mode int, tempo double, "
        "song_hotttnesss double, artist_hotttnesss double")
    feed.add([play(T0 + 1), play(T0 + 2, song="unknown"), play(None)])
    drain(continuous.start_gold_stream(feed.stream(), codes(spark), catalog, feed.path("g"), feed.path("cp")))
    feed.add([play(T0 + 3)])
    drain(continuous.start_gold_stream(feed.stream(), codes(spark), catalog, feed.path("g"), feed.path("cp")))
    got = sorted((r.ts, r.song_id) for r in continuous.read_gold_sink(spark, feed.path("g")).collect())
    assert got == [(T0 + 1, "S1"), (T0 + 1, "S2"), (T0 + 3, "S1"), (T0 + 3, "S2")]
