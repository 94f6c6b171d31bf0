"""Row-preserving transforms from bronze to silver and from silver to gold.

* ``add_state_name``: left join to the region lookup (broadcast after a size check).
* ``drop_columns``: remove identifying columns; names absent from the frame are ignored.
* ``add_date_id``: the UTC event day as 'yyyy-MM-dd'.
* ``select_song_dimensions`` and ``join_songs``: the gold join of plays to the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import date_id, date_id_in_zone
from playlog.session import DEFAULT_BROADCAST_MAX_ROWS, maybe_broadcast
from playlog.sources.lookups import state_lookup
from playlog.specs import SONG_DIMENSION_COLUMNS

# The region lookup has a few dozen rows; anything beyond this is not a lookup.
STATE_LOOKUP_MAX_ROWS = 100_000
# Bytes of a song lookup, which holds every name twice, that are sent to every executor.
RESOLVED_MAX_BYTES = 32 << 20


def add_state_name(events: DataFrame, codes: DataFrame, state_col: str = "state") -> DataFrame:
    """Add ``stateName`` for each event; unmatched or NULL codes give NULL.

    Codes are compared exactly (case matters) after trimming the lookup side.
    Every event row is kept exactly once.
    """
    lookup = maybe_broadcast(state_lookup(codes), STATE_LOOKUP_MAX_ROWS).withColumnRenamed(
        "stateCode", "_state_code"
    )
    joined = events.join(lookup, events[state_col] == lookup["_state_code"], "left")
    return joined.drop("_state_code")


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop `columns`; names the frame lacks are ignored."""
    return df.drop(*columns)


def add_date_id(df: DataFrame, ts_col: str = "ts", zone: str | None = None) -> DataFrame:
    """Add ``date_id``, the calendar day of epoch-ms `ts_col` (UTC unless `zone`)."""
    day = date_id(ts_col) if zone in (None, "UTC") else date_id_in_zone(ts_col, zone)
    return df.withColumn("date_id", day)


def select_song_dimensions(catalog: DataFrame) -> DataFrame:
    """The catalog columns that gold plays carry, in their gold order."""
    return catalog.select(*SONG_DIMENSION_COLUMNS)


def join_songs(plays: DataFrame, catalog: DataFrame,
               broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join plays to every catalog row with the same artist and title.

    The comparison is exact; NULL never matches; an unmatched play vanishes and
    a play matching k catalog rows gives k rows.  ``artist`` and ``song`` are
    dropped and the catalog columns follow the play columns.

    The catalog does not grow with event volume, so it is broadcast when its
    checked size allows and no play is shuffled.  A larger catalog falls back
    to a sort-merge join on (artist, title), where adaptive skew handling splits
    the partition of a hit song.
    """
    dims = maybe_broadcast(select_song_dimensions(catalog), broadcast_max_rows)
    cond = (plays["artist"] == dims["artist_name"]) & (plays["song"] == dims["title"])
    play_cols = [plays[c] for c in plays.columns if c not in ("artist", "song", "date_id")]
    tail = [plays["date_id"]] if "date_id" in plays.columns else []
    return plays.join(dims, cond, "inner").select(*play_cols, *[dims[c] for c in SONG_DIMENSION_COLUMNS], *tail)


def loose_spelling(text: Column | str) -> Column:
    """`text` in lower case and without surrounding spaces, tabs and line ends."""
    return F.lower(F.btrim(text, F.lit(" \t\n\r")))


def resolve_songs(plays: DataFrame, catalog: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                  also=()) -> DataFrame:
    """Add ``song_id`` and ``match`` to every play, each kept exactly once.

    The smallest song id with the same artist and title counts (``exact``), else the
    smallest one whose spelling agrees loosely (``loose``), else none (``none``).  The
    catalog is reduced to one id per spelling first, so songs listed twice change nothing.
    `also` names catalog columns to add; they have to be equal in all rows of a song id.

    Equal spellings agree loosely too, so one lookup by the loose spelling, which lists the
    exact ones under it, serves both: a single table is broadcast.
    """
    exact = (catalog.where(F.col("song_id").isNotNull())
             .groupBy("artist_name", "title").agg(F.min(F.struct("song_id", *also)).alias("_song")))
    lookup = (exact.groupBy(loose_spelling("artist_name").alias("_artist"), loose_spelling("title").alias("_title"))
              .agg(F.min("_song").alias("_loose"), F.collect_list(F.struct("artist_name", "title", "_song")).alias("_spelled"))
              .where(F.col("_artist").isNotNull() & F.col("_title").isNotNull()))
    same = (loose_spelling("artist") == F.col("_artist")) & (loose_spelling("song") == F.col("_title"))
    out = plays.join(maybe_broadcast(lookup, broadcast_max_rows, RESOLVED_MAX_BYTES), same, "left")
    equal = F.filter("_spelled", lambda s: (s["artist_name"] == F.col("artist")) & (s["title"] == F.col("song")))
    out = out.withColumn("_exact", F.get(equal, F.lit(0))["_song"])
    song = F.coalesce("_exact", "_loose")
    match = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_loose").isNotNull(), "loose").otherwise("none")
    return out.select(*plays.columns, *[song[c].alias(c) for c in ("song_id", *also)], match.alias("match"))
