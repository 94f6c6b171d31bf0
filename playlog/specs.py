"""Declared schemas, identifier columns and rollup dimensions per event kind.

The four event kinds differ only in data: which fields they declare, which
columns silver removes, and which dimensions their hourly rollup keeps.  One
frozen spec per kind carries that data so every job is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KINDS = ("auth", "listen", "page_view", "status")

# Log files are named after the kind; the subscription log uses the longer name.
FILE_TO_KIND = {
    "auth_events": "auth",
    "listen_events": "listen",
    "page_view_events": "page_view",
    "status_change_events": "status",
}
KIND_TO_TABLE = {kind: table for table, kind in FILE_TO_KIND.items()}
KIND_ALIASES = {"status_change": "status"}

# Columns that identify a person or a session; silver drops them.
IDENTIFIERS = ("itemInSession", "sessionId", "zip", "firstName", "lastName", "lon", "lat", "userId")
# Song fields that page views carry only on plays; silver page views drop them too.
PAGE_VIEW_SONG_FIELDS = ("artist", "song", "duration")

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()

# Fields every kind declares, in declared order.
COMMON_FIELDS = (
    ("ts", L), ("sessionId", I), ("level", S), ("itemInSession", I), ("city", S),
    ("zip", S), ("state", S), ("userAgent", S), ("lon", D), ("lat", D), ("userId", L),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", L),
)

# Listener dimensions shared by all four rollups.
COMMON_DIMENSIONS = ("level", "city", "state", "stateName", "gender", "userAgent", "registration")


@dataclass(frozen=True)
class KindSpec:
    """What distinguishes one event kind: its bronze schema, the columns silver
    removes, the silver column order and the extra rollup dimensions."""

    kind: str
    fields: tuple
    dropped: tuple
    silver_columns: tuple
    rollup_extra: tuple
    rollup_casts: tuple = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])

    @property
    def field_names(self) -> tuple:
        return tuple(n for n, _ in self.fields)

    @property
    def rollup_dimensions(self) -> tuple:
        return COMMON_DIMENSIONS + self.rollup_extra


def _fields(*names_types):
    return tuple(names_types)


LISTEN = KindSpec(
    kind="listen",
    fields=_fields(
        ("artist", S), ("song", S), ("duration", D), ("ts", L), ("sessionId", I), ("auth", S),
        ("level", S), ("itemInSession", I), ("city", S), ("zip", S), ("state", S),
        ("userAgent", S), ("lon", D), ("lat", D), ("userId", L), ("lastName", S),
        ("firstName", S), ("gender", S), ("registration", L),
    ),
    dropped=IDENTIFIERS,
    silver_columns=(
        "artist", "song", "duration", "ts", "auth", "level", "city", "state", "userAgent",
        "gender", "registration", "stateName", "date_id",
    ),
    # The listen rollup groups gold rows, which carry the catalog columns.
    rollup_extra=(
        "artist_name", "title", "auth", "song_id", "year", "duration", "key",
        "key_confidence", "loudness", "song_hotttnesss", "tempo",
    ),
    rollup_casts=(("year", "float"), ("key", "float")),
)

PAGE_VIEW = KindSpec(
    kind="page_view",
    fields=COMMON_FIELDS + _fields(
        ("page", S), ("auth", S), ("method", S), ("status", I), ("artist", S), ("song", S),
        ("duration", D),
    ),
    dropped=IDENTIFIERS + PAGE_VIEW_SONG_FIELDS,
    silver_columns=(
        "ts", "page", "auth", "method", "status", "level", "city", "state", "userAgent",
        "gender", "registration", "stateName", "date_id",
    ),
    rollup_extra=("page", "method", "status", "auth"),
    rollup_casts=(("status", "float"),),
)

AUTH = KindSpec(
    kind="auth",
    fields=COMMON_FIELDS + _fields(("success", B)),
    dropped=IDENTIFIERS,
    silver_columns=(
        "ts", "level", "city", "state", "userAgent", "gender", "registration", "success",
        "stateName", "date_id",
    ),
    rollup_extra=("success",),
    rollup_casts=(("success", "string"),),
)

STATUS = KindSpec(
    kind="status",
    fields=COMMON_FIELDS,
    dropped=IDENTIFIERS,
    silver_columns=(
        "ts", "level", "city", "state", "userAgent", "gender", "registration", "stateName",
        "date_id",
    ),
    rollup_extra=(),
)

SPECS = {s.kind: s for s in (AUTH, LISTEN, PAGE_VIEW, STATUS)}


def spec_for(kind: str) -> KindSpec:
    """Spec of an event kind; `status_change` is accepted for `status`."""
    kind = KIND_ALIASES.get(kind, kind)
    if kind not in SPECS:
        raise ValueError(f"unknown event kind {kind!r}; expected one of {', '.join(KINDS)}")
    return SPECS[kind]


# Catalog columns the gold join keeps, in order.
SONG_DIMENSION_COLUMNS = (
    "year", "key", "key_confidence", "loudness", "song_hotttnesss", "tempo", "artist_name",
    "song_id", "title",
)

CATALOG_SCHEMA = T.StructType([
    T.StructField("song_id", S), T.StructField("title", S), T.StructField("artist_name", S),
    T.StructField("artist_id", S), T.StructField("release", S), T.StructField("year", I),
    T.StructField("duration", D), T.StructField("key", I), T.StructField("key_confidence", D),
    T.StructField("loudness", D), T.StructField("mode", I), T.StructField("tempo", D),
    T.StructField("song_hotttnesss", D), T.StructField("artist_hotttnesss", D),
])

GOLD_COLUMNS = (
    "duration", "ts", "auth", "level", "city", "state", "userAgent", "gender", "registration",
    "stateName",
) + SONG_DIMENSION_COLUMNS + ("date_id",)

# Pages that mark a play, an advert and the subscription funnel.
PAGE_NEXT_SONG = "NextSong"
PAGE_ROLL_ADVERT = "Roll Advert"
PAGE_UPGRADE = "Upgrade"
PAGE_SUBMIT_UPGRADE = "Submit Upgrade"
PAGE_CANCEL = "Cancel"
PAGE_CANCELLATION_CONFIRMATION = "Cancellation Confirmation"
PAGE_THUMBS_UP = "Thumbs Up"
PAGE_THUMBS_DOWN = "Thumbs Down"
