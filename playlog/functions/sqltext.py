"""Shared fragments for the DuckDB statements that state what each query returns.

Each query module keeps its reference statement as a top-level constant next to
the query; tests run it in DuckDB over the same warehouse folder and compare.
"""

# UTC calendar day of epoch-ms ts as 'yyyy-MM-dd'.
DATE_ID = "CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR)"

# Start of the UTC hour of epoch-ms ts.
HOUR = "(ts - ts % 3600000)"

# The trimmed region lookup.
STATE_LOOKUP = (
    "(SELECT regexp_replace(stateCode, '^\\s+|\\s+$', '', 'g') AS code, min(stateName) AS stateName "
    "FROM state_codes GROUP BY 1)"
)

SILVER_LISTEN = f"""(SELECT l.artist, l.song, l.duration, l.ts, l.auth, l.level, l.city, l.state, l.userAgent,
        l.gender, l.registration, s.stateName, {DATE_ID.replace('ts', 'l.ts')} AS date_id
   FROM listen_events l LEFT JOIN {STATE_LOOKUP} s ON l.state = s.code)"""

GOLD_LISTEN = f"""(SELECT p.duration, p.ts, p.auth, p.level, p.city, p.state, p.userAgent, p.gender,
        p.registration, p.stateName, c.year, c.key, c.key_confidence, c.loudness, c.song_hotttnesss,
        c.tempo, c.artist_name, c.song_id, c.title, p.date_id
   FROM {SILVER_LISTEN} p JOIN songs c ON p.artist = c.artist_name AND p.song = c.title
  WHERE p.date_id IS NOT NULL)"""


def silver_sql(table: str, columns: list[str]) -> str:
    """Silver rows of an event table: the given columns, region name and event day."""
    cols = ", ".join(f"e.{c}" for c in columns if c not in ("stateName", "date_id"))
    day = DATE_ID.replace("ts", "e.ts")
    return (f"SELECT {cols}, s.stateName, {day} AS date_id "
            f"FROM {table} e LEFT JOIN {STATE_LOOKUP} s ON e.state = s.code")


def rollup_sql(source: str, dims: list[str], casts: dict) -> str:
    """Flat hourly count rollup of `source` over `dims`, with dimension casts."""
    sel = ", ".join(f"CAST({d} AS {casts[d]}) AS {d}" if d in casts else d for d in dims)
    return (f"SELECT {HOUR} AS hour, {sel}, count(*) AS count FROM {source} "
            f"WHERE ts IS NOT NULL GROUP BY ALL")
