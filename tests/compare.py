"""Compare a Spark result with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["play_events", "song_feed", "topic_messages", "schema_registry", "text_lines", "grades", "salaries",
          "documents", "events", "job_starts"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(got, sql: str, base: str) -> None:
    """``got`` (a Spark DataFrame) holds exactly the rows of ``sql`` over the tables at ``base``."""
    g = got.toPandas()
    e = duck(base).execute(sql).df()
    assert list(g.columns) == list(e.columns), (list(g.columns), list(e.columns))
    g, e = normalized(g), normalized(e)
    if not g.equals(e):
        merged = g.merge(e, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"].head(10)
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; differences:\n{diff.to_string()}")
