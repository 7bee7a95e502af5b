"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_tables(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, duck_columns):
    """Spark rows equal DuckDB rows as multisets (floats rounded to 6 places)."""
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_columns], \
        (spark_df.columns, duck_columns)
    got = normalized_rows(tuple(r) for r in spark_df.collect())
    want = normalized_rows(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
