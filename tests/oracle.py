"""Run a job and its reference SQL over the same tables and compare rows."""

import math

import duckdb

TABLES = ["posts", "feed_posts", "feeds", "stop_words", "author_profiles"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((_norm(tuple(r)) for r in cur.fetchall()), key=_key)


def spark_rows(df):
    return list(df.columns), sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def assert_same(df, tables_dir, sql):
    got_cols, got = spark_rows(df)
    exp_cols, exp = duck_rows(tables_dir, sql)
    assert got_cols == exp_cols
    assert len(got) == len(exp)
    assert got == exp


def same_rows(a, b) -> bool:
    """Whether two DataFrames hold the same multiset of rows."""
    return spark_rows(a)[1] == spark_rows(b)[1]
