"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

import math
import os

import duckdb

DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "TINYINT": "tinyint", "SMALLINT": "smallint",
              "DOUBLE": "double", "FLOAT": "float", "VARCHAR": "string", "DATE": "date",
              "BOOLEAN": "boolean", "TIMESTAMP": "timestamp", "BLOB": "binary"}


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    types = [str(t) for t in con.execute(f"DESCRIBE {sql}").fetchall()] if False else None
    desc = con.execute(f"DESCRIBE ({sql})").fetchall()
    types = [DUCK_TYPES.get(d[1], d[1].lower()) for d in desc]
    return cols, types, rows


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_matches(df, data_dir: str, sql: str, digits: int = 9, check_types: bool = True):
    cols, types, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    if check_types:
        spark_types = [t for _, t in df.dtypes]
        assert spark_types == types, list(zip(cols, spark_types, types))
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
