"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            # Tables, not views: filters pushed into DuckDB's Parquet scan can drop NaN values.
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") or isinstance(v, int):
        return v if not isinstance(v, bool) else bool(v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_bag(df, data_dir: str, sql: str):
    cols, rows = duck(data_dir, sql)
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns missing from the job's output: {missing}"
    got = sorted(spark_rows(df, cols), key=key)
    want = sorted([tuple(norm(v) for v in r) for r in rows], key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"


def assert_same_sequence(df, data_dir: str, sql: str, order_cols):
    """Same rows, and the job's row order agrees with the SQL's on the ordering columns."""
    cols, rows = duck(data_dir, sql)
    got = spark_rows(df, cols)
    idx = [cols.index(c) for c in order_cols]
    got_keys = [tuple(r[i] for i in idx) for r in got]
    want_keys = [tuple(norm(r[i]) for i in idx) for r in rows]
    assert got_keys == want_keys
    assert sorted(got, key=key) == sorted([tuple(norm(v) for v in r) for r in rows], key=key)


def assert_same_fingerprint(df, data_dir: str, sql: str):
    """Row count plus, per text column value, counts and sums of the numeric columns."""
    cols, _ = duck(data_dir, f"SELECT * FROM ({sql}) LIMIT 0")
    from pyspark.sql import functions as F
    types = dict(df.dtypes)
    group = [c for c in cols if types[c] == "string" and c != "location_id"]
    nums = [c for c in cols if types[c] in ("double", "int", "bigint")]
    dates = [c for c in cols if types[c] == "date"]
    aggs_spark = [F.count(F.lit(1)).alias("n"), F.countDistinct("location_id").alias("nloc")]
    aggs_sql = ["count(*) AS n", "count(DISTINCT location_id) AS nloc"]
    for c in nums:
        if types[c] == "double":
            # Exact fingerprint of doubles: each finite value in hundredths, summed as a decimal,
            # so the order of summation cannot change the result.
            scaled = F.when(~F.isnan(c) & (F.abs(c) < 1e15), F.round(F.col(c) * 100).cast("decimal(20,0)"))
            aggs_spark += [F.count(c).alias(f"n_{c}"), F.sum(scaled).alias(f"s_{c}"),
                           F.count(F.when(F.isnan(c), 1)).alias(f"nan_{c}")]
            aggs_sql += [f"count({c}) AS n_{c}",
                         f"sum(CASE WHEN NOT isnan({c}) AND abs({c}) < 1e15 "
                         f"THEN CAST(round({c} * 100) AS DECIMAL(20,0)) END) AS s_{c}",
                         f"count(CASE WHEN isnan({c}) THEN 1 END) AS nan_{c}"]
        else:
            aggs_spark += [F.count(c).alias(f"n_{c}"), F.sum(c).alias(f"s_{c}")]
            aggs_sql += [f"count({c}) AS n_{c}", f"sum({c}) AS s_{c}"]
    for c in dates:
        aggs_spark += [F.count(c).alias(f"n_{c}"), F.sum(F.datediff(F.col(c), F.lit("2000-01-01"))).alias(f"s_{c}")]
        aggs_sql += [f"count({c}) AS n_{c}", f"sum({c} - DATE '2000-01-01') AS s_{c}"]
    got = df.groupBy(*group).agg(*aggs_spark)
    fp_sql = f"SELECT {', '.join(group + aggs_sql)} FROM ({sql}) GROUP BY ALL" if group else \
        f"SELECT {', '.join(aggs_sql)} FROM ({sql})"
    assert_same_bag(got, data_dir, fp_sql)
