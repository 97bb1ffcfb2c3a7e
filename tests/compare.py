"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math
from collections import Counter


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
