"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "__int__") and type(value).__name__ in ("Decimal",):
        return float(value)
    return value


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, columns=None):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert tuple(spark_df.columns) == tuple(columns)
    g, w = normalise(got), normalise(want)
    assert len(want) > 0, "reference query returned no rows"
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
