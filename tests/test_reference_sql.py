"""Jobs against independent DuckDB statements of their rules, on the test tables."""

import collections
import datetime
import math

import duckdb
import pandas as pd
import pytest
from geotrend.operators import reports as Rep
from geotrend.plans import table_jobs as J


# Lists longer than 20 keywords do not occur in the small tables; a made-up case covers them.
MAY_BE_EMPTY = {"truncated_snapshots"}


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return datetime.datetime.combine(v, datetime.time()).isoformat()
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _bag(pdf, columns):
    rows = pdf[columns].astype(object).where(pdf[columns].notna(), None).itertuples(index=False, name=None)
    return collections.Counter(tuple(_value(v) for v in r) for r in rows)


def test_truncated_lists_equal_reference_sql(spark, tmp_path):
    # Made-up searches: 23 keywords in one cell within a minute, and 5 in another.
    rows = [(f"2025-03-03 10:00:{i:02d}", f"kw{i:02d}", f"u{i}", 37.0, 127.0) for i in range(23)]
    rows += [(f"2025-03-03 10:01:{i:02d}", f"kw{i:02d}", "u1", 38.0, 127.0) for i in range(5)]
    df = spark.createDataFrame(
        [(*r, datetime.datetime(2025, 3, 3, 10, 5)) for r in rows],
        "timestamp string, search_keyword string, hash string, lat double, lng double, received_at timestamp",
    )
    df.write.parquet(str(tmp_path / "search_log.parquet"))
    got = J.truncated_snapshots(spark, str(tmp_path)).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW search_log AS SELECT * FROM read_parquet('{tmp_path}/search_log.parquet/*.parquet')")
    want = con.sql(Rep.TRUNCATED_SNAPSHOTS_SQL).df()
    assert len(got) == 12 and set(got["cut"]) == {3}
    assert _bag(got, list(got.columns)) == _bag(want, list(got.columns))
