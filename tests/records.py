"""Small topic-record tables built inside tests."""

import datetime as dt

from spanscope.schemas import MESSAGE

BASE_TS = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def records(spark, values, partition=0, keys=None, start_offset=0, times=None):
    """A record table with one row per value (str values are UTF-8 encoded)."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        k = None if keys is None else keys[i]
        kb = k.encode("utf-8") if isinstance(k, str) else k
        t = BASE_TS + dt.timedelta(seconds=i) if times is None else times[i]
        rows.append((kb, b, "spans", partition, start_offset + i, t, 0))
    return spark.createDataFrame(rows, MESSAGE)
