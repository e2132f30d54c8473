from pyspark.sql import functions as F

from spanscope.functions.time import (
    clock_label,
    cutoff_micros,
    hour_label,
    hour_start_ms,
    local_time,
    register_hour_label,
    wallclock_to_millis,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_hour_label_truncates_toward_zero(utc):
    df = utc.createDataFrame([(1704103199999999,), (1704103200000000,), (-1,), (None,)], "us bigint")
    got = [r.t for r in df.select(hour_label("us").alias("t")).collect()]
    assert got == ["2024-01-01T09:00:00", "2024-01-01T10:00:00", "1970-01-01T00:00:00", None]


def test_hour_label_sql_function(utc):
    name = register_hour_label(utc)
    assert utc.sql(f"SELECT {name}(1704103200000000L) AS t").first().t == "2024-01-01T10:00:00"


def test_local_hour_floor_and_clock(utc):
    utc.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert one(utc, clock_label(F.lit(1704105296789))) == "16:04"
    assert one(utc, hour_start_ms(F.lit(1704105296789))) == 1704105000000
    utc.conf.set("spark.sql.session.timeZone", "America/New_York")
    # 01:30 occurs twice on 2024-11-03; both map to the earlier 01:00.
    assert one(utc, hour_start_ms(F.lit(1730611800000))) == 1730610000000
    assert one(utc, hour_start_ms(F.lit(1730615400000))) == 1730610000000


def test_wallclock_gap_and_overlap(utc):
    utc.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert one(utc, wallclock_to_millis(F.lit("2024-03-10 02:30:00"))) == 1710055800000  # 03:30 EDT
    assert one(utc, wallclock_to_millis(F.lit("2024-11-03 01:30:00"))) == 1730611800000  # earlier offset
    assert one(utc, wallclock_to_millis(F.lit("2024-11-03T01:30:00"))) is None
    assert one(utc, wallclock_to_millis(F.lit("2024-3-10 02:30:00"))) is None


def test_local_time_ms(utc):
    v = one(utc, local_time(F.lit(1704105296789)))
    assert str(v) == "2024-01-01 10:34:56.789000"
    assert one(utc, local_time(F.lit(None).cast("bigint"))) is None


def test_cutoff():
    assert cutoff_micros(1706617800000) == 1706535000000000


def test_far_times_keep_their_hour(utc):
    far = [253402300799999, 253402300800000, 1_000_000_000_000_000, -100_000_000_000_000, 9_223_372_036_854_775_807]
    df = utc.createDataFrame([(ms,) for ms in far], "ms bigint")
    rows = df.select(hour_start_ms("ms").alias("h"), clock_label("ms").alias("c")).collect()
    assert [r.h for r in rows] == [ms - ms % 3_600_000 for ms in far[:-1]] + [None]
    assert [r.c for r in rows] == [f"{ms // 3_600_000 % 24:02}:{ms // 60_000 % 60:02}" for ms in far[:-1]] + [None]
