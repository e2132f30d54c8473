"""Tables of parts: only complete ones count, each range once."""

import os

from pyspark.sql import functions as F

from spanscope.sources.parts import Parts


def test_a_part_counts_once_and_only_when_complete(spark, tmp_path):
    parts = Parts(spark, str(tmp_path / "t"), "n long")
    assert parts.read().count() == 0 and not parts.holds(3)
    parts.write(spark.createDataFrame([(1,)], "n long"), 3)
    parts.write(spark.createDataFrame([(2,)], "n long"), 3)
    parts.write(spark.createDataFrame([(4,)], "n long"), 4)
    # An attempt that died before its end has rows, but no mark.
    spark.createDataFrame([(9,)], "n long").write.parquet(str(tmp_path / "t" / "part=000000000005-000000000005-ab"))
    os.remove(tmp_path / "t" / "part=000000000005-000000000005-ab" / "_SUCCESS")
    assert sorted(r.n for r in parts.read().collect()) == [1, 4] and parts.holds(3) and not parts.holds(5)


def test_merged_parts_take_the_place_of_theirs(spark, tmp_path):
    parts = Parts(spark, str(tmp_path / "t"), "n long, times long")
    for i in range(23):
        parts.write(spark.createDataFrame([(i % 4, 1)], "n long, times long"), i)
        parts.merge(lambda rows: rows.groupBy("n").agg(F.sum("times").alias("times")), width=3)
        assert len(parts.live()) <= 6
    assert [p.first for p in parts.live()][0] == 0 and parts.live()[-1].last == 22
    assert {r.n: r.times for r in parts.read().groupBy("n").agg(F.sum("times").alias("times")).collect()} == {0: 6, 1: 6, 2: 6, 3: 5}
    assert parts.replaced() and not {p.path for p in parts.live()} & set(parts.replaced())
    parts.write(spark.createDataFrame([(7, 1)], "n long, times long"), 5)
    assert parts.read().where("n = 7").count() == 0
