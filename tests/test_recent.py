"""Recent spans found through record times equal those that a filter over all spans finds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanscope.operators.recent import RecentSpans
from spanscope.plans import spans, topic

FIELDS = ("traceId", "id", "kind", "name", "timestamp", "duration")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recent_spans_equal_a_full_scan(spark, data_root, name, tmp_path):
    data_dir = f"{data_root}/{name}"
    # Offsets in the odd table aren't unique places of different records, but each of them is read in one run.
    records, found = spark.read.parquet(f"{data_dir}/trace_messages.parquet"), RecentSpans(spark, str(tmp_path))
    middle = records.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for some in (records.where(F.col("offset") <= middle), records, records):
        found.refresh(some)
    newest = topic.latest_record_ms(spark, data_dir)
    for days in (0, 3, 9, 400):
        as_of = newest - days * 86_400_000
        want = Counter(spans.filter_recent(spark, data_dir, as_of=as_of).select(*FIELDS).collect())
        assert Counter(found.since(records, as_of).select(*FIELDS).collect()) == want


def test_old_records_are_not_read(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    found = RecentSpans(spark, str(tmp_path)).since(spark.read.parquet(f"{data_dir}/trace_messages.parquet"), topic.latest_record_ms(spark, data_dir))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp," in plan


def test_recent_job(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    as_of = topic.latest_record_ms(spark, data_dir)
    assert spans.recent_span_scan(spark, data_dir).count() == spans.filter_recent(spark, data_dir, as_of=as_of).count() > 0
