"""The span archive and the refreshed report, built in any order of loads, compared with one pass over the same records."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from spanscope.functions.time import hour_label
from spanscope.operators import archive as archive_module
from spanscope.operators.archive import SpanArchive
from spanscope.operators.decode import decode_spans
from spanscope.operators.refresh import OperationReport
from spanscope.operators.reports import with_hour
from spanscope.plans import spans, traces
from tests.records import BASE_TS, records

FIELDS = ("traceId", "parentId", "id", "kind", "name", "timestamp", "duration", "copies")


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def bag(df, *columns):
    return Counter(df.select(*columns).collect())


def plain_days(spark, data_dir):
    """Spans and late spans by day, from the copies that deduplication keeps."""
    table = spark.read.parquet(f"{data_dir}/trace_messages.parquet").withColumnRenamed("timestamp", "arrived")
    rows = decode_spans(table, ("traceId", "id", "kind", "timestamp"), keep=("partition", "offset", "arrived")).withColumn("day", F.substring(hour_label("timestamp"), 1, 10))
    kept = {}
    for r in rows.where("traceId is not null and id is not null").collect():
        place = (r.partition, r.offset, r.position)
        if kept.get((r.traceId, r.id, r.kind), (place,))[0] >= place:
            kept[r.traceId, r.id, r.kind] = (place, r.day, r.arrived.date().isoformat())
    found = defaultdict(lambda: [0, 0])
    for _, day, arrived in kept.values():
        found[day][0] += 1
        found[day][1] += day is not None and arrived > day
    return {day: tuple(counts) for day, counts in found.items()}


def test_any_order_of_loads_gives_the_same_archive(spark, data_dir, tmp_path):
    want, table = traces.span_dedup(spark, data_dir), spark.read.parquet(f"{data_dir}/trace_messages.parquet")
    days = plain_days(spark, data_dir)
    dates = sorted(r[0] for r in table.select(F.to_date("timestamp")).distinct().collect())
    middle = len(dates) // 2
    for name, loads in {"once": [None], "backwards": [dates[middle:], dates[:middle], dates[1:3], dates]}.items():
        archive = SpanArchive(spark, str(tmp_path / name))
        for some in loads:
            archive.load(table, some)
        assert bag(archive.spans(), *FIELDS) == bag(want, *FIELDS)
        assert {r.day: (r.spans, r.late_spans) for r in archive.by_day().collect()} == days
        assert archive.dates() == set(dates)


def test_a_load_can_move_a_span_to_another_day(spark, tmp_path):
    noon = int(BASE_TS.timestamp() * 1_000_000)
    value = '{"traceId": "t", "id": "%s", "timestamp": %d}'
    later = records(spark, [value % ("a", noon), value % ("b", noon)], partition=5)
    first = records(spark, [value % ("a", noon - 86_400_000_000)], partition=1, times=[BASE_TS + timedelta(days=1)])
    archive = SpanArchive(spark, str(tmp_path))
    archive.load(later)
    assert archive.stale_loads() == []
    archive.load(later.union(first))
    archive.load(later.union(first))
    found = {r.day: (r.spans, r.late_spans) for r in archive.by_day().collect()}
    assert found == {"2025-06-02": (1, 0), "2025-06-01": (1, 1)}
    assert {r.id: r.copies for r in archive.spans().collect()} == {"a": 2, "b": 1}
    assert archive.spans(["2025-06-01"]).count() == 1 and len(archive.stale_loads()) == 1


def test_loads_write_what_they_bring_and_not_whole_days(spark, tmp_path):
    noon = int(BASE_TS.timestamp() * 1_000_000)
    archive, stored = SpanArchive(spark, str(tmp_path)), f"{tmp_path}/spans"

    def load(day, partition, *spans):
        values = ['{"traceId": "t", "id": "%s", "timestamp": %d}' % (name, noon + moved * 86_400_000_000) for name, moved in spans]
        archive.load(records(spark, values, partition=partition, times=[BASE_TS + timedelta(days=day)] * len(values)))
        return spark.read.parquet(stored).count()

    def found():
        return {r.id: (r.day, r.partition, r.copies) for r in archive.spans().collect()}

    day, before = "2025-06-02", "2025-06-01"
    assert load(0, 5, *((str(i), 0) for i in range(20))) == 20
    # One late span, then copies of archived ones: "1" stays as it is, "2" moves to the day before.
    assert load(1, 6, ("late", 0)) == 21
    assert load(2, 6, ("1", 0)) == 22
    assert load(3, 4, ("2", -1)) == 23
    want = {str(i): (day, 5, 1) for i in range(20)} | {"late": (day, 6, 1), "1": (day, 5, 2), "2": (before, 4, 2)}
    assert found() == want and archive.stale_loads() == []
    assert {r.id for r in archive.spans([day]).collect()} == want.keys() - {"2"}
    # Most of the day comes again, and all of the day before: both are written anew, and no earlier file is needed.
    load(4, 7, *((str(i), 0) for i in range(15)))
    assert found() == {name: (at, partition, copies + (name.isdigit() and int(name) < 15)) for name, (at, partition, copies) in want.items()}
    assert len(archive.stale_loads()) == 4
    assert {r.day: (r.spans, r.late_spans) for r in archive.by_day().collect()} == {day: (20, 1), before: (1, 1)}


def test_a_load_that_died_changes_nothing(spark, tmp_path, monkeypatch):
    archive, rows = SpanArchive(spark, str(tmp_path)), records(spark, ['{"traceId": "t", "id": "a", "timestamp": 1748866000000000}'])
    with monkeypatch.context() as patch:
        patch.setattr(archive._loads, "write", lambda *_: None)
        archive.load(rows)
    assert archive.spans().count() == 0 and archive.dates() == set()
    archive.load(rows, [date(2025, 6, 2)])
    assert [r.copies for r in archive.spans().collect()] == [1]


def test_a_load_reads_its_inputs_once(spark, tmp_path, monkeypatch):
    noon = int(BASE_TS.timestamp() * 1_000_000)
    values = ['{"traceId": "t", "id": "%s", "timestamp": %d}' % (i, noon) for i in range(4)] + ['{"traceId": "t", "timestamp": 1}', "{", None]
    table, read = records(spark, values), spark.sparkContext.accumulator(0)

    def seen(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    archive, counted = SpanArchive(spark, str(tmp_path)), []
    monkeypatch.setattr(archive_module, "_by_day", lambda keys, count=archive_module._by_day: counted.append(keys) or count(keys))
    archive.load(table.mapInArrow(seen, table.schema), [date(2025, 6, 2)])
    assert read.value == len(values)
    # The next load brings one span again. Only what it wrote itself is counted, not what the index held before.
    archive.load(records(spark, values[:1], partition=1, times=[BASE_TS + timedelta(days=1)]), [date(2025, 6, 3)])
    assert [keys.count() for keys in counted] == [4, 1, 1]
    assert {r.id: r.copies for r in archive.spans().collect()} == {"0": 2, "1": 1, "2": 1, "3": 1}
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_loads_listed_without_numbers_of_keys(spark, tmp_path):
    noon = int(BASE_TS.timestamp() * 1_000_000)
    values = ['{"traceId": "t", "id": "%s", "timestamp": %d}' % (i, noon) for i in range(10)]
    archive = SpanArchive(spark, str(tmp_path))
    archive.load(records(spark, values))
    (first,) = archive._done()
    assert archive._stored([first]) == archive._stored([Row(**first.asDict() | {"brought": None})]) == {"2025-06-02": 10}


def test_daily_job(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert {r.day: (r.spans, r.late_spans) for r in traces.span_archive_daily(spark, data_dir).collect()} == plain_days(spark, data_dir)


def plain_report(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/trace_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    found = defaultdict(list)
    for r in with_hour(decode_spans(table, ("traceId", "name", "timestamp", "duration"))).collect():
        found[r.name, r.time].append((r.duration, r.traceId))
    return found


def check_report(report, want):
    rows = {(r.name, r.time): r for r in report.collect()}
    assert rows.keys() == want.keys()
    for key, held in want.items():
        row, durations = rows[key], sorted(d for d, _ in held if d is not None)
        n, distinct = len(durations), len({t for _, t in held} - {None})
        assert row.spans == len(held) and abs(row.traces - distinct) <= 0.1 * distinct
        if not n:
            assert row.avg_duration is None and row.p50 is None
            continue
        assert row.avg_duration == pytest.approx(sum(durations) / n)
        ranks = [i + 1 for i, d in enumerate(durations) if d == row.p50]
        assert ranks and min(abs(rank - n / 2) for rank in ranks) <= 0.03 * n + 1


def test_report_does_not_depend_on_the_runs(spark, data_dir, tmp_path):
    want, table = plain_report(spark, data_dir), spark.read.parquet(f"{data_dir}/trace_messages.parquet")
    check_report(spans.operation_report_refresh(spark, data_dir), want)
    report = OperationReport(spark, str(tmp_path))
    last = table.agg(F.max("offset")).first()[0]
    for part in range(1, 10):
        report.refresh(table.where(F.col("offset") <= last * part / 9))
    report.refresh(table)
    check_report(report.rows(), want)


def test_a_run_that_died_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    rows = records(spark, ['{"name": "a", "duration": 4}', '{"name": "a", "duration": 6}', "{"])
    report = OperationReport(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(report._added, "write", lambda *_: None)
        report.refresh(rows.where("offset = 0"))
    assert report.rows().count() == 0
    for _ in range(2):
        report.refresh(rows)
        assert [(r.name, r.spans, r.avg_duration) for r in report.rows().collect()] == [("a", 2, 5.0)]
