"""Jobs compared with their SQL statements of the same result, run by DuckDB."""

import glob
import os

import duckdb
import pytest

from spanscope.plans import requests, spans, text, topic, traces

CASES = [
    (requests.request_hourly_counts, requests.REQUEST_HOURLY_COUNTS_SQL),
    (requests.request_hour_floor, requests.REQUEST_HOUR_FLOOR_SQL),
    (requests.request_clock_label, requests.REQUEST_CLOCK_LABEL_SQL),
    (requests.request_path_counts, requests.REQUEST_PATH_COUNTS_SQL),
    (requests.request_trace_join, requests.REQUEST_TRACE_JOIN_SQL),
    (requests.request_local_time, requests.REQUEST_LOCAL_TIME_SQL),
    (requests.request_wallclock_millis, requests.REQUEST_WALLCLOCK_MILLIS_SQL),
    (requests.request_body_json_kinds, requests.REQUEST_BODY_JSON_KINDS_SQL),
    (requests.request_session_counts, requests.REQUEST_SESSION_COUNTS_SQL),
    (text.text_total_length, text.TEXT_TOTAL_LENGTH_SQL),
    (text.text_line_lengths, text.TEXT_LINE_LENGTHS_SQL),
    (text.json_file_scan, text.PEOPLE_JSON_SQL),
    (text.csv_file_scan, text.PEOPLE_CSV_SQL),
    (topic.duplicate_message_report, topic.DUPLICATE_PAYLOADS_SQL),
    (topic.topic_scan_batch, topic.TOPIC_RECORDS_SQL),
    (spans.span_hourly_counts, spans.SPAN_HOURLY_COUNTS_SQL),
    (spans.span_with_hour, spans.SPAN_WITH_HOUR_SQL),
    (spans.span_tag_key_counts, spans.SPAN_TAG_KEY_COUNTS_SQL),
    (spans.late_span_report, spans.LATE_SPANS_SQL),
    (spans.span_time_quality, spans.SPAN_TIME_QUALITY_SQL),
    (traces.trace_summary, traces.TRACE_SUMMARY_SQL),
    (traces.trace_depth, traces.TRACE_DEPTH_SQL),
    (traces.error_trace_report, traces.ERROR_TRACES_SQL),
    (topic.message_shape_profile, topic.MESSAGE_SHAPE_PROFILE_SQL),
    (topic.span_decode_quarantine, topic.QUARANTINE_SQL),
    (spans.hours_by_count, spans.HOURS_BY_COUNT_SQL),
    (spans.service_hourly_counts, spans.SERVICE_HOURLY_COUNTS_SQL),
    (spans.operation_duration_stats, spans.OPERATION_DURATION_STATS_SQL),
    (spans.remote_call_counts, spans.REMOTE_CALL_COUNTS_SQL),
    (spans.server_spans, spans.SERVER_SPANS_SQL),
    (spans.broadcast_service_lookup, spans.WATCHED_SPANS_SQL),
    (spans.watched_service_hourly_counts, spans.WATCHED_SERVICE_HOURLY_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(d, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return d, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, db, job, sql):
    d, con = db
    want = sorted(con.execute(sql).fetchall(), key=repr)
    got = sorted((tuple(r) for r in job(spark, d).collect()), key=repr)
    assert got == want
