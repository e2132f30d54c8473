from spanscope.operators import filters
from tests.records import records

CUT_MS = 1706617800000
CUT_US = (CUT_MS - 82_800_000) * 1000


def spans(spark, rows):
    return spark.createDataFrame(
        rows,
        "kind string, name string, timestamp bigint, tags map<string,string>, "
        "localEndpoint struct<serviceName:string>",
    )


def test_recent_and_older(spark):
    df = spans(spark, [(None, None, CUT_US - 1, None, None), (None, None, CUT_US, None, None),
                       (None, None, CUT_MS * 1000 + 5, None, None), (None, None, None, None, None)])
    assert sorted(r.timestamp for r in filters.recent(df, CUT_MS).collect()) == [CUT_US, CUT_MS * 1000 + 5]
    older = [r.timestamp for r in filters.older(df, CUT_MS).collect()]
    assert sorted(older, key=lambda x: (x is None, x)) == [CUT_US - 1, CUT_US, None]


def test_negative_filters_drop_nulls(spark):
    names = ["get", "post", "GET", "null", None, " get", ""]
    df = spans(spark, [("SERVER", n, 1, None, None) for n in names])
    assert sorted(r.name for r in filters.not_name(df, "get").collect()) == ["", " get", "GET", "null", "post"]
    assert sorted(r.name for r in filters.named(df).collect()) == ["", " get", "GET", "null"]
    assert sorted(r.name for r in filters.named(df, ("post", "get", "null")).collect()) == ["", " get", "GET"]
    kinds = spans(spark, [("CLIENT", "a", 1, None, None), (None, "b", 1, None, None), ("SERVER", "c", 1, None, None)])
    assert [r.name for r in filters.not_kind(kinds).collect()] == ["c"]
    assert [r.name for r in filters.of_kind(kinds, "SERVER").collect()] == ["c"]


def test_tag_and_service_missing_values(spark):
    df = spans(spark, [
        ("SERVER", "a", 1, None, None),
        ("SERVER", "b", 1, {"other": "x"}, ("svc",)),
        ("SERVER", "c", 1, {"http.method": "POST"}, None),
        ("SERVER", "d", 1, {"http.method": "POST"}, ("svc",)),
        ("SERVER", "e", 1, {"http.method": "post"}, (" svc",)),
    ])
    kept = df.transform(filters.tag_equals, "http.method", "POST").transform(filters.of_service, "svc")
    assert [r.name for r in kept.collect()] == ["d"]


def test_records_helper_round_trip(spark):
    assert records(spark, ["{}"]).first().value == b"{}"
