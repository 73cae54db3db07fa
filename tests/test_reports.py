"""Read-time coercion, captions, freshness and shares on rows built here."""

import datetime as dt

from faultline.operators import reports as RP

UTC = dt.timezone.utc


def test_coerce_nodes_replaces_unparseable_values(spark):
    # stored as text, including values that do not parse
    rows = [("JOB:1", None, "2026-01-01 10:00:00", "3", "x"),
            ("JOB:2", "true", "not a time", None, "7"),
            ("JOB:2", "true", "not a time", None, "7")]
    df = spark.createDataFrame(rows, "id string, is_failed string, last_failed_time string, "
                                     "failure_count string, hub_rank string")
    out = RP.coerce_nodes(df).collect()
    assert len(out) == 3
    assert out[0]["is_failed"] is False and out[0]["failure_count"] == 3 and out[0]["hub_rank"] == 0
    assert out[0]["last_failed_time"] == dt.datetime(2026, 1, 1, 10, 0)
    assert out[1]["is_failed"] is True and out[1]["last_failed_time"] is None and out[1]["failure_count"] == 0
    assert "downstream_reach" not in RP.coerce_nodes(df).columns


def test_coerce_edges_keeps_all_columns_on_empty_input(spark):
    df = spark.createDataFrame([], "id string, source_id int, target_id int, edge_table_count string")
    out = RP.coerce_edges(df)
    assert out.count() == 0
    assert out.columns[:7] == ["id", "type", "source_id", "target_id", "connecting_tables", "edge_table_count",
                               "edge_kinds"]
    assert dict(out.dtypes)["source_id"] == "string"


def test_edge_captions(spark):
    rows = [("e1", "dependency", "a, b, c", 3), ("e2", "trigger", "", 0), ("e3", "dependency+trigger", "t", 1),
            ("e4", "table_trigger", None, 0)]
    df = spark.createDataFrame(rows, "id string, type string, connecting_tables string, edge_table_count int")
    got = {r["id"]: r["caption"] for r in RP.edge_captions(df).collect()}
    assert got == {"e1": "a (+2)", "e2": "triggers", "e3": "t", "e4": "dependency"}


def test_snapshot_freshness(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    stored = spark.createDataFrame([(t0 - dt.timedelta(days=1),), (t0,), (None,)], "snapshot_time timestamp")
    for later, minutes, stale in [(dt.timedelta(minutes=45, seconds=59), 45, False),
                                  (dt.timedelta(minutes=46), 46, True), (-dt.timedelta(minutes=5), 0, False)]:
        r = RP.snapshot_freshness_of(stored, t0 + later).collect()[0]
        assert (r["age_minutes"], r["is_stale"]) == (minutes, stale)
    r = RP.snapshot_freshness_of(stored.where("false"), t0).collect()[0]
    assert tuple(r) == (None, None, True)


def test_stored_times_are_utc_in_every_session_zone(spark):
    there = spark.newSession()
    there.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    texts = there.createDataFrame([("2026-01-01 10:00:00",), ("2026-01-01T11:00:00+01:00",), ("2026-01-01",)],
                                  "created_time string")
    plain = there.sql("select timestamp_ntz'2026-01-01 10:00:00' created_time")
    day = there.sql("select date'2026-01-01' created_time")
    hours = [[r[0] / 3600 - 490896 for r in RP.coerce_nodes(df).selectExpr("unix_seconds(created_time)").collect()]
             for df in (texts, plain, day)]
    assert hours == [[10, 10, 0], [10], [0]]  # hours since 2026-01-01 00:00 UTC


def test_unreadable_flags_count_as_not_failed(spark):
    flags = spark.createDataFrame([("true",), ("broken?",), ("",), (None,)], "is_failed string")
    assert [r[0] for r in RP.coerce_nodes(flags).collect()] == [True, False, False, False]
