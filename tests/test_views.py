"""The map's queries: slot match, count bounds, slider, labels, per-request views."""

import datetime as dt
import itertools
from parkflow.operators import views as V

UTC = dt.timezone.utc
HISTORY_DDL = "dt string, id string, development string, availableLots string, lat string, lon string, _dt string"


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_DDL)


def row(dt_, id_, n, lat="1.3", lon="103.8", key="k"):
    return (dt_, id_, f"Site {id_}", n, lat, lon, key)


def test_default_view_bounds_are_inclusive_and_null_never_matches(spark):
    s = "2024-01-01T17:00:00Z"
    h = history(spark, [row(s, "a", "19"), row(s, "b", "20"), row(s, "c", "200"), row(s, "d", "201"),
                        row(s, "e", None), row(s, "f", "n/a"), row(s, "b", "20"),
                        row("2024-01-01T16:55:00Z", "g", "50"), row("2024-01-01T17:00:00.000Z", "h", "50")])
    got = sorted((r["id"], r["available"]) for r in V.availability_view(h, s).collect())
    assert got == [("b", 20), ("b", 20), ("c", 200)]
    assert V.availability_view(h, s, n=300).count() == 0
    assert sorted(r["id"] for r in V.availability_view(h, s, cap=None).collect()) == ["b", "b", "c", "d"]


def test_slot_without_rows_gives_nothing(spark):
    h = history(spark, [row("2024-01-01T16:55:00Z", "a", "50")])
    assert V.at_slot(h, "2024-01-01T17:00:00Z").count() == 0


def test_slot_given_as_datetime_or_epoch(spark):
    h = history(spark, [row("2024-01-01T17:00:00Z", "a", "50")])
    assert V.at_slot(h, dt.datetime(2024, 1, 1, 17, tzinfo=UTC)).count() == 1
    assert V.at_slot(h, 1704128400).count() == 1


def test_slot_axis_has_25_slots_ending_at_floored_now(spark):
    req = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 17, 4, 59, tzinfo=UTC))],
                                "request_id long, requested_at timestamp")
    got = sorted(r["dt"] for r in V.slot_axis(req).collect())
    assert len(got) == 25 and got[0] == "2024-01-01T15:00:00Z" and got[-1] == "2024-01-01T17:00:00Z"


def test_slot_labels_in_the_users_zone(spark):
    local = dt.datetime(2024, 1, 2, 0, 5, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    ms = int(local.timestamp() * 1000)
    req = spark.createDataFrame([(1, ms, "Asia/Singapore"), (2, ms, None), (3, ms, "Mars/Olympus"), (5, ms, "Singapore"),
                                 (4, int(dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC).timestamp() * 1000),
                                  "America/New_York")],
                                "request_id long, slot_ms long, tz string")
    got = {r["request_id"]: tuple(r)[1:] for r in V.slot_labels(req).collect()}
    assert got[1] == ("Tue", "2", "January", "12", "05", "AM")
    assert got[2] == (None,) * 6 and got[3] == (None,) * 6
    assert got[4] == ("Sun", "10", "March", "03", "30", "AM")
    assert got[5] == got[1]


def _requests(spark):
    rows = [(1, 1704128400000, 20, True), (2, 1704128400000, 0, False), (3, 1704128400000, None, True),
            (4, 1704128100000, 20, True), (5, 1704128400999, 100, True), (6, 1704128401000, 20, True)]
    return spark.createDataFrame(rows, "request_id long, slot_ms long, min_available int, hide_large boolean")


def _history_for_requests(spark):
    s = "2024-01-01T17:00:00Z"
    return history(spark, [row(s, "a", "19"), row(s, "b", "20"), row(s, "b", "20"), row(s, "c", "250"),
                           row(s, "d", None), row(s, "e", "150"), row(s, "f", "-3"),
                           row("2024-01-01T16:55:00Z", "g", "30")])


def test_view_counts_by_slot_lists_every_slot(spark):
    h = _history_for_requests(spark)
    got = {r["dt"]: (r["n_rows"], r["n_sites"]) for r in V.view_counts_by_slot(h, "2024-01-01T17:02:00Z").collect()}
    assert len(got) == 25
    assert got["2024-01-01T17:00:00Z"] == (3, 2)
    assert got["2024-01-01T16:55:00Z"] == (1, 1)
    assert got["2024-01-01T15:00:00Z"] == (0, 0)


def test_slot_totals(spark):
    got = {r["dt"]: tuple(r)[1:] for r in V.slot_totals(_history_for_requests(spark)).collect()}
    assert got == {"2024-01-01T17:00:00Z": (7, 6, 19 + 20 + 20 + 250 + 150 - 3, 1),
                   "2024-01-01T16:55:00Z": (1, 1, 30, 0)}


def test_many_requests_for_one_view_are_matched_once(spark):
    from parkflow.operators.views import serve_map_views
    history = spark.createDataFrame([("2024-03-10T08:00:00Z", str(i), "P", str(i), "1", "2", None) for i in (10, 20, 30)],
                                    "dt string, id string, development string, availableLots string, lat string, lon string, _dt string")
    requests = spark.range(2500).selectExpr("id as request_id", "1710057600000L as slot_ms", "20 as min_available", "false as hide_large")
    views = serve_map_views(history, requests)
    plan = views._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")
    assert sorted((r["request_id"], r["id"]) for r in views.collect()) == [(i, k) for i in range(2500) for k in ("20", "30")]
