"""Reports on single sites: alerts, forecasts and the comparison of log and history."""

from pyspark.sql import functions as F

from parkflow.operators.history import compare_with_log, expired_files
from parkflow.operators.sites import forecast_counts, room_changes
from parkflow.plans.sites import half_hour_forecasts
from parkflow.schemas import HISTORY_COLUMNS
from parkflow.session import fresh_dir, remove_folder, storage


def counts(spark, rows):
    return spark.createDataFrame([("a", None, f"2024-03-10T{t}:00Z", n) for t, n in rows], "id string, lotType string, dt string, availableLots string")


def test_alerts_ignore_copies_gaps_and_order(spark):
    rows = [("08:10", "25"), ("08:00", "30"), ("08:05", "19"), ("08:05", "19"), ("08:15", "n/a"), ("08:20", "3"), ("08:25", "0")]
    found = room_changes(counts(spark, rows)).orderBy("slot").select(F.unix_seconds("slot") % 3600 / 60, "has_room", "available").collect()
    assert [tuple(r) for r in found] == [(5, False, 19), (10, True, 25), (20, False, 3)]


def test_forecasts_use_only_what_was_known(spark):
    rows = [(f"{h:02}:{m:02}", str(50 + h * 12 + m // 5)) for h in range(6) for m in range(0, 60, 5)]
    whole = {r.slot: r for r in forecast_counts(counts(spark, rows)).collect()}
    assert len(whole) == len(rows) and sum(r.actual is None for r in whole.values()) == 6
    changed = [(t, n if t < "04:00" else "900") for t, n in rows]
    early = counts(spark, changed).where("dt < '2024-03-10T04:30'")
    for r in forecast_counts(early).where("slot < timestamp'2024-03-10 04:30:00Z'").collect():
        assert r.forecast == whole[r.slot].forecast
    assert forecast_counts(counts(spark, rows).limit(0)).count() == 0


def test_forecasts_beat_the_latest_known_count(spark, tables, data_dir):
    for folder in (tables, f"{data_dir}/sf0.01"):
        rows = half_hour_forecasts(spark, folder).toPandas()
        assert rows.forecast.notna().all() and not rows.duplicated(["id", "lotType", "slot"]).any()
        known = rows.sort_values("slot").assign(series=rows.id + "/" + rows.lotType.fillna("-"))
        repeated = known.groupby("series").actual.transform(lambda s: s.ffill().shift(6))
        both = known.actual.notna() & repeated.notna()
        error, plain = (known.actual - known.forecast).abs(), (known.actual - repeated).abs()
        assert error[known.actual.notna()].mean() < 0.95 * plain[both].mean()


def test_log_and_history_are_compared_by_copies(spark):
    schema = ", ".join(f"{c} string" for c in HISTORY_COLUMNS)
    one, other = ("t", "1", "a", "5", "1", "2", "k"), ("t", "2", " b ", "", None, "2", "k")
    log = spark.createDataFrame([one, one, other], schema)
    stored = spark.createDataFrame([one, ("t", "2", "b", None, None, "2", None), ("t", "3", "c", "7", "1", "2", "k")], schema)
    assert sorted((r.id, r.in_log, r.in_history) for r in compare_with_log(log, stored).collect()) == [("1", 2, 1), ("3", 0, 1)]


def test_folders_lie_on_the_file_system_that_spark_resolves(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.parking.link./shared", f"file:{tmp_path}")
    filesystem, path = storage(spark, "viewfs://parking/shared/a/b")
    filesystem.mkdirs(path)
    assert (tmp_path / "a" / "b").is_dir()
    remove_folder(spark, "viewfs://parking/shared/a")
    assert not (tmp_path / "a").exists()
    assert fresh_dir(spark, "x").startswith("file:/")
