"""Properties of jobs whose output is not fixed row for row."""

import duckdb
from pyspark.sql import functions as F

from shoptide.plans import conversions, reviews, traffic
from tests.conftest import data_dir


def test_daily_visitors_approx_error_bound(spark):
    folder = data_dir("sf0.1")
    approx = {(r["dt"], r["ar"]): r["approx_devices"] for r in traffic.daily_visitors_approx(spark, folder).collect()}
    events = traffic.page_log_scan(spark, folder)
    exact = {(r["dt"], r["ar"]): r["n"] for r in events.groupBy(
        F.date_format("et", "yyyy-MM-dd").alias("dt"), "ar").agg(F.countDistinct("mid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_bloom_dedup_keeps_each_key_once(spark):
    folder = data_dir("sf0.01")
    bloom = reviews.review_dedup_bloom(spark, folder).select("order_id", "ts_ms").collect()
    exact = reviews.review_dedup(spark, folder).select("order_id", "ts_ms").collect()
    assert len(bloom) == len(set(bloom))
    assert set(bloom) <= set(exact)
    assert len(bloom) >= 0.99 * len(exact)


def test_local_time_round_trip(spark):
    rows = conversions.local_time_to_epoch(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["datetime_epoch_ms"] == r["create_time"] - r["create_time"] % 1000
        assert r["date_epoch_ms"] <= r["create_time"] < r["date_epoch_ms"] + 86_400_000
        assert (r["date_epoch_ms"] + 8 * 3_600_000) % 86_400_000 == 0


def test_log_cleaning_laws(spark):
    folder = data_dir("odd")
    cleaned = traffic.log_cleaning(spark, folder)
    total = duckdb.sql(f"SELECT count(*) FROM '{folder}/app_log.parquet'").fetchall()[0][0]
    assert cleaned.count() == total
    assert cleaned.filter("status = 'bad' AND (mid IS NOT NULL OR ts IS NOT NULL)").count() == 0


def test_command_line_writes_serving_table(spark, tmp_path):
    from shoptide.__main__ import jobs, main

    assert "province_order_summary" in jobs() and "log_cleaning" in jobs()
    out = str(tmp_path / "province")
    main(["run", "province_order_summary", "--tables", data_dir("sf0.001"), "--out", out])
    back = spark.read.parquet(out)
    assert back.count() > 0 and "cur_date" in back.columns


def test_command_line_show_prints_rows(spark, capsys):
    from shoptide.__main__ import main

    main(["show", "dictionary_current", "--tables", data_dir("sf0.001"), "--rows", "3"])
    assert "dic_code" in capsys.readouterr().out
