"""Laws the jobs must keep over whole tables, and checks on their physical plans."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from shoptide.plans import dimensions, traffic
from tests.conftest import data_dir
from tests.registry import JOBS


def test_routes_cover_every_shop_change(spark):
    folder = data_dir("odd")
    routed = dimensions.route_changes(spark, folder)
    n = duckdb.sql(f"""
        SELECT count(DISTINCT log_offset) FROM (
          SELECT log_offset, value FROM '{folder}/binlog_rows.parquet'
          UNION ALL SELECT log_offset + 10000000000000, value FROM '{folder}/snapshot_rows.parquet')
        WHERE json_extract_string(value, '$.source.db') = 'retail_shop'""").fetchall()[0][0]
    assert routed.count() == n
    assert routed.filter("route = 'fact' AND sink_table IS NOT NULL").count() == 0
    assert routed.filter("tbl IN ('order_info', 'cart_info') AND route = 'dim'").count() == 0


def test_daily_uv_sums_to_distinct_devices(spark):
    folder = data_dir("sf0.01")
    summary = traffic.traffic_summary(spark, folder).groupBy("cur_date").agg(F.sum("uv_ct").alias("uv"))
    devices = traffic.page_log_scan(spark, folder).groupBy(F.date_format("et", "yyyy-MM-dd").alias("cur_date")).agg(
        F.countDistinct("mid").alias("uv"))
    assert sorted(summary.collect()) == sorted(devices.collect())


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_join_row_udf_or_global_window(spark, name):
    plan = JOBS[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op
    # A window without partition keys is allowed only over the block maxima of
    # the prefix scan, whose size is bounded by construction.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            if spec.startswith("_blk") and "_bmax" in line:
                continue
            assert not re.match(r"\w+#\d+ (ASC|DESC)", spec) or "_bmax" in line, line
