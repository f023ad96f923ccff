"""Estimated reports stay within their stated error bounds (sf0.01)."""

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tidewire.functions.timecols import hour_start, receive_time_valid, record_time
from tidewire.operators import curate as C
from tidewire.operators import quality as Q
from tidewire.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect_left(values, estimate), bisect_right(values, estimate)
    # Some rank the estimate takes (1-based lo+1..hi) lies within q*n +- 0.01*n;
    # ranks are whole numbers, so one rank of rounding is allowed (q*n is
    # rarely a whole number in small groups).
    slack = 0.01 * n + 1
    return estimate in values and hi >= q * n - slack and lo + 1 <= q * n + slack


def test_latency_quantiles_within_rank_error(spark, folder):
    reports = spark.read.parquet(os.path.join(folder, "decoded_reports.parquet"))
    rows = reports.filter(receive_time_valid(F.col("received_timestamp"))).select(
        "source_topic", F.to_date("arrival_ts").alias("day"),
        (F.unix_micros("arrival_ts") / F.lit(1e6) - F.col("received_timestamp")).alias("lat"),
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.source_topic, r.day), []).append(r.lat)
    for r in jobs.reception_latency_quantiles(spark, folder).collect():
        values = groups[(r.source_topic, r.day)]
        assert r.rows == len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values, q, est), (r.source_topic, r.day, q)


def test_sog_quantiles_within_rank_error(spark, folder):
    reports = spark.read.parquet(os.path.join(folder, "decoded_reports.parquet"))
    codes = Q.code_tables(spark.read.parquet(os.path.join(folder, "code_rules.parquet")))
    kept = C.quality_filter(Q.grade_records(reports, codes)).filter(
        F.col("message_id").isin(1, 2, 3) & F.col("sog").isNotNull() & (F.col("sog") != 102.3)
    )
    groups = {}
    for r in kept.select("nav_status", "sog").collect():
        groups.setdefault(r.nav_status, []).append(r.sog)
    for r in jobs.sog_quantiles_by_status(spark, folder).collect():
        values = groups[r.nav_status]
        assert r.rows == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.95, r.p95)


def test_distinct_vessels_within_five_percent(spark, folder):
    reports = spark.read.parquet(os.path.join(folder, "decoded_reports.parquet")).filter(F.col("mmsi").isNotNull())
    exact = reports.groupBy(
        "source_topic", hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start")
    ).agg(F.countDistinct("mmsi").alias("exact"))
    joined = jobs.distinct_vessels_hourly(spark, folder).join(exact, ["source_topic", "hour_start"], "full_outer")
    for r in joined.collect():
        assert r.vessels is not None and r.exact is not None
        assert abs(r.vessels - r.exact) <= 0.05 * r.exact
