"""Implied speed jumps recomputed in pandas from graded records."""

import math
import os

from pyspark.sql import functions as F

from tidewire.functions.geo import EARTH_RADIUS_NM
from tidewire.operators import analytics as A
from tidewire.operators import quality as Q
from tidewire.plans import jobs


def _nm(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(min(1.0, math.sqrt(h)))


def test_speed_jumps(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    reports = spark.read.parquet(os.path.join(folder, "decoded_reports.parquet"))
    codes = Q.code_tables(spark.read.parquet(os.path.join(folder, "code_rules.parquet")))
    pos = A.position_rows(Q.grade_records(reports, codes)).select(
        "source_topic", "source_partition", "source_offset", F.unix_micros("arrival_ts").alias("t"), "message_id",
        "mmsi", F.col("_event").alias("ev"), "latitude", "longitude").toPandas()
    pos = pos.sort_values(["t", "source_topic", "source_partition", "source_offset"])
    kept, last = [], {}
    for r in pos.itertuples():
        key = (r.mmsi, r.message_id, r.ev)
        if key not in last or r.t - last[key] >= 600_000_000:
            last[key] = r.t
            kept.append(r)
    want = {}
    by_vessel = {}
    for r in sorted(kept, key=lambda r: (r.mmsi, r.ev, r.t, r.source_topic, r.source_partition, r.source_offset)):
        prev = by_vessel.get(r.mmsi)
        if prev is not None and r.ev > prev.ev:
            d = _nm(prev.latitude, prev.longitude, r.latitude, r.longitude)
            knots = d * 3600 / (r.ev - prev.ev)
            if knots > 60:
                want[(r.source_topic, r.source_partition, r.source_offset)] = (round(d, 6), r.ev - prev.ev)
        by_vessel[r.mmsi] = r
    got = {(r.source_topic, r.source_partition, r.source_offset): (round(r.distance_nm, 6), r.seconds)
           for r in jobs.implied_speed_jumps(spark, folder).collect()}
    assert got == want and len(want) > 10
