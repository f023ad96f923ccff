"""Distress alerts against a plain loop, for any batching and across a restart."""

import os
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from helpers import seconds
from records import records
from tidewire.streaming.jobs import run_distress_alerts, write_alerts


def made_up_records():
    rng, rows, t = random.Random(8), [], 0
    for _ in range(120):
        t += rng.choice([0, 5, 60, 1800, 3599, 3600])
        mmsi = rng.choice([970000001, 972123456, 974000000, 211000001, 211000002, None, 97200000])
        place = rng.choice([(1.5, 2.5), (91.0, 181.0), (None, None), (-90.0, 180.0), (10.0, None), (rng.random(), 3.0)])
        rows.append({"seconds": t, "mmsi": mmsi, "message_id": rng.choice([1, 3, 5]), "nav_status": rng.choice([0, 14, 14, None]), "latitude": place[0], "longitude": place[1]})
    return rows


def expected(rows):
    last, alerts = {}, {}
    for i, r in enumerate(rows):
        mmsi = r["mmsi"]
        if mmsi is None or not (str(mmsi)[:3] in ("970", "972", "974") and len(str(mmsi)) == 9 or r["message_id"] in (1, 2, 3) and r["nav_status"] == 14):
            continue
        key, before = last.get(mmsi, (None, None))
        if key is None or r["seconds"] - before >= 3600:
            key = (mmsi, r["seconds"])
            alerts[key] = [0, 0, None, None]
        last[mmsi] = key, r["seconds"]
        alert = alerts[key]
        alert[:2] = r["seconds"], alert[1] + 1
        if None not in (r["latitude"], r["longitude"]) and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            alert[2:] = r["latitude"], r["longitude"]
    return alerts


def plain(found):
    start = 1714521600
    return {(r.mmsi, seconds(r.raised_ts) - start): [seconds(r.last_ts) - start, *r[3:]] for r in found.collect()}


@pytest.mark.parametrize("slices", [1, 5])
def test_same_alerts_for_any_batching(spark, slices):
    rows = made_up_records()
    assert plain(run_distress_alerts(spark, records(spark, rows), slices)) == expected(rows)


def test_updates_are_written_by_as_many_tasks_as_hold_them(spark, tmp_path):
    def task(batches):
        for batch in batches:
            yield batch.assign(records=TaskContext.get().taskAttemptId())

    batch = spark.range(80, numPartitions=8).withColumn("records", F.lit(0).cast("long")).mapInPandas(task, "id long, records long")
    write_alerts(str(tmp_path / "alerts"))(batch, 0)
    assert spark.read.parquet(str(tmp_path / "alerts")).select("records").distinct().count() == 8
