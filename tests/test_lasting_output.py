"""Jobs keep what earlier runs wrote, write all they promise, and lose no input."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from records import code_rules, records

from tidewire.operators import quality as Q
from tidewire.operators.identity import vessel_identity_groups
from tidewire.plans import jobs
from tidewire.sources import sinks as S
from tidewire.streaming import jobs as SJ


def _graded(spark, offsets):
    rows = [{"mmsi": 211000001 + i, "seconds": 60 * i} for i in range(4)]
    return Q.grade_records(records(spark, rows), Q.code_tables(code_rules(spark))).filter(F.col("source_offset").isin(offsets))


def test_batches_share_a_destination(spark, tmp_path):
    dest = str(tmp_path / "bronze")
    for offsets in ([0, 1], [2, 3], [0, 1]):
        S.write_hourly_parquet(_graded(spark, offsets), dest)
    back = S.read_hourly_parquet(spark, dest, _graded(spark, [0]).schema)
    assert sorted(r.source_offset for r in back.collect()) == [0, 1, 2, 3]


def test_snapshot_survives_a_crashed_attempt(spark, tmp_path):
    root = str(tmp_path / "table")
    S.write_snapshot(spark.range(3), root, "1")
    # What an attempt leaves that ended before publishing.
    spark.range(99).write.parquet(f"{root}/snapshot=2")
    assert S.read_snapshot(spark, root).count() == 3
    S.write_snapshot(spark.range(5), root, "2")
    assert S.read_snapshot(spark, root).count() == 5


def test_long_chains_form_one_group(spark):
    # Made-up vessels; each shares a call sign with the next.
    n = 300
    rows = [(i, 201000000 + k, 0, f"CALL{i}") for i in range(n - 1) for k in (i, i + 1)]
    registry = spark.createDataFrame([(m, i, c) for _, m, i, c in rows], "mmsi long, imo long, call_sign string")
    none = spark.createDataFrame([], "mmsi long, message_id int, imo_number long, call_sign string")
    groups = vessel_identity_groups(none, registry).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(201000000, n)} and len(groups) == n


def test_ingest_keeps_partitions_that_lie_days_apart(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(b"line"), "ais-terrestrial", p, o, start + dt.timedelta(days=3 * p, seconds=o), 0) for p in (0, 1) for o in range(10)]
    late_first = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")
    # Replayed by a time that puts the newer partition first.
    replayed = late_first.withColumn("read", F.col("timestamp") - F.make_dt_interval(F.col("partition") * 6))
    source, sink, ckpt = SJ._replay(spark, replayed, "read", "apart", 3)
    stream = SJ.ingest_lines_stream(SJ.read_replay(spark, source, replayed.schema))
    SJ._parquet_sink(stream, sink, ckpt)
    assert spark.read.parquet(sink).count() == 20


def test_white_space_around_code_specs(spark):
    rules = spark.createDataFrame([("e", "\t30 \n", "a"), ("e", " 1-2\t", "b")], "enum_name string, code_spec string, label string")
    assert sorted(r.code for r in Q.code_tables(rules).collect()) == [1, 2, 30]


@pytest.mark.parametrize("job", [jobs.json_records, jobs.dead_letter_json])
def test_messages_are_published(spark, data_dir, tmp_path, job):
    dest = str(tmp_path / "topic")
    returned = job(spark, os.path.join(data_dir, "sf0.001"), dest)
    written = [json.loads(r.value) for r in spark.read.text(dest).collect()]
    assert len(written) == returned.count() > 0 and all("value" in x for x in written)


def test_routes_have_their_own_folders(spark, data_dir, tmp_path):
    dest = str(tmp_path / "routes")
    routed = jobs.route_by_type(spark, os.path.join(data_dir, "sf0.001"), dest)
    for row in routed.groupBy("route").count().collect():
        assert spark.read.parquet(f"{dest}/route={row['route']}").count() == row["count"]


def test_merged_static_records_have_their_hour(spark, data_dir):
    out = jobs.bronze_batch(spark, os.path.join(data_dir, "sf0.001"))
    assert out.filter("arrival_ts IS NULL OR year IS NULL OR year LIKE '__HIVE%'").count() == 0
    assert out.filter("type24_joined").count() > 0
