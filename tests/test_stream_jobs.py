"""Streaming jobs over a replay of the smallest tables against their batch forms."""

import os

from pyspark.sql import functions as F

from tidewire.functions.timecols import hour_start, record_time
from tidewire.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gold_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cols = jobs.upsert_gold(spark, folder).columns
    assert _rows(jobs.upsert_gold_stream(spark, folder, slices=3).select(*cols)) == _rows(jobs.upsert_gold(spark, folder))


def test_ingest_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = jobs.ingest_topics(spark, folder)
    stream = jobs.ingest_topics_stream(spark, folder, slices=3).select(*batch.columns)
    assert _rows(stream) == _rows(batch)


def test_station_counts_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    reports = spark.read.parquet(os.path.join(folder, "decoded_reports.parquet"))
    batch = reports.groupBy(
        F.coalesce("source_station", F.lit("(none)")).alias("source_station"),
        hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("records"), F.countDistinct("mmsi").alias("distinct_mmsi"))
    stream = jobs.station_hourly_counts_stream(spark, folder, slices=3).select(*batch.columns)
    assert _rows(stream) == _rows(batch)
