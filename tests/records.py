"""Builders of small decoded-record tables for tests."""

import datetime as dt

from pyspark.sql import types as T

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source_topic", T.StringType()), T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("message_id", T.IntegerType()), T.StructField("repeat_indicator", T.IntegerType()),
        T.StructField("mmsi", T.LongType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()), T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()), T.StructField("true_heading", T.IntegerType()),
        T.StructField("nav_status", T.IntegerType()), T.StructField("rate_of_turn_raw", T.IntegerType()),
        T.StructField("position_accuracy", T.IntegerType()), T.StructField("utc_second", T.IntegerType()),
        T.StructField("maneuver_indicator", T.IntegerType()), T.StructField("raim_flag", T.BooleanType()),
        T.StructField("imo_number", T.LongType()), T.StructField("call_sign", T.StringType()),
        T.StructField("vessel_name", T.StringType()), T.StructField("ship_type", T.IntegerType()),
        T.StructField("dimension_to_bow", T.IntegerType()), T.StructField("dimension_to_stern", T.IntegerType()),
        T.StructField("dimension_to_port", T.IntegerType()), T.StructField("dimension_to_starboard", T.IntegerType()),
        T.StructField("draught", T.DoubleType()), T.StructField("destination", T.StringType()),
        T.StructField("part_number", T.IntegerType()), T.StructField("vendor_id", T.StringType()),
        T.StructField("received_timestamp", T.LongType()), T.StructField("source_station", T.StringType()),
        T.StructField("asm_dac", T.IntegerType()), T.StructField("asm_fid", T.IntegerType()),
        T.StructField("binary_data", T.StringType()),
    ]
)


def records(spark, rows):
    """rows: dicts with any record fields; 'seconds' sets arrival_ts; offsets default to the index."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        seconds = r.pop("seconds", i)
        base = {"source_topic": "t", "source_partition": 0, "source_offset": i,
                "arrival_ts": T0 + dt.timedelta(seconds=seconds), "message_id": 1, "repeat_indicator": 0,
                "mmsi": 211000001}
        base.update(r)
        out.append(tuple(base.get(f.name) for f in RECORD_SCHEMA.fields))
    return spark.createDataFrame(out, RECORD_SCHEMA)


def code_rules(spark):
    rows = [("nav_status", "0-15", "any"), ("maneuver_indicator", "0-2", "any"), ("ship_type", "0-99", "any"),
            ("ship_type", "default", "unknown"), ("ship_type", " 30 ", "fishing"), ("ship_type", "9-3", "bad")]
    return spark.createDataFrame(rows, "enum_name string, code_spec string, label string")
