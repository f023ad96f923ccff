import json
import tempfile

from pyspark.sql import functions as F
from records import code_rules, records

from tidewire.operators import quality as Q
from tidewire.sources import sinks as S
from tidewire.sources.topics import ingest_topics


def _graded(spark):
    rows = [
        {"mmsi": 211000001, "sog": 12.3, "true_heading": 88, "utc_second": 30, "received_timestamp": 1714521761,
         "source_station": "quay"},
        {"mmsi": None, "message_id": 5, "vessel_name": "X", "received_timestamp": None, "seconds": 7200},
        {"message_id": 18, "sog": 102.4, "received_timestamp": 99999999999999},
    ]
    return Q.grade_records(records(spark, rows), Q.code_tables(code_rules(spark)))


def test_json_records_round_trip(spark):
    graded = _graded(spark)
    out = {r.source_offset: r for r in S.json_records(graded).collect()}
    first = json.loads(out[0].value)
    assert out[0].key == "211000001" and out[1].key is None
    assert first["trueHeading"] == 88 and first["timestamp"] == 30 and first["sog"] == 12.3
    assert first["recordQuality"] == "GOOD" and first["violations"] == [] and first["sourceStation"] == "quay"
    assert "arrivalTs" not in first and "sourceOffset" not in first and "latitude" not in first
    third = json.loads(out[2].value)
    assert third["violations"] == ["SOG_RANGE", "SOG_RANGE"] and third["recordQuality"] == "WARN"


def test_hourly_parquet_is_idempotent(spark):
    graded = _graded(spark)
    dest = tempfile.mkdtemp(prefix="bronze-") + "/out"
    S.write_hourly_parquet(graded, dest)
    S.write_hourly_parquet(graded, dest)
    back = S.read_hourly_parquet(spark, dest, graded.schema)
    rows = {r.source_offset: (r.year, r.month, r.day, r.hour) for r in back.collect()}
    assert len(rows) == back.count() == 3
    assert rows[0] == ("2024", "05", "01", "00") and rows[1] == ("2024", "05", "01", "02")
    # A receive time outside years 1-9999 falls back to the arrival time.
    assert rows[2] == ("2024", "05", "01", "00")


def test_ingest_topics_decodes_and_drops(spark):
    # Made-up broker records: one with invalid UTF-8, a tombstone, another topic and a copy.
    rows = [
        (None, bytearray(b"!AIVDM\xff\xfe,1"), "ais-terrestrial", 0, 0),
        (None, None, "ais-terrestrial", 0, 1),
        (None, bytearray(b"x"), "other-topic", 0, 2),
        (bytearray(b"st"), bytearray(b" \x00 keep "), "ais-roaming", 1, 3),
        (bytearray(b"st"), bytearray(b" \x00 keep "), "ais-roaming", 1, 3),
        (None, bytearray(b""), "ais-satellite", 2, 4),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp()
    )
    got = {r.offset: r.line for r in ingest_topics(df).collect()}
    assert got == {0: "!AIVDM��,1", 3: " \x00 keep ", 4: ""}
