"""Decoding of topic bytes, missing hours and replays in time order."""

import datetime as dt

from pyspark.sql import functions as F

from tidewire.operators.analytics import missing_hours
from tidewire.sources.topics import decoded_utf8


def _plain_decode(value: bytes) -> str:
    """One U+FFFD per byte that starts no valid sequence."""
    out, at = "", 0
    while at < len(value):
        for n in (1, 2, 3, 4):
            try:
                out += value[at : at + n].decode("utf-8")
                at += n
                break
            except UnicodeDecodeError:
                continue
        else:
            out += "�"
            at += 1
    return out


def test_each_stray_byte_is_replaced(spark):
    # Deliberately broken bytes, made up for this test.
    values = [
        b"", b"plain", "höhe €5 😀".encode(), b"\xe2\x82", b"a\xe2\x82b", b"\xff\xfe!", "né".encode("latin-1"), b"\xed\xa0\x80",
        b"\xc0\xaf", b"\xf0\x9f\x98", b"\xf4\x90\x80\x80", b"\x80" * 5000 + b"x" * 5000, b"\x00\x7f\xc3\xa9\xc3", None,
    ]
    rows = spark.createDataFrame(list(enumerate(map(lambda v: bytearray(v) if v is not None else None, values))), "i int, value binary")
    found = {r.i: r.line for r in rows.select("i", decoded_utf8(F.col("value")).alias("line")).collect()}
    assert found == {i: None if v is None else _plain_decode(v) for i, v in enumerate(values)}


def test_missing_hours_over_several_steps(spark):
    start = dt.datetime(1969, 12, 31, 20)
    has = {"a": [0, 1, 5, 24], "b": [2, 3]}
    rows = [(topic, start + dt.timedelta(hours=h)) for topic, hours in has.items() for h in hours]
    hours = spark.createDataFrame(rows, "source_topic string, hour_start timestamp_ntz").withColumn("hour_start", F.col("hour_start").cast("timestamp"))
    found = missing_hours(hours, step=7).select("source_topic", F.col("hour_start").cast("timestamp_ntz")).collect()
    expected = {(topic, start + dt.timedelta(hours=h)) for topic in has for h in range(25) if h not in has[topic]}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert missing_hours(hours.limit(0)).count() == 0
