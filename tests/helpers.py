import datetime as dt
import math

LINE_SCHEMA = "source_topic string, partition int, offset long, arrival_ts timestamp, line string"
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def nmea(body: str) -> str:
    """A sentence with a correct checksum around ``body`` (text between ! and *)."""
    cs = 0
    for ch in body:
        cs ^= ord(ch)
    return f"!{body}*{cs:02X}"


def lines_df(spark, rows):
    """rows: (topic, partition, offset, seconds, line)."""
    return spark.createDataFrame([(t, p, o, at(s), l) for t, p, o, s, l in rows], LINE_SCHEMA)


def distance(a, b, c, d):
    p, q = math.radians(a), math.radians(c)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 3440.065 * math.asin(min(1.0, math.sqrt(h)))


def seconds(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) if t.tzinfo is None else int(t.timestamp())
