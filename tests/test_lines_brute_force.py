"""Line stages over every real line against plain Python versions."""

import os
import re

import pandas as pd
import pytest

from test_decode_brute_force import _strip, clean, sentence, to_int
from tidewire.plans import jobs


def tags(line, arrival_seconds):
    if not line.startswith("\\"):
        return (None, None)
    m = re.search(r"\bc:(-?\d+)", line)
    received = int(m.group(1)) if m and -2**63 <= int(m.group(1)) < 2**63 else arrival_seconds
    s = re.search(r"\bs:([^*,\\]+)", line)
    station = s.group(1).strip("".join(chr(c) for c in range(33))) if s else None
    return (received, station)


def header(line):
    f = sentence(line).split(",")
    if len(f) < 5 or to_int(f[1]) is None or to_int(f[2]) is None:
        return (None, None, None, None)
    trim = "".join(chr(c) for c in range(33))
    return (to_int(f[1]), to_int(f[2]), f[3].strip(trim), f[4].strip(trim))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_line_stages(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    df = pd.read_parquet(os.path.join(folder, "ais_lines.parquet")).drop_duplicates(["source_topic", "partition", "offset"])
    kept = df[df["line"].notna() & df["line"].map(lambda s: s is not None and _strip(s.replace("\x00", "")) != "")]
    key = lambda r: (r.source_topic, r.partition, r.offset)
    assert {key(r) for r in jobs.drop_blank_lines(spark, folder).collect()} == {key(r) for r in kept.itertuples()}
    epoch = pd.Timestamp(0, tz="UTC")
    want_clean, want_tags, want_headers = {}, {}, {}
    for r in kept.itertuples():
        c = clean(r.line)
        want_clean[key(r)] = c
        want_tags[key(r)] = tags(c, (r.arrival_ts - epoch) // pd.Timedelta(seconds=1))
        want_headers[key(r)] = header(c)
    assert {key(r): r.line for r in jobs.normalize_lines(spark, folder).collect()} == want_clean
    assert {key(r): (r.received_timestamp, r.source_station) for r in jobs.tag_blocks(spark, folder).collect()} == want_tags
    got = {key(r): (r.total, r.num, r.seq_id, r.channel) for r in jobs.fragment_headers(spark, folder).collect()}
    assert got == want_headers
