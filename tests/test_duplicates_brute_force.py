"""Duplicate receptions recomputed from the cleaned lines in pandas."""

import os

import pandas as pd
import pytest

from test_decode_brute_force import _strip, clean
from tidewire.plans import jobs


def untagged(line):
    if line.startswith("\\"):
        j = line.find("\\", 1)
        if j > 0:
            line = line[j + 1:]
    return line[:-2] if line.endswith("\r\n") else line


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_duplicate_receptions(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    df = pd.read_parquet(os.path.join(folder, "ais_lines.parquet")).drop_duplicates(["source_topic", "partition", "offset"])
    df = df[df["line"].notna()]
    df = df[df["line"].map(lambda s: _strip(s.replace("\x00", "")) != "")]
    df = df.assign(s=df["line"].map(lambda l: untagged(clean(l))), hour=df["arrival_ts"].dt.floor("h"))
    topics_per = df.groupby(["hour", "s"])["source_topic"].nunique()
    want = {}
    for (topic, hour), g in df.groupby(["source_topic", "hour"]):
        distinct = g["s"].unique()
        cross = sum(1 for s in distinct if topics_per[(hour, s)] > 1)
        want[(topic, int(hour.timestamp()))] = (len(g), len(distinct), len(g) - len(distinct), cross)
    got = {(r.source_topic, int(r.hour_start.timestamp())): (r.lines, r.distinct_sentences, r.repeated, r.cross_topic)
           for r in jobs.duplicate_receptions(spark, folder).collect()}
    assert got == want
