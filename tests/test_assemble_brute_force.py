"""Fragment reassembly over the sf0.01 feed against a sequential model."""

import os

import pandas as pd
import pytest

from test_decode_brute_force import _strip, clean, sentence, to_int
from tidewire.plans import jobs


def model(df, ttl_us=30_000_000):
    rows = []
    for r in df.itertuples():
        f = sentence(r.clean).split(",")
        if len(f) < 5 or to_int(f[1]) is None or to_int(f[2]) is None or to_int(f[1]) == 1:
            continue
        trim = "".join(chr(c) for c in range(33))
        rows.append((r.source_topic, f[4].strip(trim), f[3].strip(trim), r.t, r.partition, r.offset,
                     to_int(f[1]), to_int(f[2]), r.clean))
    rows.sort(key=lambda x: (x[0], x[1], x[2], x[3], x[0], x[4], x[5]))
    messages, left = {}, {}
    key, buf, last = None, [], None
    for topic, channel, seq, t, part, off, total, num, line in rows + [(None,) * 9]:
        if (topic, channel, seq) != key:
            for b in buf:
                left[(b[0], b[1], b[2])] = "open"
            key, buf, last = (topic, channel, seq), [], None
            if topic is None:
                break
        if buf and t - last >= ttl_us:
            for b in buf:
                left[(b[0], b[1], b[2])] = "expired"
            buf = []
        buf.append((topic, part, off, num, t, line))
        last = t
        if len(buf) >= total:
            ordered = sorted(buf, key=lambda b: (b[3], b[4], b[0], b[1], b[2]))
            messages[(topic, part, off)] = tuple(b[5] for b in ordered)
            buf = []
    return messages, left


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reassembly_matches_model(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    df = pd.read_parquet(os.path.join(folder, "ais_lines.parquet")).drop_duplicates(["source_topic", "partition", "offset"])
    df = df[df["line"].notna()]
    df = df[df["line"].map(lambda s: _strip(s.replace("\x00", "")) != "")]
    epoch = pd.Timestamp(0, tz="UTC")
    micros = (df["arrival_ts"] - epoch) // pd.Timedelta(microseconds=1)
    df = df.assign(clean=df["line"].map(clean), t=micros)
    messages, left = model(df)
    got = {(r.source_topic, r.partition, r.offset): tuple(r.lines) for r in jobs.assemble_fragments(spark, folder).collect()}
    got = {k: v for k, v in got.items() if k in messages or len(v) > 1}
    assert got == messages and len(messages) > 100
    leftovers = {(r.source_topic, r.partition, r.offset): r.reason for r in jobs.incomplete_fragments(spark, folder).collect()}
    assert leftovers == left
