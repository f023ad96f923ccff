"""Binary weather and route messages decoded in plain Python against the jobs."""

import os

import pandas as pd
import pytest

from tidewire.plans import jobs

# (name, offset, width, sentinel, scale, signed) of the weather readings.
READINGS = [
    ("wind_speed", 65, 7, 127, None, False), ("wind_gust", 72, 7, 127, None, False),
    ("wind_direction", 79, 9, 360, None, False), ("wind_gust_direction", 88, 9, 360, None, False),
    ("air_temp", 97, 11, -1024, 10, True), ("humidity", 108, 7, 101, None, False),
    ("dew_point", 115, 10, -1024, 10, False), ("air_pressure", 125, 9, 511, "+799", False),
    ("air_pressure_tendency", 134, 2, 3, None, False), ("wave_height", 216, 8, 255, None, False),
    ("wave_period", 224, 6, 63, None, False), ("wave_direction", 230, 9, 360, None, False),
    ("swell_height", 239, 8, 255, None, False), ("swell_period", 247, 6, 63, None, False),
    ("swell_direction", 253, 9, 360, None, False), ("sea_state", 262, 4, 13, None, False),
    ("water_temp", 266, 10, 601, 10, False), ("precipitation", 276, 3, 7, None, False),
    ("salinity", 279, 9, 511, 10, False), ("ice", 288, 2, 3, None, False),
]


def reading(bits, offset, width, sentinel, scale, signed):
    v = int(bits[offset:offset + width], 2)
    if signed and v >= 1 << (width - 1):
        v -= 1 << width
    if v == sentinel:
        return None
    if scale == "+799":
        return v + 799
    return v / scale if scale else v


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weather_and_route_match(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    df = pd.read_parquet(os.path.join(folder, "decoded_reports.parquet"))
    df = df[df["message_id"].isin([6, 8]) & (df["asm_dac"] == 1) & df["binary_data"].notna()]
    want_w, want_r = {}, {}
    for r in df.itertuples():
        data = r.binary_data
        bits = "".join(format(int(c, 16), "04b") for c in data) + "0" * 400
        key = (r.source_topic, r.source_partition, r.source_offset)
        if r.asm_fid == 11 and len(data) // 2 >= 37:
            want_w[key] = tuple(reading(bits, *spec[1:]) for spec in READINGS)
        elif r.asm_fid == 28 and len(data) // 2 >= 2:
            want_r[key] = int(bits[:10], 2)
    names = [spec[0] for spec in READINGS]
    got_w = {(r.source_topic, r.source_partition, r.source_offset): tuple(r[n] for n in names)
             for r in jobs.asm_weather(spark, folder).collect()}
    got_r = {(r.source_topic, r.source_partition, r.source_offset): r.route_type
             for r in jobs.asm_route(spark, folder).collect()}
    assert got_w == want_w and got_r == want_r and len(want_w) > 0


def test_weather_hourly_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = pd.read_parquet(os.path.join(folder, "decoded_reports.parquet"))
    df = df[df["message_id"].isin([6, 8]) & (df["asm_dac"] == 1) & (df["asm_fid"] == 11) & df["binary_data"].notna()]
    df = df[df["binary_data"].str.len() // 2 >= 37]
    rows = []
    for r in df.itertuples():
        bits = "".join(format(int(c, 16), "04b") for c in r.binary_data) + "0" * 400
        values = {spec[0]: reading(bits, *spec[1:]) for spec in READINGS}
        ok = r.received_timestamp is not None and not pd.isna(r.received_timestamp) and \
            -62135596800 <= r.received_timestamp <= 253402300799
        t = pd.Timestamp(int(r.received_timestamp), unit="s", tz="UTC") if ok else r.arrival_ts
        rows.append({"mmsi": r.mmsi, "hour": t.floor("h"), **values})
    frame = pd.DataFrame(rows)
    want = {}
    for (mmsi, hour), g in frame.groupby(["mmsi", "hour"], dropna=False):
        def mean(c):
            v = g[c].dropna()
            return None if v.empty else round(float(v.mean()), 9)
        gust = g["wind_gust"].dropna()
        want[(int(mmsi), int(hour.timestamp()))] = (len(g), mean("air_temp"), mean("wind_speed"),
                                                    mean("air_pressure"), mean("wave_height"),
                                                    None if gust.empty else int(gust.max()))
    got = {}
    for r in jobs.weather_hourly_by_sender(spark, folder).collect():
        rnd = lambda v: None if v is None else round(v, 9)
        got[(r.mmsi, int(r.hour_start.timestamp()))] = (r.messages, rnd(r.mean_air_temp), rnd(r.mean_wind_speed),
                                                        rnd(r.mean_air_pressure), rnd(r.mean_wave_height), r.max_wind_gust)
    assert got == want and len(want) > 0
