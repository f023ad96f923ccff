"""Single-sentence messages of other layouts decoded in plain Python."""

import os

import pytest

from test_decode_brute_force import _strip, clean, decode, sentence, to_int
from test_static_voyage_brute_force import six_bits, text
from tidewire.plans import jobs


def fields_of(line):
    f = sentence(line).split(",")
    bits = six_bits(f[5]) + "0" * 480
    n = 6 * len(f[5]) - int(f[6][0])

    def u(o, w):
        return int(bits[o:o + w], 2)

    def s(o, w):
        v = u(o, w)
        return v - (1 << w) if v >= 1 << (w - 1) else v

    t = u(0, 6)
    if t == 4:
        return t, (s(79, 28) / 600000.0, s(107, 27) / 600000.0)
    if t == 18:
        return t, (u(46, 10) / 10.0, u(56, 1), s(57, 28) / 600000.0, s(85, 27) / 600000.0, u(112, 12) / 10.0,
                   u(124, 9), u(133, 6), *[u(b, 1) == 1 for b in range(141, 148)])
    if t == 24:
        if u(38, 2) == 0:
            return t, (0, text(bits, 40, 20), None, None, None)
        raw_vendor = "".join(chr(v + 64 if v < 32 else v) for v in (u(48 + 6 * i, 6) for i in range(7)))
        return t, (u(38, 2), None, u(40, 8), raw_vendor, text(bits, 90, 7))
    if t == 27:
        return t, (u(38, 1), u(39, 1) == 1, u(40, 4), s(44, 18) / 600.0, s(62, 17) / 600.0, float(u(79, 6)),
                   float(u(85, 9)), u(94, 1) == 1)
    if t == 21:
        return t, (u(38, 5), text(bits, 43, 20), u(163, 1), s(164, 28) / 600000.0, s(192, 27) / 600000.0,
                   u(259, 1) == 1)
    if t == 9:
        lon, lat = s(61, 28) / 600000.0, s(89, 27) / 600000.0
        ok = -90 <= lat <= 90 and -180 <= lon <= 180
        return t, (float(u(50, 10)), u(116, 12) / 10.0, lon if ok else None, lat if ok else None)
    if t == 14:
        chars = (n - 40) // 6
        return t, ("".join(chr(v + 64 if v < 32 else v) for v in (u(40 + 6 * i, 6) for i in range(chars))).rstrip("@"),)
    return t, None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_layouts_match(spark, data_dir, name):
    import pandas as pd

    folder = os.path.join(data_dir, name)
    df = pd.read_parquet(os.path.join(folder, "ais_lines.parquet")).drop_duplicates(["source_topic", "partition", "offset"])
    df = df[df["line"].notna()]
    df = df[df["line"].map(lambda s: _strip(s.replace("\x00", "")) != "")]
    want = {}
    for r in df.itertuples():
        line = clean(r.line)
        f = sentence(line).split(",")
        if len(f) >= 5 and to_int(f[1]) is not None and to_int(f[2]) is not None and to_int(f[1]) != 1:
            continue
        if decode(line)[0] is None:
            t, values = fields_of(line)
            if values is not None:
                want.setdefault(t, {})[(r.source_topic, r.partition, r.offset)] = values
    got = {
        4: {(r.source_topic, r.partition, r.offset): (r.longitude, r.latitude) for r in jobs.base_stations(spark, folder).collect()},
        18: {(r.source_topic, r.partition, r.offset): (r.sog, r.position_accuracy, r.longitude, r.latitude, r.cog, r.true_heading,
             r.utc_second, r.cs_unit, r.display_flag, r.dsc_flag, r.band_flag, r.message22_flag, r.assigned_mode, r.raim_flag)
             for r in jobs.class_b_positions(spark, folder).collect()},
        24: {(r.source_topic, r.partition, r.offset): (r.part_number, r.vessel_name, r.ship_type, r.vendor_id, r.call_sign)
             for r in jobs.class_b_static(spark, folder).collect()},
        27: {(r.source_topic, r.partition, r.offset): (r.position_accuracy, r.raim_flag, r.nav_status, r.longitude, r.latitude,
             r.sog, r.cog, r.gnss_position_status) for r in jobs.long_range(spark, folder).collect()},
        21: {(r.source_topic, r.partition, r.offset): (r.type_of_aids_to_nav, r.vessel_name, r.position_accuracy, r.longitude,
             r.latitude, r.off_position) for r in jobs.nav_aids(spark, folder).collect()},
        9: {(r.source_topic, r.partition, r.offset): (r.sog, r.cog, r.longitude, r.latitude) for r in jobs.sar_aircraft(spark, folder).collect()},
        14: {(r.source_topic, r.partition, r.offset): (r.safety_text,) for r in jobs.safety_text(spark, folder).collect()
             if r.message_id == 14},
    }
    for t, expected in want.items():
        actual = {k: v for k, v in got[t].items() if k in expected}
        assert actual == expected, t
    assert sum(len(v) for v in want.values()) > 1000
