"""Type 5 messages of the feed (usually two sentences) decoded in plain Python."""

import os

import pytest

from test_decode_brute_force import decode, sentence
from tidewire.plans import jobs


def six_bits(payload):
    return "".join(format(ord(c) - 48 if ord(c) <= 87 else ord(c) - 56, "06b") for c in payload)


def text(bits, offset, chars):
    out = ""
    for i in range(chars):
        v = int(bits[offset + 6 * i: offset + 6 * i + 6], 2)
        out += chr(v + 64 if v < 32 else v)
    return out.rstrip("@").strip(" ")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_static_voyage_matches(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    valid = {(r.source_topic, r.partition, r.offset) for r in jobs.decode_headers(spark, folder).collect()}
    want = {}
    for m in jobs.assemble_fragments(spark, folder).collect():
        key = (m.source_topic, m.partition, m.offset)
        if key not in valid:
            continue
        if m.n_lines == 1 and decode(m.lines[0])[1] != 5:
            continue
        fields = [sentence(line).split(",") for line in m.lines]
        payload = "".join(f[5] for f in fields)
        bits = six_bits(payload) + "0" * 480
        if int(bits[:6], 2) != 5:
            continue

        def u(o, w):
            return int(bits[o:o + w], 2)

        want[key] = (u(8, 30), u(40, 30), text(bits, 70, 7), text(bits, 112, 20), u(232, 8), u(240, 9), u(249, 9),
                     u(258, 6), u(264, 6), u(270, 4), u(274, 4), u(278, 5), u(283, 5), u(288, 6), u(294, 8) / 10.0,
                     text(bits, 302, 20), u(422, 1) == 0)
    got = {(r.source_topic, r.partition, r.offset): (
        r.mmsi, r.imo_number, r.call_sign, r.vessel_name, r.ship_type, r.dimension_to_bow, r.dimension_to_stern,
        r.dimension_to_port, r.dimension_to_starboard, r.position_fix_type, r.eta_month, r.eta_day, r.eta_hour,
        r.eta_minute, r.draught, r.destination, r.dte_flag) for r in jobs.static_voyage(spark, folder).collect()}
    assert got == want and len(want) > 10
