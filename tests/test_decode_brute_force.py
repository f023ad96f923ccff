"""Single-sentence messages of the sf0.01 feed, decoded line by line in plain
Python, against the Spark jobs."""

import os
import re
import unicodedata

import pandas as pd
import pytest

from tidewire.plans import jobs


def _is_ws(ch):
    if ch in " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f":
        return True
    return unicodedata.category(ch) == "Zs" and ch not in "\xa0\u2007\u202f"


def _strip(s):
    i, j = 0, len(s)
    while i < j and _is_ws(s[i]):
        i += 1
    while j > i and _is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def clean(line):
    s = _strip(line.replace("\x00", ""))
    s = s.replace("\\\\", "\\")
    if s.startswith("\\r:") and "\\c:" in s:
        s = s[s.index("\\c:"):]
    s = re.sub(r"\*([0-9A-F])!AIV", r"*\1\\!AIV", s)
    return s + "\r\n"


def sentence(line):
    s = _strip(line)
    if s.startswith("\\"):
        j = s.find("\\", 1)
        if j > 0:
            s = _strip(s[j + 1:])
    return s


def to_int(field):
    f = field.strip("".join(chr(c) for c in range(33)))
    if re.fullmatch(r"[+-]?[0-9]+", f) and -2**31 <= int(f) < 2**31:
        return int(f)
    return None


def decode(line):
    """(error, message_id, mmsi, class A fields or None) of a one-line message."""
    s = sentence(line)
    fields = s.split(",")
    if not re.fullmatch(r"![^,]{2}VD[MO],[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[0-9]\*[0-9A-Fa-f]{2}", s):
        return ("BAD_SENTENCE", None, None, None)
    cs = 0
    for ch in s[1:-3]:
        cs ^= ord(ch)
    if cs != int(s[-2:], 16):
        return ("BAD_CHECKSUM", None, None, None)
    if not (to_int(fields[1]) == 1 and to_int(fields[2]) == 1):
        return ("FRAGMENT_MISMATCH", None, None, None)
    payload, fill = fields[5], int(fields[6][0])
    if not payload or not all(48 <= ord(c) <= 87 or 96 <= ord(c) <= 119 for c in payload):
        return ("BAD_PAYLOAD", None, None, None)
    bits = "".join(format(ord(c) - 48 if ord(c) <= 87 else ord(c) - 56, "06b") for c in payload) + "0" * 480
    n = 6 * len(payload) - fill

    def u(o, w):
        return int(bits[o:o + w], 2)

    def sg(o, w):
        v = u(o, w)
        return v - (1 << w) if v >= 1 << (w - 1) else v

    mtype = u(0, 6)
    if not 1 <= mtype <= 27:
        return ("UNKNOWN_TYPE", None, None, None)
    need = {1: 149, 2: 149, 3: 149, 4: 134, 5: 423, 6: 88, 8: 56, 9: 128, 12: 72, 14: 40, 17: 75, 18: 148, 19: 271,
            21: 260, 27: 95}.get(mtype, 38)
    if mtype == 24:
        need = 160 if u(38, 2) == 0 else 162
    if n < need:
        return ("SHORT_PAYLOAD", None, None, None)
    a = None
    if mtype in (1, 2, 3):
        a = (u(38, 4), sg(42, 8), u(50, 10) / 10.0, u(60, 1), sg(61, 28) / 600000.0, sg(89, 27) / 600000.0,
             u(116, 12) / 10.0, u(128, 9), u(137, 6), u(143, 2), u(148, 1) == 1)
    return (None, mtype, u(8, 30), a)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, data_dir):
    df = pd.read_parquet(os.path.join(data_dir, request.param, "ais_lines.parquet"))
    df = df.drop_duplicates(["source_topic", "partition", "offset"])
    df = df[df["line"].notna()]
    df = df[df["line"].map(lambda s: _strip(s.replace("\x00", "")) != "")]
    df = df.assign(clean=df["line"].map(clean))

    def alone(line):
        f = sentence(line).split(",")
        return len(f) < 5 or to_int(f[1]) is None or to_int(f[2]) is None or to_int(f[1]) == 1

    out = df[df["clean"].map(alone)]
    out.attrs["folder"] = request.param
    return out


def test_single_sentence_messages_match(spark, data_dir, lines):
    folder = os.path.join(data_dir, lines.attrs["folder"])
    want = {(r.source_topic, r.partition, r.offset): decode(r.clean) for r in lines.itertuples()}
    letters = {(r.source_topic, r.partition, r.offset): r.error for r in jobs.dead_letters(spark, folder).collect()}
    headers = {(r.source_topic, r.partition, r.offset): (r.message_id, r.mmsi)
               for r in jobs.decode_headers(spark, folder).collect()}
    class_a = {(r.source_topic, r.partition, r.offset): (r.nav_status, r.rate_of_turn_raw, r.sog, r.position_accuracy,
               r.longitude, r.latitude, r.cog, r.true_heading, r.utc_second, r.maneuver_indicator, r.raim_flag)
               for r in jobs.class_a_positions(spark, folder).collect()}
    assert len(want) > 5000
    for key, (error, mtype, mmsi, a) in want.items():
        if error:
            assert letters.get(key) == error, (key, error)
        else:
            assert headers.get(key) == (mtype, mmsi), key
            if a is not None:
                assert class_a[key] == a, key
