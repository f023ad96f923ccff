"""Dead-letter replay recomputed in plain Python."""

import json
import os
import re

import pandas as pd
import pytest

from test_decode_brute_force import _strip, clean, decode, sentence, to_int
from tidewire.plans import jobs


def check_message(lines):
    """(error, message_id, mmsi) of a message made of cleaned lines, in order."""
    if not lines:
        return ("BAD_SENTENCE", None, None)
    if len(lines) == 1:
        error, mtype, mmsi, _ = decode(lines[0])
        return (error, mtype, mmsi)
    sents = [sentence(line) for line in lines]
    pattern = r"![^,]{2}VD[MO],[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[0-9]\*[0-9A-Fa-f]{2}"
    if not all(re.fullmatch(pattern, s) for s in sents):
        return ("BAD_SENTENCE", None, None)
    for s in sents:
        cs = 0
        for ch in s[1:-3]:
            cs ^= ord(ch)
        if cs != int(s[-2:], 16):
            return ("BAD_CHECKSUM", None, None)
    n = len(sents)
    fields = [s.split(",") for s in sents]
    if [to_int(f[2]) for f in fields] != list(range(1, n + 1)) or any(to_int(f[1]) != n for f in fields):
        return ("FRAGMENT_MISMATCH", None, None)
    # Rebuild one sentence so the single-line rules finish the check.
    payload = "".join(f[5] for f in fields)
    body = f"AIVDM,1,1,,A,{payload},{fields[-1][6][0]}"
    cs = 0
    for ch in body:
        cs ^= ord(ch)
    error, mtype, mmsi, _ = decode(f"!{body}*{cs:02X}")
    return (error, mtype, mmsi)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    log = pd.read_parquet(os.path.join(folder, "dead_letter_log.parquet")).sort_values("dlq_offset")
    log = log[log["value"].notna()].drop_duplicates("value", keep="first")
    want = {}
    for r in log.itertuples():
        try:
            obj = json.loads(r.value)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("lines"), list) or not obj["lines"]:
            continue
        lines = [clean(l) for l in obj["lines"] if isinstance(l, str) and _strip(l.replace("\x00", "")) != ""]
        error, mtype, mmsi = check_message(lines)
        want[r.dlq_offset] = ("failed" if error else "decoded", error, mtype, mmsi, obj.get("error"))
    got = {r.dlq_offset: (r.status, r.error, r.message_id, r.mmsi, r.old_error)
           for r in jobs.replay_dead_letters(spark, folder).collect()}
    assert got == want and len(want) > 50
