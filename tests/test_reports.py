import math
import random

from pyspark.sql import functions as F
from records import code_rules, records

from tidewire.functions.geo import EARTH_RADIUS_NM
from tidewire.operators import analytics as A
from tidewire.operators import quality as Q
from tidewire.operators.identity import vessel_identity_groups


def _nm(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlon = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(min(1.0, math.sqrt(h)))


def test_encounters_match_all_pairs(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        # Vessels near one point (and near the antimeridian and a pole) so many pairs are close.
        base = rnd.choice([(54.0, 8.0), (10.0, 179.999), (89.99, 0.0)])
        lat = base[0] + rnd.uniform(-0.01, 0.01)
        lon = ((base[1] + rnd.uniform(-0.01, 0.01) + 180) % 360) - 180
        rows.append({"seconds": rnd.randint(0, 3000), "mmsi": 211000000 + rnd.randint(0, 30), "latitude": lat,
                     "longitude": lon, "received_timestamp": None, "sog": 1.0})
    recs = records(spark, rows)
    positions = A.position_rows(Q.grade_records(recs, Q.code_tables(code_rules(spark))))
    got = {(r.mmsi_a, r.mmsi_b, r.day.isoformat()): (r.meetings, int(r.first_ts.timestamp()), round(r.min_distance_nm, 9))
           for r in A.encounter_candidates(positions).collect()}
    pts = [(r.mmsi, r._event, r.latitude, r.longitude) for r in positions.collect()]
    want = {}
    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            a, b = pts[i], pts[j]
            if a[0] == b[0] or abs(a[1] - b[1]) > 300:
                continue
            d = _nm(a[2:], b[2:])
            if d > 0.5:
                continue
            lo, hi = sorted([a[0], b[0]])
            first = min(a[1], b[1])
            import datetime as dt
            day = dt.datetime.fromtimestamp(first, dt.timezone.utc).date().isoformat()
            m, f, md = want.get((lo, hi, day), (0, None, None))
            want[(lo, hi, day)] = (m + 1, first if f is None else min(f, first), d if md is None else min(md, d))
    want = {k: (m, f, round(md, 9)) for k, (m, f, md) in want.items()}
    assert got == want and len(want) > 20


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(120):
        rows.append({"message_id": rnd.choice([5, 24]), "mmsi": 211000000 + rnd.randint(0, 40),
                     "imo_number": rnd.choice([None, 1234567, 9074729, 127, 123, 7654321]),
                     "call_sign": rnd.choice([None, "", " ab1@@", "AB1", "CD2 ", "XY9"]), "part_number": 1})
    recs = records(spark, rows)
    registry = spark.createDataFrame(
        [(211000001, 9074729, "zz"), (211000099, None, "cd2"), (None, 1234567, "AB1")],
        "mmsi long, imo long, call_sign string",
    )
    got = {r.mmsi: (r.group_id, r.group_size) for r in vessel_identity_groups(recs, registry).collect()}

    def valid_imo(v):
        if v is None or v <= 0 or v > 9999999:
            return False
        d = [int(c) for c in f"{v:07d}"]
        return sum((7 - k) * d[k] for k in range(6)) % 10 == d[6]

    def cs_token(c):
        if c is None:
            return None
        c = c.strip().upper().rstrip("@").strip()
        return c or None

    items = [(r["mmsi"], r["imo_number"], r["call_sign"]) for r in rows if r["message_id"] == 5 or r["call_sign"] is not None]
    items += [(211000001, 9074729, "zz"), (211000099, None, "cd2")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for m, imo, cs in items:
        find(m)
        for tok in ([f"I{imo}"] if valid_imo(imo) else []) + ([f"C{cs_token(cs)}"] if cs_token(cs) else []):
            if tok in owner:
                a, b = find(owner[tok]), find(m)
                parent[max(a, b)] = min(a, b)
            else:
                owner[tok] = m
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    want = {m: (min(c), len(c)) for c in comps.values() for m in c}
    assert got == want
