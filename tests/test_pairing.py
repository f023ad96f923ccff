import random

from records import records

from tidewire.operators import pairing as P


def model(parts, ttl=300):
    """Sequential model of the pairing rule over one MMSI: (seconds, side, offset) in arrival order."""
    held, last, pairs, lost = {}, None, [], []
    for t, side, off in parts:
        if last is not None and t - last >= ttl:
            lost += [(o, "expired") for o in held.values()]
            held = {}
        if side in held:
            lost.append((held[side], "replaced"))
        held[side] = off
        last = t
        if len(held) == 2:
            pairs.append((off, held["A"], held["B"]))
            held = {}
    lost += [(o, "open") for o in held.values()]
    return sorted(pairs), sorted(lost)


def _run(spark, parts):
    rows = [{"seconds": t, "message_id": 24, "part_number": 0 if s == "A" else 1, "source_offset": off}
            for t, s, off in parts]
    runs = P.static_part_runs(records(spark, rows)).cache()
    pairs = sorted((r.source_offset, r.a_offset, r.b_offset) for r in P.pair_static_parts(runs).collect())
    lost = sorted((r.source_offset, r.reason) for r in P.unpaired_static_parts(runs).collect())
    return pairs, lost


def test_fixed_sequences(spark):
    for seq in ["AB", "BA", "AA B", "ABB", "ABAB"]:
        parts = [(i * 10, s, i) for i, s in enumerate(seq.replace(" ", ""))]
        assert _run(spark, parts) == model(parts), seq
    parts = [(0, "A", 0), (300, "B", 1)]
    assert _run(spark, parts) == model(parts) == ([], [(0, "expired"), (1, "open")])


def test_random_sequences(spark):
    rnd = random.Random(11)
    parts, t = [], 0
    for off in range(200):
        t += rnd.choice([1, 10, 100, 299, 300, 1000])
        parts.append((t, rnd.choice("AB"), off))
    assert _run(spark, parts) == model(parts)


def test_merge_takes_identity_from_a(spark):
    rows = [
        {"seconds": 0, "message_id": 24, "part_number": 1, "ship_type": 70, "call_sign": "CS", "vendor_id": "V@ ",
         "dimension_to_bow": 5, "received_timestamp": 99, "source_station": "b-st"},
        {"seconds": 5, "message_id": 24, "part_number": 0, "vessel_name": "NAME", "received_timestamp": None,
         "source_station": None, "repeat_indicator": 2},
    ]
    merged = P.merge_static_parts(P.static_part_runs(records(spark, rows))).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m.source_offset, m.vessel_name, m.ship_type, m.call_sign, m.vendor_id) == (1, "NAME", 70, "CS", "V@ ")
    assert (m.received_timestamp, m.source_station, m.repeat_indicator, m.type24_joined, m.part_number) == (
        99, "b-st", 2, True, None)
