"""Fragment sessions that mix totals, against the buffer rule line by line."""

import random

from tidewire.operators.mixed_totals import apply_map, buffer_map, number_mixed_messages


def _totals(rnd, n):
    return [rnd.choice([2, 2, 2, 3, 3, 5, 9, 0, -1, 40]) for _ in range(n)]


def test_buffer_map_equals_the_rule():
    rnd = random.Random(1)
    for _ in range(300):
        totals = _totals(rnd, rnd.randint(1, 30))
        summary = buffer_map(totals)
        for before in range(45):
            held = before
            for total in totals:
                held = 0 if held + 1 >= total else held + 1
            assert apply_map(before, *summary) == held


def test_busy_key_across_chunks(spark):
    # A key that never falls idle, and a short session beside it.
    rnd = random.Random(2)
    sessions, expected = {"busy": _totals(rnd, 1500), "short": [3, 2, 9]}, {}
    for name, totals in sessions.items():
        held = []
        for i, total in enumerate(totals):
            held.append(i)
            expected[name, i] = None
            if len(held) >= total:
                expected |= {(name, j): held[0] for j in held}
                held = []
    rows = [(name, i, total, len(totals)) for name, totals in sessions.items() for i, total in enumerate(totals)]
    lines = spark.createDataFrame(rows, "session string, _idx long, total int, _sn long")
    out = number_mixed_messages(lines, ["session"], chunk_lines=64)
    assert {(r.session, r._idx): r._msg for r in out.collect()} == expected
    assert out.columns == [*lines.columns, "_msg"]
