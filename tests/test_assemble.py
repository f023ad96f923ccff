import random

from helpers import lines_df, nmea

from tidewire.operators.assemble import annotate_lines, assemble_messages
from tidewire.operators.lines import normalize_lines


def sequential_model(arrivals, ttl):
    """Sequential model of the buffer rule over one key: (seconds, num, total, offset) in arrival order."""
    buffer, last, out, left = [], None, [], []
    for t, num, total, off in arrivals:
        if buffer and t - last >= ttl:
            left += [(o, "expired") for o in buffer]
            buffer = []
        buffer.append(off)
        last = t
        if len(buffer) >= total:
            out.append(list(buffer))
            buffer = []
    left += [(o, "open") for o in buffer]
    return out, left


def _run(spark, arrivals, ttl=30):
    # Fragment sentences made up for the test; only their headers matter.
    rows = [("t", 0, off, t, nmea(f"AIVDM,{total},{num},3,A,13,0")) for t, num, total, off in arrivals]
    messages, left = assemble_messages(annotate_lines(normalize_lines(lines_df(spark, rows))), ttl)
    groups = []
    for r in messages.collect():
        nums = [int(line.split(",")[2]) for line in r.lines]
        groups.append((r.offset, nums))
    return sorted(groups), sorted((r.offset, r.reason) for r in left.collect())


def _expected(arrivals, ttl=30):
    msgs, left = sequential_model(arrivals, ttl)
    by_off = {off: (t, num) for t, num, _, off in arrivals}
    groups = []
    for m in msgs:
        ordered = sorted(m, key=lambda o: (by_off[o][1], by_off[o][0], o))
        groups.append((m[-1], [by_off[o][1] for o in ordered]))
    return sorted(groups), sorted(left)


def test_fixed_cases(spark):
    cases = [
        [(0, 1, 2, 0), (1, 2, 2, 1)],
        [(0, 2, 2, 0), (1, 1, 2, 1)],
        [(0, 1, 2, 0), (30, 2, 2, 1)],
        [(0, 1, 3, 0), (25, 2, 3, 1), (50, 3, 3, 2)],
        [(0, 1, 2, 0), (1, 1, 2, 1), (2, 2, 2, 2)],
        [(0, 1, 3, 0), (1, 2, 2, 1)],
        [(0, 1, 0, 0), (1, 1, -2, 1)],
    ]
    for arrivals in cases:
        assert _run(spark, arrivals) == _expected(arrivals), arrivals


def test_random_sequences_match_model(spark):
    rnd = random.Random(5)
    arrivals, t = [], 0
    for off in range(300):
        t += rnd.choice([0, 1, 2, 5, 29, 30, 31, 400])
        total = rnd.choice([2, 2, 2, 3]) if off < 200 else 2
        arrivals.append((t, rnd.randint(1, total), total, off))
    assert _run(spark, arrivals) == _expected(arrivals)


def test_single_lines_pass_alone(spark):
    rows = [("t", 0, 0, 0, nmea("AIVDM,1,1,,A,13,0")), ("t", 0, 1, 0, "junk")]
    messages, left = assemble_messages(annotate_lines(normalize_lines(lines_df(spark, rows))))
    assert sorted((r.offset, r.n_lines) for r in messages.collect()) == [(0, 1), (1, 1)]
    assert left.count() == 0


def test_station_in_key_keeps_receptions_apart(spark):
    # Two stations hear the same two-part message with the same sequence id, interleaved.
    l1 = nmea("AIVDM,2,1,3,A,13,0")
    l2 = nmea("AIVDM,2,2,3,A,13,0")
    rows = [("t", 0, 0, 0, "\\s:a*00\\" + l1), ("t", 0, 1, 1, "\\s:b*00\\" + l1),
            ("t", 0, 2, 2, "\\s:a*00\\" + l2), ("t", 0, 3, 3, "\\s:b*00\\" + l2)]
    ann = annotate_lines(normalize_lines(lines_df(spark, rows)))
    plain, _ = assemble_messages(ann)
    keyed, _ = assemble_messages(ann, extra_keys=["source_station"])
    by_station = lambda df: sorted((r.offset, [x.split("*")[0] for x in r.lines]) for r in df.collect())
    assert [o for o, _ in by_station(plain)] == [1, 3]
    got = by_station(keyed)
    assert [o for o, _ in got] == [2, 3]
    assert [r.lines[0].startswith("\\s:a") for r in keyed.orderBy("offset").collect()] == [True, False]
