"""Announced values, coverage gaps, the registry audit and feed shares against plain loops."""

import datetime as dt
import os
import re
import unicodedata
from collections import defaultdict

import pytest

from helpers import distance, seconds
from tidewire.operators import analytics as A
from tidewire.operators import quality as Q
from tidewire.operators.stations import coverage_gaps
from tidewire.sources.tables import read_table

ORDER = ["_event", "arrival_ts", "source_topic", "source_partition", "source_offset"]
COORDS = ORDER[2:]
SPACE = "".join(c for c in map(chr, range(0x3001)) if c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f" or unicodedata.category(c) == "Zs" and c not in "\xa0\u2007\u202f")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    reports = A.with_event(read_table(spark, folder, "decoded_reports")).cache()
    rows = sorted(reports.collect(), key=lambda r: tuple(r[c] for c in ORDER))
    return spark, folder, reports, rows


def text(value):
    return (value or "").lstrip(SPACE).rstrip(SPACE + "@") or None


def coords(r):
    return tuple(r[c] for c in COORDS)


def test_coverage_gaps(tables):
    spark, folder, reports, rows = tables
    stations = read_table(spark, folder, "receiving_stations")
    heard = defaultdict(list)
    for r in rows:
        if r.source_station is not None:
            heard[r.source_station].append(r._event)
    places = {r.station: (r.latitude, r.longitude) for r in stations.collect()}
    low, high = min(min(x) for x in heard.values()), max(max(x) for x in heard.values())
    expected = {}
    for station in places:
        near = [s for s, p in places.items() if s != station and None not in p + places[station] and distance(*p, *places[station]) <= 50]
        times = sorted({low, high, *heard[station]})
        for start, end in zip(times, times[1:]):
            counts = [sum(start < t < end for t in heard[s]) for s in near] if end - start >= 3600 else []
            if any(counts):
                expected[station, start] = (end, end - start, sum(c > 0 for c in counts), sum(counts))
    found = coverage_gaps(reports.drop("_event"), stations).collect()
    assert {(r.station, seconds(r.gap_start)): (seconds(r.gap_end), *r[3:]) for r in found} == expected and len(found) == len(expected) > 0


def plain(value):
    stroke = lambda c: re.sub(r"LATIN CAPITAL LETTER ([A-Z]) WITH .*", r"\1", unicodedata.name(c, c)) if "WITH" in unicodedata.name(c, "") else c
    upper = re.sub(f"[{SPACE}]+", " ", (value or "").strip(SPACE)).upper()
    return "".join(stroke(c) for c in upper if not unicodedata.category(c).startswith("M"))


def test_feed_contribution(tables):
    spark, folder, reports, _ = tables
    graded = Q.grade_records(reports.drop("_event"), Q.code_tables(read_table(spark, folder, "code_rules")))
    positions = A.position_rows(graded).cache()
    days, hours = defaultdict(set), defaultdict(set)
    for r in positions.filter("mmsi IS NOT NULL").collect():
        days[r.mmsi, r._event // 86_400].add(r.source_topic)
        hours[r.mmsi, r._event // 3600].add(r.source_topic)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for at, (groups, width) in enumerate([(days, 1), (hours, 24)]):
        for (_, time), topics in groups.items():
            for topic in topics:
                counts = expected[topic, dt.date(1970, 1, 1) + dt.timedelta(time // width)]
                counts[2 * at] += 1
                counts[2 * at + 1] += len(topics) == 1
    assert {(r.source_topic, r.day): list(r[2:]) for r in A.feed_contribution_daily(positions).collect()} == dict(expected)
