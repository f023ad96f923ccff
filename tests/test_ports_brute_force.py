"""Port calls, voyages and what follows from them, against plain loops."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import distance, seconds
from tidewire.operators import analytics as A
from tidewire.operators import ports as PT
from tidewire.operators import quality as Q
from tidewire.sources.tables import read_table

DAY = 86_400


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    reports = read_table(spark, folder, "decoded_reports")
    graded = Q.grade_records(reports, Q.code_tables(read_table(spark, folder, "code_rules")))
    positions = A.position_rows(graded).cache()
    return positions, read_table(spark, folder, "port_areas"), reports


@pytest.fixture(scope="module")
def tracks(tables):
    """Per vessel its positions in order: (second, latitude, longitude, ports by distance)."""
    positions, ports, _ = tables
    areas = ports.collect()
    latest = {}
    for r in sorted(positions.collect(), key=lambda r: (r.arrival_ts, r.source_topic, r.source_partition, r.source_offset)):
        if r.mmsi is not None:
            latest[r.mmsi, r._event] = r
    found = defaultdict(list)
    for (mmsi, event), r in sorted(latest.items()):
        inside = sorted((distance(r.latitude, r.longitude, a.latitude, a.longitude), a.port_id, a.radius_nm) for a in areas)
        found[mmsi].append((event, r.latitude, r.longitude, [port for d, port, radius in inside if d <= radius]))
    return found


def calls_of(tracks):
    calls = set()
    for mmsi, track in tracks.items():
        for port in {p for row in track for p in row[3]}:
            run = []
            for i, row in enumerate(track):
                if port in row[3]:
                    run.append(row[0])
                if run and (port not in row[3] or i == len(track) - 1):
                    calls.add((mmsi, port, run[0], run[-1], len(run), run[-1] != track[-1][0]))
                    run = []
    return calls


def voyages_of(tracks):
    voyages = {}
    for mmsi, track in tracks.items():
        last, sailed = None, 0.0
        for i, row in enumerate(track):
            sailed += distance(*track[i - 1][1:3], *row[1:3]) if i else 0
            if row[3]:
                if last and not set(last[0][3]) & set(row[3]):
                    voyages[mmsi, last[0][0]] = (last[0][3][0], row[3][0], row[0], sailed - last[1])
                last = row, sailed
    return voyages


def test_calls_and_traffic(tables, tracks):
    found = PT.port_calls(*tables[:2]).cache()
    calls = calls_of(tracks)
    assert {(r.mmsi, r.port_id, seconds(r.arrived), seconds(r.last_seen), r.positions, r.departed) for r in found.collect()} == calls
    assert len(calls) == found.count() > 0

    stays = defaultdict(list)
    for _, port, start, end, _, departed in calls:
        for day in range(start // DAY, end // DAY + 1):
            stays[port, day].append((start, end, departed))
    for r in PT.port_traffic_daily(found).collect():
        day = (r.day - dt.date(1970, 1, 1)).days
        here = stays.pop((r.port_id, day))
        moments = {t for s, e, _ in here for t in (s, e, day * DAY) if t // DAY == day}
        left = [(e - s) / 3600 for s, e, departed in here if departed and e // DAY == day]
        assert (r.arrivals, r.departures) == (sum(s // DAY == day for s, _, _ in here), len(left))
        assert r.peak_vessels == max(sum(s <= t <= e for s, e, _ in here) for t in moments)
        assert r.mean_stay_hours == (pytest.approx(sum(left) / len(left)) if left else None)
    assert not stays


def announced(row, event):
    best = None
    for year in range(1996, 2053):
        try:
            eta = dt.datetime(year, row.eta_month, row.eta_day, row.eta_hour, row.eta_minute, tzinfo=dt.timezone.utc)
        except (TypeError, ValueError):
            continue
        off = abs(eta.timestamp() - event)
        if best is None or off < best[0]:
            best = off, int(eta.timestamp())
    return best and best[1]


def test_voyages_and_announced_arrivals(tables, tracks):
    positions, ports, reports = tables
    found = PT.port_voyages(positions, ports).cache()
    voyages = voyages_of(tracks)
    rows = {(r.mmsi, seconds(r.departed)): (r.from_port_id, r.to_port_id, seconds(r.arrived), pytest.approx(r.distance_nm, abs=1e-6)) for r in found.collect()}
    assert rows == voyages and found.count() == len(voyages)

    names = {r.port_id: r.port_name.strip().upper() for r in ports.collect()}
    said = defaultdict(list)
    for r in A.with_event(reports.filter("message_id = 5 AND mmsi IS NOT NULL")).collect():
        if announced(r, r._event) is not None:
            said[r.mmsi].append((r._event, r.arrival_ts, r.source_topic, r.source_partition, r.source_offset, r))
    expected = {}
    for (mmsi, departed), (_, port, arrived, _) in voyages.items():
        last = max((s for s in said[mmsi] if departed <= s[0] < arrived), default=None, key=lambda s: s[:5])
        if last:
            destination = (last[5].destination or "").strip().rstrip("@").strip().upper()
            eta = announced(last[5], last[0])
            expected[mmsi, departed] = (last[0], eta, pytest.approx((arrived - eta) / 60), destination == names[port])
    accuracy = PT.eta_accuracy(found, reports, ports).collect()
    assert {(r.mmsi, seconds(r.departed)): (seconds(r.reported_ts), seconds(r.eta), r.error_minutes, r.destination_matches) for r in accuracy} == expected


def test_distances(tables, tracks):
    expected = defaultdict(lambda: [0, 0.0, 0])
    for mmsi, track in tracks.items():
        for i, row in enumerate(track):
            day = expected[mmsi, dt.date(1970, 1, 1) + dt.timedelta(row[0] // DAY)]
            day[0] += 1
            if i:
                leg = distance(*track[i - 1][1:3], *row[1:3])
                bad = leg * 3600 / (row[0] - track[i - 1][0]) > 60
                day[1] += 0 if bad else leg
                day[2] += bad
    found = {(r.mmsi, r.day): [r.positions, pytest.approx(r.distance_nm, abs=1e-6), r.bad_legs] for r in PT.distance_sailed_daily(tables[0]).collect()}
    assert found == dict(expected)


@pytest.mark.parametrize("moment, month, day, eta", [
    ("2024-12-31 20:00:00", 1, 2, "2025-01-02 06:30:00"), ("2024-01-01 01:00:00", 12, 31, "2023-12-31 06:30:00"),
    ("2024-05-01 00:00:00", 2, 29, "2024-02-29 06:30:00"), ("2026-02-20 00:00:00", 2, 29, "2024-02-29 06:30:00"), ("2101-01-01 00:00:00", 2, 29, "2104-02-29 06:30:00"),
])
def test_year_of_an_announced_arrival(spark, moment, month, day, eta):
    row = spark.sql(f"SELECT unix_seconds(timestamp'{moment}') AS at, named_struct('eta_month', {month}, 'eta_day', {day}, 'eta_hour', 6, 'eta_minute', 30) AS eta")
    assert row.select(PT._announced_arrival(F.col("at"), F.col("eta")).cast("string")).first()[0] == eta


def test_areas_at_the_date_line_and_the_poles(spark):
    rng = random.Random(4)
    spot = lambda: (rng.choice([rng.uniform(-90, 90), rng.uniform(88, 90), -89.9]), rng.choice([rng.uniform(-180, 180), rng.uniform(179.5, 180), rng.uniform(-180, -179.5)]))
    areas = [(i, f"p{i}", *spot(), rng.choice([0.1, 5.0, 60.0, 300.0])) for i in range(40)]
    places = [(i, *spot()) for i in range(300)]
    ports = spark.createDataFrame(areas, "port_id long, port_name string, latitude double, longitude double, radius_nm double")
    found = PT.locate_in_ports(spark.createDataFrame(places, "id long, latitude double, longitude double"), ports).collect()
    inside = {i: {p for p, _, a, b, radius in areas if distance(lat, lon, a, b) <= radius} for i, lat, lon in places}
    assert {r.id: set(r.ports) for r in found} == inside and any(inside.values())


def test_forecasts_learn_only_from_the_past(spark):
    at = lambda hour: dt.datetime(2024, 5, 5, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    rows = [(1, 1, 2, at(0), at(10), 1.0), (2, 1, 2, at(0), at(10), 1.0), (3, 1, 2, at(20), at(90), 1.0), (4, 1, 2, at(24), at(99), 1.0), (5, 8, 9, at(30), at(31), 1.0)]
    schema = "mmsi long, from_port_id long, to_port_id long, departed timestamp, arrived timestamp, distance_nm double"
    forecast = PT.arrival_forecast(spark.createDataFrame(rows, schema)).collect()
    assert {r.mmsi: seconds(r.predicted_arrival) - seconds(r.departed) for r in forecast} == {4: 36_000, 5: 36_000}
    assert PT.arrival_forecast(spark.createDataFrame(rows[3:], schema)).count() == 0
