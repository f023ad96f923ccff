"""Anchorages against plain clustering of every pair of positions."""

import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import distance, seconds
from tidewire.operators import analytics as A
from tidewire.operators.anchorages import discover_anchorages
from tidewire.operators.quality import code_tables, grade_records
from tidewire.sources.tables import read_table

SCHEMA = "mmsi long, _event long, latitude double, longitude double, nav_status int, arrival_ts timestamp, source_topic string, source_partition int, source_offset long"
PORTS = "port_id long, port_name string, latitude double, longitude double, radius_nm double"


def expected(positions, ports):
    latest = {}
    for r in sorted(positions.collect(), key=lambda r: (r.arrival_ts, r.source_topic, r.source_partition, r.source_offset)):
        if r.mmsi is not None:
            latest[r.mmsi, r._event] = r
    still = sorted((e, m, r.latitude, r.longitude) for (m, e), r in latest.items() if r.nav_status in (1, 5))
    # Places far apart in latitude are skipped before measuring.
    near = lambda p: [q for q in still if abs(p[2] - q[2]) < 0.04 and distance(p[2], p[3], q[2], q[3]) <= 2]
    around = {p: near(p) for p in still}
    areas, rows, left = ports.collect(), [], {p for p in still if len(around[p]) >= 4}
    dense = set(left)
    while left:
        group, ahead = set(), [min(left)]
        while ahead:
            p = ahead.pop()
            if p not in group:
                group.add(p)
                ahead += [q for q in around[p] if q in dense]
        left -= group
        e, m, lat, lon = min(group)
        in_port = any(distance(p[2], p[3], a.latitude, a.longitude) <= a.radius_nm for p in group for a in areas)
        rows.append((m, e, lat, lon, len(group), len({p[1] for p in group}), in_port))
    return sorted(rows)


def found(positions, ports):
    return sorted((r[0], seconds(r[1]), *r[2:]) for r in discover_anchorages(positions, ports).collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    codes = code_tables(read_table(spark, folder, "code_rules"))
    positions = A.position_rows(grade_records(read_table(spark, folder, "decoded_reports"), codes)).cache()
    ports = read_table(spark, folder, "port_areas")
    assert found(positions, ports) == expected(positions, ports)


def test_borders_date_line_and_pole(spark):
    """Scattered places, crowds just within and just out of reach, across the
    date line and around the pole."""
    rng = random.Random(5)
    places = [(rng.uniform(0, 0.5), rng.uniform(179.7, 180.3)) for _ in range(400)]
    places += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for start, gap in ((10.0, 1.99), (20.0, 2.01), (30.0, 2.3)):
        for side in (0, gap / 60):
            places += [(start + side + (rng.uniform(-1, 0) if side == 0 else rng.uniform(0, 1)) * 0.003, 5.0) for _ in range(40)]
            places += [(start + side, 5.0)]
    rows = [(i % 17, i, lat, lon if lon <= 180 else lon - 360, 1 + 4 * (i % 2), None, "t", 0, i) for i, (lat, lon) in enumerate(places)]
    positions = spark.createDataFrame(rows, SCHEMA).withColumn("arrival_ts", F.timestamp_seconds("_event"))
    ports = spark.createDataFrame([(1, "north", 10.0, 5.0, 0.5)], PORTS)
    result = found(positions, ports)
    assert result == expected(positions, ports)
    assert sum(r[6] for r in result) == 1
    assert found(positions.limit(0), ports) == []
