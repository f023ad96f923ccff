"""The gold table kept by day: its changes, earlier versions and repeats."""

import os

import pytest

from tidewire.operators import curate as C
from tidewire.plans import jobs
from tidewire.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.select(*C.GOLD_COLUMNS).collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_lead_to_the_merged_table(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    root = str(tmp_path / "gold")
    changes = sorted(jobs.gold_change_feed(spark, folder, root).collect(), key=lambda r: r.batch_day)
    start = read_table(spark, folder, "gold_positions")
    table = C.gold_table(root, start)
    current = {(r.mmsi, r.event_ts): r for r in table.read("0-start").select(*C.GOLD_COLUMNS).collect()}
    assert set(current) == {(r.mmsi, r.event_ts) for r in start.collect()}
    for r in changes:
        key = r.mmsi, r.event_ts
        assert r.change == ("update" if key in current else "insert")
        current[key] = type(r)(*r[2:])
    expected = _rows(jobs.upsert_gold(spark, folder))
    assert _rows(table.read()) == expected
    assert sorted(tuple(map(str, r)) for r in current.values()) == sorted(tuple(map(str, r)) for r in table.read().select(*C.GOLD_COLUMNS).collect())
    assert len(changes) == len({(r.batch_day, r.mmsi, r.event_ts) for r in changes}) > 0
    # A repeat finds every batch published and changes nothing.
    versions = table.versions()
    assert jobs.gold_change_feed(spark, folder, root).count() == len(changes)
    assert table.versions() == versions and _rows(table.read()) == expected


def test_only_changed_days_are_rewritten(spark, tmp_path):
    make = lambda *rows: spark.createDataFrame(list(rows), "mmsi long, event string, updated string").selectExpr(
        "mmsi", "timestamp(event) event_ts", "1 message_id", "1D latitude", "2D longitude", "0D sog", "0D cog", "int(null) true_heading",
        "int(null) nav_status", "'t' source_topic", "string(null) source_station", "'GOOD' record_quality", "1D completeness",
        "timestamp(updated) updated_at", "0 source_partition", "mmsi source_offset",
    )
    start = make((1, "2024-05-01", "2024-05-03"), (2, "2024-05-02", "2024-05-02"))
    table = C.gold_table(str(tmp_path / "gold"), start.select(*C.GOLD_COLUMNS))
    # The row for vessel 1 is older than the table's, so its day stays as it is.
    C.enter_gold(table, make((1, "2024-05-01", "2024-05-02"), (2, "2024-05-02", "2024-05-02"), (3, "2024-05-04", "2024-05-04")), "1")
    assert {str(r.day): r.version for r in table._index().collect()} == {"2024-05-01": "0-start", "2024-05-02": "1", "2024-05-04": "1"}
    assert sorted((r.mmsi, r.change) for r in table.changes().collect()) == [(2, "update"), (3, "insert")]
    assert table.read("0-start").count() == 2 and table.read().count() == 3
