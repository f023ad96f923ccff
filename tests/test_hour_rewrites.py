"""Merging and regrading stored hours, also when stopped halfway."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from records import code_rules, records
from tidewire.operators.quality import code_tables, grade_records
from tidewire.sources import hours, sinks


def layer(spark, root, codes, batches=3):
    """Six records in each of three hours, dealt to several batches."""
    rows = [{"mmsi": 211000001 + i, "seconds": 3600 * (i % 3) + i, "nav_status": i % 12, "latitude": 1.5, "longitude": 2.5, "sog": 1.0} for i in range(18)]
    graded = grade_records(records(spark, rows), codes)
    for batch in range(batches):
        sinks.write_hourly_parquet(graded.filter((F.col("source_offset") / 3).cast("int") % batches == batch), root, f"b{batch}")
    return graded


def stored(spark, root, graded):
    return Counter(str(row) for row in sinks.read_hourly_parquet(spark, root, graded.schema).collect())


def data_files(root):
    return {os.path.relpath(os.path.join(path, name), root) for path, _, names in os.walk(root) for name in names
            if name.startswith("part-") and not os.path.relpath(path, root).startswith("_")}


@pytest.fixture
def stopping(monkeypatch):
    """Makes the rewrite stop at its n-th move of a file."""
    move = hours.Folder.move

    def stop_at(n):
        left = [n]

        def moves(self, source, target):
            left[0] -= 1
            if left[0] == 0:
                raise KeyboardInterrupt
            move(self, source, target)

        monkeypatch.setattr(hours.Folder, "move", moves)

    yield stop_at, lambda: monkeypatch.setattr(hours.Folder, "move", move)


@pytest.mark.parametrize("stop", [None, 1, 2, 6, 11, 13, 14])
def test_merged_hours_hold_every_record_once(spark, tmp_path, stopping, stop):
    root = str(tmp_path / "bronze")
    graded = layer(spark, root, code_tables(code_rules(spark)))
    before = stored(spark, root, graded)
    if stop:
        stopping[0](stop)
        with pytest.raises(KeyboardInterrupt):
            hours.compact_hours(spark, root)
        stopping[1]()
        # A batch that arrives before the next run stays.
        late = graded.filter("source_offset = 0").withColumn("source_offset", F.lit(99).cast("long"))
        sinks.write_hourly_parquet(late, root, "late")
        before += Counter(str(row) for row in sinks.hour_partitions(late).select(*sinks.read_hourly_parquet(spark, root, graded.schema).columns).collect())
    report = hours.compact_hours(spark, root).collect()
    assert stored(spark, root, graded) == before
    assert [r.files_after for r in report] == [1, 1, 1] and sum(r.records for r in report) == sum(before.values())
    assert stop or [r.files_before for r in report] == [3, 3, 3]
    files = data_files(root)
    again = hours.compact_hours(spark, root).collect()
    assert data_files(root) == files and {r.files_before for r in again} == {1}


def test_large_hours_get_several_files(spark, tmp_path):
    root = str(tmp_path / "bronze")
    graded = layer(spark, root, code_tables(code_rules(spark)))
    before = stored(spark, root, graded)
    report = hours.compact_hours(spark, root, target_bytes=20_000).collect()
    assert stored(spark, root, graded) == before and all(1 < r.files_after <= 6 for r in report)


def test_only_hours_with_other_violations_are_rewritten(spark, tmp_path):
    root = str(tmp_path / "bronze")
    codes = code_tables(code_rules(spark))
    graded = layer(spark, root, codes)
    wanted, files = stored(spark, root, graded), data_files(root)
    # The same records in one hour, graded without code tables.
    first = sinks.hour_partitions(graded).filter("hour = '01'").drop(*sinks.HOUR_COLUMNS, "violations", "record_quality").checkpoint()
    other = str(tmp_path / "mended")
    wrong = grade_records(first, codes.limit(0)).select(*graded.columns)
    sinks.write_hourly_parquet(wrong.unionByName(sinks.hour_partitions(graded).filter("hour <> '01'").drop(*sinks.HOUR_COLUMNS)), other, "b")
    untouched = {file for file in data_files(other) if "hour=01" not in file}
    report = {r.hour: r for r in hours.regrade_hours(spark, other, codes).collect()}
    assert stored(spark, other, graded) == wanted and untouched < data_files(other)
    assert report["01"].changed > 0 == report["00"].changed and all(r.good + r.warn + r.error == r.records == 6 for r in report.values())
    assert {r.changed for r in hours.regrade_hours(spark, other, codes).collect()} == {0}
    assert {r.changed for r in hours.regrade_hours(spark, root, codes).collect()} == {0} and data_files(root) == files
