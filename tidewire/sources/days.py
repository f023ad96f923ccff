"""Tables kept by day, of which a batch rewrites only the days that it changes.

Each batch writes its days into a new folder and then publishes, as a snapshot
of ``sinks.py``, a small index: one row per day with the folder that holds it.
Earlier versions stay readable, and a batch whose version is published already is not
applied again.  Rows carry ``change``: what the batch that wrote their file did to
them ('insert', 'update'), null where it only copied them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import materialize
from tidewire.sources import sinks as S

# Sorts before any date or batch number.
START = "0-start"


def _write_days(rows: DataFrame, root: str, version: str) -> DataFrame:
    """Writes ``rows`` by their ``day``; returns the index rows of these days."""
    folder = f"{root}/data/{version}-{uuid.uuid4().hex[:12]}"
    rows.repartitionByRange("day", *rows.columns[:2]).write.partitionBy("day").parquet(folder)
    days = rows.sparkSession.read.schema(rows.schema).parquet(folder).select("day").distinct()
    return days.withColumns({"version": F.lit(version), "folder": F.concat(F.lit(f"{folder}/day="), F.col("day").cast("string"))})


def _read_folders(spark: SparkSession, index: DataFrame, schema) -> DataFrame:
    # One folder a day, so this list stays short.
    folders = [r.folder for r in index.select("folder").distinct().collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class DayTable:
    """A table under ``root`` whose rows have the columns of ``start``, the rows
    it begins with; ``time`` names the timestamp that tells a row's day."""

    def __init__(self, root: str, start: DataFrame, time: str):
        self.root, self.time = root.rstrip("/"), time
        self.spark = start.sparkSession
        self.columns = start.columns
        stored = start.withColumn("change", F.lit(None).cast("string"))
        self.schema = stored.schema
        if START not in self.versions():
            self._publish(_write_days(self._with_day(stored), self.root, START), START)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.to_date(self.time))

    def _publish(self, index: DataFrame, version: str) -> None:
        S.write_snapshot(index.coalesce(1), self.root, version)

    def versions(self) -> list[str]:
        return sorted(S.published_snapshots(self.spark, self.root))

    def _index(self, version: str | None = None) -> DataFrame:
        published = S.published_snapshots(self.spark, self.root)
        return self.spark.read.parquet(published[version or max(published)])

    def read(self, version: str | None = None) -> DataFrame:
        """The table as it is now, or as a version left it."""
        return _read_folders(self.spark, self._index(version), self.schema).select(*self.columns)

    def apply(self, batch: DataFrame, version: str, changes_of: Callable[[DataFrame, DataFrame], DataFrame], keys: list[str]) -> None:
        """Merges a batch in.  ``changes_of(current, batch)`` returns the new rows
        that win, with ``change``; ``current`` holds the days of the batch."""
        if version in self.versions():
            return
        index = self._index()
        batch = materialize(batch)
        current = _read_folders(self.spark, index.join(self._with_day(batch).select("day").distinct(), "day", "left_semi"), self.schema)
        changes = materialize(self._with_day(changes_of(current.select(*self.columns), batch)))
        days = changes.select("day").distinct()
        before = self._with_day(_read_folders(self.spark, index.join(days, "day", "left_semi"), self.schema))
        won = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        kept = before.join(won, same, "left_anti").withColumn("change", F.lit(None).cast("string"))
        written = _write_days(kept.unionByName(changes), self.root, version)
        self._publish(index.join(days, "day", "left_anti").unionByName(written), version)

    def changes(self) -> DataFrame:
        """Every change since the start, with the ``version`` that made it."""
        published = S.published_snapshots(self.spark, self.root)
        index = self.spark.read.parquet(*published.values()).filter(F.col("version") != START)
        rows = _read_folders(self.spark, index, self.schema).filter("change IS NOT NULL")
        version = F.regexp_extract(F.input_file_name(), r"/data/(.+)-[0-9a-f]{12}/day=[^/]*/[^/]*$", 1)
        return rows.withColumn("version", version)
