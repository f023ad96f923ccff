"""Rewriting hour folders of the bronze layer without losing a record.

New files are first written beside the layer.  Then a plan is saved that names
them and the files they replace, and only then are files moved.  A run that is
stopped at any point is finished by the next one from that plan, and batches
written in the meantime stay.  Replaced files are not deleted: they move to a
``_replaced-*`` folder, which readers of the layer do not see, for as long as
the operator wants to keep them.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators.quality import grade_records
from tidewire.sources.sinks import HOUR_COLUMNS

HOUR_TYPES = ", ".join(f"{name} string" for name in HOUR_COLUMNS)
PLAN = "_plan-"


class Folder:
    """A folder in any store that Spark can write to; paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.store = self.path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.full = self.store.makeQualified(self.path(self.root)).toString()
        self.made: set[str] = set()

    def files(self, below: str = "") -> dict[str, int]:
        """Data files and their sizes; hidden ones are left out."""
        start = self.path(f"{self.root}/{below}".rstrip("/"))
        found = {}
        if self.store.exists(start):
            statuses = self.store.listFiles(start, True)
            while statuses.hasNext():
                status = statuses.next()
                name = status.getPath().toString().removeprefix(self.full).lstrip("/")
                inner = name.removeprefix(below).lstrip("/")
                if not any(part.startswith(("_", ".")) for part in inner.split("/")):
                    found[name] = status.getLen()
        return found

    def move(self, source: str, target: str) -> None:
        """Moves a file unless an earlier run already has."""
        old, new = self.path(f"{self.root}/{source}"), self.path(f"{self.root}/{target}")
        if self.store.exists(old):
            below = target.rpartition("/")[0]
            if below not in self.made:
                self.store.mkdirs(new.getParent())
                self.made.add(below)
            if not self.store.rename(old, new):
                raise RuntimeError(f"could not move {source} to {target} in {self.root}")

    def plans(self) -> list[str]:
        names = [status.getPath().getName() for status in self.store.listStatus(self.path(self.root))]
        return sorted(name for name in names if name.startswith(PLAN))

    def save(self, name: str, text: str) -> None:
        """Writes a file that appears under its name only once it is whole."""
        draft = f".{name}-{uuid.uuid4().hex[:12]}"
        out = self.store.create(self.path(f"{self.root}/{draft}"), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        self.move(draft, name)

    def read(self, name: str) -> str:
        stream = self.store.open(self.path(f"{self.root}/{name}"))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def hour_of(file: str) -> str:
    """The hour folder that a file of the layer lies in."""
    return "/".join(file.split("/")[: len(HOUR_COLUMNS)])


def files_by_hour(folder: Folder) -> dict[str, dict[str, int]]:
    hours: dict[str, dict[str, int]] = {}
    for file, size in folder.files().items():
        hours.setdefault(hour_of(file), {})[file] = size
    return hours


def finish_rewrites(folder: Folder) -> None:
    """Carries out the saved plans; each step is skipped where it was done."""
    for plan in folder.plans():
        steps = json.loads(folder.read(plan))
        for file in steps["replaced"]:
            folder.move(file, f"{steps['aside']}/{file}")
        for file in steps["new"]:
            folder.move(file, file.split("/", 1)[1])
        folder.move(plan, f"_done-{plan.removeprefix(PLAN)}")


def replace_files(rows: DataFrame, folder: Folder, replaced: list[str]) -> None:
    """Puts ``rows``, which have the hour columns and ``batch``, in the place of
    the files ``replaced``.  Rows of one hour and batch form one file."""
    name = uuid.uuid4().hex[:12]
    parts = [*HOUR_COLUMNS, "batch"]
    rows.repartition(*parts).write.partitionBy(*parts).parquet(f"{folder.root}/_new-{name}")
    steps = {"replaced": replaced, "aside": f"_replaced-{name}", "new": sorted(folder.files(f"_new-{name}"))}
    folder.save(f"{PLAN}{name}", json.dumps(steps))
    finish_rewrites(folder)


def read_files(folder: Folder, files: list[str]) -> DataFrame:
    """Some files of the layer with all their columns and, as text, the hour."""
    spark = folder.spark
    paths = [f"{folder.root}/{file}" for file in files]
    schema = spark.read.parquet(paths[0]).schema
    fields = [field for field in schema.fields if field.name not in (*HOUR_COLUMNS, "batch")]
    full = T.StructType(fields + [T.StructField(name, T.StringType()) for name in (*HOUR_COLUMNS, "batch")])
    return spark.read.schema(full).option("basePath", folder.root).parquet(*paths)


def _hour_values(hour: str) -> tuple[str, ...]:
    return tuple(part.split("=", 1)[1] for part in hour.split("/"))


def compact_hours(spark: SparkSession, root: str, target_bytes: int = 64 << 20) -> DataFrame:
    """Merges the files of each hour into as few as ``target_bytes`` allows.

    Returns ``year, month, day, hour, records, files_before, files_after`` per
    hour folder.  Folders that hold merged files only are left as they are.
    """
    folder = Folder(spark, root)
    finish_rewrites(folder)
    before = files_by_hour(folder)
    merge = {
        hour: math.ceil(sum(files.values()) / target_bytes) for hour, files in before.items()
        if len(files) > 1 and not all("/batch=merged-" in file for file in files)
    }
    if merge:
        files = [file for hour in merge for file in before[hour]]
        wanted = spark.createDataFrame([(*_hour_values(hour), n) for hour, n in merge.items()], f"{HOUR_TYPES}, _n int")
        rows = read_files(folder, files).drop("batch").join(wanted, HOUR_COLUMNS)
        name = uuid.uuid4().hex[:8]
        slot = F.pmod(F.xxhash64("source_topic", "source_partition", "source_offset"), "_n").cast("string")
        replace_files(rows.withColumn("batch", F.concat(F.lit(f"merged-{name}-"), slot)).drop("_n"), folder, files)
    after = files_by_hour(folder)
    counts = [(*_hour_values(hour), len(before.get(hour, files)), len(files)) for hour, files in after.items()]
    counts = spark.createDataFrame(counts, f"{HOUR_TYPES}, files_before long, files_after long")
    if not after:
        return counts.withColumn("records", F.lit(0).cast("long")).select(*HOUR_COLUMNS, "records", "files_before", "files_after")
    records = read_files(folder, [file for files in after.values() for file in files]).groupBy(*HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    return records.join(counts, HOUR_COLUMNS).select(*HOUR_COLUMNS, "records", "files_before", "files_after")


def regrade_hours(spark: SparkSession, root: str, codes: DataFrame) -> DataFrame:
    """Grades all stored records with today's code tables, and rewrites the hours
    in which the violations of a record change.

    Returns ``year, month, day, hour, records, changed, good, warn, error`` per
    hour folder, the grades as stored afterwards.
    """
    folder = Folder(spark, root)
    finish_rewrites(folder)
    hours = files_by_hour(folder)
    if not hours:
        return spark.createDataFrame([], f"{HOUR_TYPES}, records long, changed long, good long, warn long, error long")
    files = [file for found in hours.values() for file in found]
    stored = read_files(folder, files).withColumnRenamed("violations", "_before")
    graded = grade_records(stored.drop("record_quality"), codes)
    is_changed = ~F.col("violations").eqNullSafe(F.col("_before"))
    grades = [F.count(F.when(F.col("record_quality") == name.upper(), 1)).alias(name) for name in ("good", "warn", "error")]
    counts = graded.groupBy(*HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("records"), F.count(F.when(is_changed, 1)).alias("changed"), *grades)
    # The comparison must be kept: after the rewrite it would find no change.
    counts = counts.checkpoint()
    changed = [tuple(row) for row in counts.filter("changed > 0").select(*HOUR_COLUMNS).toLocalIterator()]
    if changed:
        touched = {"/".join(f"{name}={value}" for name, value in zip(HOUR_COLUMNS, values)) for values in changed}
        replaced = [file for file in files if hour_of(file) in touched]
        again = grade_records(read_files(folder, replaced).drop("violations", "record_quality"), codes)
        columns = read_files(folder, replaced).columns
        replace_files(again.select(*columns), folder, replaced)
    return counts
