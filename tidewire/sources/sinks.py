"""Writers for graded records, dead letters and snapshots of curated tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.timecols import partition_values, record_time

# Record columns never published on the JSON topic.
JSON_EXCLUDED = {"source_partition", "source_offset", "arrival_ts"}
HOUR_COLUMNS = ["year", "month", "day", "hour"]


def camel(name: str) -> str:
    if name == "utc_second":
        return "timestamp"
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def json_records(graded: DataFrame) -> DataFrame:
    """Keyed JSON for the ingest topic: key is the MMSI text, null fields are
    left out, field names are lower camel case."""
    fields = [c for c in graded.columns if c not in JSON_EXCLUDED and c not in ("violations", "record_quality")]
    value = F.struct(
        *[F.col(c).alias(camel(c)) for c in fields],
        F.col("record_quality").alias("recordQuality"),
        F.col("violations").alias("violations"),
    )
    return graded.select(
        "source_topic",
        "source_partition",
        "source_offset",
        F.col("mmsi").cast("string").alias("key"),
        F.to_json(value).alias("value"),
    )


def dead_letter_json(letters: DataFrame) -> DataFrame:
    """Unkeyed JSON for the dead-letter topic: ts, topic, error and lines."""
    value = F.to_json(F.struct("ts", "topic", "error", "lines"), {"ignoreNullFields": "false"})
    return letters.select("source_topic", "partition", "offset", F.lit(None).cast("string").alias("key"), value.alias("value"))


def hour_partitions(records: DataFrame) -> DataFrame:
    """Add the UTC year, month, day and hour folder values of each record."""
    return records.withColumns(partition_values(record_time(F.col("received_timestamp"), F.col("arrival_ts"))))


def _record_time() -> Column:
    return record_time(F.col("received_timestamp"), F.col("arrival_ts"))


def batch_name(records: DataFrame) -> str:
    """A name for a set of records that depends on their source coordinates
    only: a repeated run over the same input gets the same name."""
    place = F.xxhash64("source_topic", "source_partition", "source_offset").cast("decimal(38,0)")
    rows, total = records.agg(F.count(F.lit(1)), F.sum(place)).first()
    return f"{rows}x{int(total or 0) % (1 << 64):016x}"


def write_hourly_parquet(records: DataFrame, destination: str, batch: str | None = None,
                         max_records_per_file: int = 5_000_000) -> None:
    """Snappy Parquet under ``year=/month=/day=/hour=/batch=`` folders.

    ``batch`` names the input (by default ``batch_name``).  Only folders of
    the same batch are replaced, so a repeated run never duplicates rows and
    other batches written to the same destination stay.

    Rows are range-partitioned on the record time: each task holds a
    contiguous stretch of time and so writes files for few hours, while the
    sampled range boundaries split a busy hour over several tasks (a hash
    shuffle by hour would send a whole hour to one task).  Files are capped
    at ``max_records_per_file`` rows.
    """
    batch = batch_name(records) if batch is None else batch
    parts = [*HOUR_COLUMNS, "batch"]
    rows = hour_partitions(records).withColumn("batch", F.lit(str(batch)))
    spread = rows.repartitionByRange(_record_time()).sortWithinPartitions(*parts)
    writer = spread.write.option("compression", "snappy").option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*parts).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(destination)


def read_hourly_parquet(spark: SparkSession, destination: str, schema) -> DataFrame:
    """Read back hourly Parquet with partition values as zero-padded strings."""
    full = T.StructType(list(schema.fields))  # ``add`` changes a schema in place
    for c in HOUR_COLUMNS:
        if c not in full.fieldNames():
            full = full.add(c, "string")
    return spark.read.schema(full).parquet(destination).drop("batch")


def write_snapshot(df: DataFrame, table_root: str, version: str) -> str:
    """Write ``df`` as a new snapshot folder, then publish it.

    A snapshot is published by a new pointer file ``_SNAPSHOT_<version>``
    created (write to a temporary name, then rename) only after its data
    is complete.  Readers take the greatest published version, so the
    previous snapshot stays readable until then and nothing is overwritten.
    ``version`` must sort after earlier versions (for example a UTC time).
    """
    spark = df.sparkSession
    root = table_root.rstrip("/")
    # A folder of its own for every attempt: what a crashed one left behind
    # neither stops this one nor shows up later.
    path = f"{root}/snapshot={version}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    pointer = hpath(f"{root}/_SNAPSHOT_{version}")
    tmp = hpath(f"{root}/._SNAPSHOT_{version}-{uuid.uuid4().hex[:12]}.tmp")
    fs = pointer.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(tmp, False)
    out.write(bytearray(path.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, pointer):
        raise RuntimeError(f"could not publish snapshot {version} of {root}")
    return path


def published_snapshots(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The folder of each published version of a table written by ``write_snapshot``."""
    root = table_root.rstrip("/")
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    fs = hpath(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath(root)):
        return {}
    found = {}
    for status in fs.listStatus(hpath(root)):
        name = status.getPath().getName()
        if name.startswith("_SNAPSHOT_"):
            stream = fs.open(status.getPath())
            try:
                found[name.removeprefix("_SNAPSHOT_")] = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
    return found


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest published snapshot of a table written by ``write_snapshot``."""
    root = table_root.rstrip("/")
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    fs = hpath(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath(root)):
        raise FileNotFoundError(f"no table under {root}")
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath(root)))
    pointers = [n for n in names if n.startswith("_SNAPSHOT_")]
    if not pointers:
        raise FileNotFoundError(f"no published snapshot under {root}")
    stream = fs.open(hpath(f"{root}/{pointers[-1]}"))
    try:
        path = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return spark.read.parquet(path)


def publish_json(messages: DataFrame, path: str) -> DataFrame:
    """Write topic messages as JSON lines into a new folder and return them
    read back."""
    messages.write.mode("error").json(path)
    return messages.sparkSession.read.schema(messages.schema).json(path)
