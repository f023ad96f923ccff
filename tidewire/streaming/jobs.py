"""Streaming jobs over the feed, and their replay-driven runs.

Each ``*_query`` function builds a streaming DataFrame (or a batch
function for ``foreachBatch``) from a streaming source; each ``run_*``
function replays a table through it with ``availableNow`` triggers into a
sink folder and returns the sink's contents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import ARMOR_ALPHABET
from tidewire.functions.timecols import hour_start, record_time
from tidewire.operators import curate as C
from tidewire.operators import decode as D
from tidewire.operators import quality as Q
from tidewire.operators.assemble import annotate_lines
from tidewire.operators.lines import LINE_KEY, normalize_lines
from tidewire.plans import bronze as B
from tidewire.sources import sinks as S
from tidewire.sources.days import DayTable
from tidewire.sources.topics import DEFAULT_TOPICS, records_to_lines
from tidewire.streaming.common import read_replay, run_available, run_side_by_side, scratch, stage_replay
from tidewire.streaming.stateful import (
    ALERT_COLUMNS,
    DEDUP_COLUMNS,
    assemble_fragments_stream,
    dedup_reports_stream,
    distress_alerts_stream,
    merge_static_parts_stream,
    message_facts,
    with_read_time,
)


def distinct_stream_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with ``_read_at``, the time it was read.

    Seen coordinates are forgotten a day after they were read, not by the
    lines' own times, so partitions may lie any time apart and none of their
    lines is late.
    """
    return with_read_time(lines).dropDuplicatesWithinWatermark(LINE_KEY)


def assembled_messages_stream(lines: DataFrame, ttl_seconds: int = 30) -> DataFrame:
    """Messages from a stream of raw lines; copies of a line count once."""
    return assemble_fragments_stream(annotate_lines(normalize_lines(distinct_stream_lines(lines))), ttl_seconds)


def ingest_lines_stream(records: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Raw lines from topic records, copies dropped."""
    return distinct_stream_lines(records_to_lines(records, topics)).drop("_read_at")


def _parquet_sink(stream: DataFrame, path: str, checkpoint: str):
    return run_available(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def _replay(spark: SparkSession, table: DataFrame, time_col: str, name: str, slices: int) -> tuple[str, str, str]:
    root = scratch(spark, name)
    source = stage_replay(table, time_col, slices, os.path.join(root, "source"))
    return source, os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def run_assemble_fragments(spark: SparkSession, lines: DataFrame, slices: int = 4, ttl_seconds: int = 30) -> DataFrame:
    source, sink, ckpt = _replay(spark, lines, "arrival_ts", "assemble-stream", slices)
    stream = assembled_messages_stream(read_replay(spark, source, lines.schema), ttl_seconds)
    out = stream.select(*D.MESSAGE_COORDS, "lines", F.size("lines").alias("n_lines"))
    _parquet_sink(out, sink, ckpt)
    return spark.read.parquet(sink)


def run_merge_static_parts(spark: SparkSession, reports: DataFrame, slices: int = 4, ttl_seconds: int = 300) -> DataFrame:
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "pair-stream", slices)
    merged = merge_static_parts_stream(read_replay(spark, source, reports.schema), ttl_seconds)
    _parquet_sink(merged.drop("arrival_ts"), sink, ckpt)
    return spark.read.parquet(sink)


def run_dedup_reports(spark: SparkSession, reports: DataFrame, slices: int = 4, window_seconds: int = 600) -> DataFrame:
    reports = reports.select(*DEDUP_COLUMNS)
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "dedup-stream", slices)
    _parquet_sink(dedup_reports_stream(read_replay(spark, source, reports.schema), window_seconds), sink, ckpt)
    return spark.read.parquet(sink)


def run_ingest_topics(spark: SparkSession, records: DataFrame, slices: int = 4, topics=DEFAULT_TOPICS) -> DataFrame:
    source, sink, ckpt = _replay(spark, records, "timestamp", "ingest-stream", slices)
    _parquet_sink(ingest_lines_stream(read_replay(spark, source, records.schema), topics), sink, ckpt)
    return spark.read.parquet(sink)


def gold_upsert_batch(table: DayTable, candidates_of: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function merging each micro-batch into the gold table.
    Only days that change are rewritten; a repeated batch changes nothing."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        C.enter_gold(table, candidates_of(batch), f"{batch_id:012d}")

    return merge


def run_upsert_gold(spark: SparkSession, reports: DataFrame, gold: DataFrame, code_rules: DataFrame,
                    slices: int = 4) -> DataFrame:
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "gold-stream", slices)
    stream = read_replay(spark, source, reports.schema)
    table = C.gold_table(sink, gold)
    candidates = lambda batch: C.gold_candidates(Q.grade_records(batch, Q.code_tables(code_rules)))
    run_available(stream.writeStream.foreachBatch(gold_upsert_batch(table, candidates)), ckpt)
    return table.read()


def advance_silver(records: DataFrame, code_rules: DataFrame, registry: DataFrame, destination: str, checkpoint: str,
                   brokers: str | None = None) -> None:
    """Grades, enriches and routes a stream of records, from its checkpoint up to
    all that is available now.

    Each route is a folder of its own, written exactly once by Spark's file
    sink, or a topic of its own when ``brokers`` names the servers of a Kafka
    cluster, which may see a record again after a failure.
    """
    silver = C.silver_records(records, Q.code_tables(code_rules), registry)
    if brokers:
        fields = F.struct(*[c for c in silver.columns if c != "route"])
        messages = silver.select(F.col("route").alias("topic"), F.col("mmsi").cast("string").alias("key"), F.to_json(fields).alias("value"))
        run_available(messages.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers), checkpoint)
    else:
        run_available(silver.writeStream.format("parquet").partitionBy("route").option("path", destination), checkpoint)


def run_silver(spark: SparkSession, reports: DataFrame, code_rules: DataFrame, registry: DataFrame, slices: int = 4) -> DataFrame:
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "silver-stream", slices)
    advance_silver(read_replay(spark, source, reports.schema), code_rules, registry, sink, ckpt)
    return spark.read.parquet(sink)


def station_counts_batch(table_root: str):
    """A ``foreachBatch`` function folding each micro-batch into per
    (station, hour, mmsi) row counts, one published snapshot per batch id.
    Late rows simply add to their hour's counts."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{batch_id:012d}"
        hpath = spark._jvm.org.apache.hadoop.fs.Path
        fs = hpath(table_root).getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(hpath(f"{table_root}/_SNAPSHOT_{version}")):
            return
        part = batch.select(
            F.coalesce(F.col("source_station"), F.lit("(none)")).alias("source_station"),
            hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start"),
            "mmsi",
        ).groupBy("source_station", "hour_start", "mmsi").agg(F.count(F.lit(1)).alias("records"))
        try:
            part = part.unionByName(S.read_snapshot(spark, table_root))
        except FileNotFoundError:
            pass
        merged = part.groupBy("source_station", "hour_start", "mmsi").agg(F.sum("records").alias("records"))
        S.write_snapshot(merged, table_root, version)

    return merge


def station_hourly_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source_station", "hour_start").agg(
        F.sum("records").cast("long").alias("records"), F.count("mmsi").alias("distinct_mmsi")
    )


def run_station_hourly_counts(spark: SparkSession, reports: DataFrame, slices: int = 4) -> DataFrame:
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "station-stream", slices)
    stream = read_replay(spark, source, reports.schema)
    run_available(stream.writeStream.foreachBatch(station_counts_batch(sink)), ckpt)
    return station_hourly_counts(S.read_snapshot(spark, sink))


def _bronze_outputs(messages: DataFrame) -> B.BronzeOutputs:
    """Decoded records, not graded yet, and dead letters of some messages."""
    classified = D.classify_messages(messages)
    records = B.with_asm(D.to_records(D.valid_messages(classified)))
    return B.BronzeOutputs(records.withColumn("type24_joined", F.lit(None).cast("boolean")), D.dead_letters(classified))


def bronze_stream_batch(code_rules: DataFrame, destination: str, publish_topics: bool = True, brokers: str | None = None):
    """A ``foreachBatch`` function grading each micro-batch of messages and
    fanning it out (idempotent per batch id)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = _bronze_outputs(batch)
        outputs.records = Q.grade_records(outputs.records, Q.code_tables(code_rules))
        B.fan_out(outputs, destination, publish_topics, str(batch_id), brokers)

    return write


def merged_records_batch(code_rules: DataFrame, no_messages: DataFrame, destination: str, publish_topics: bool = True,
                         brokers: str | None = None):
    """A ``foreachBatch`` function sending merged Class B static records the way
    of all others, under part A's topic (idempotent per batch id).
    ``no_messages`` is an empty table of messages; it gives the layout."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = batch.withColumn("source_topic", F.col("topic")).drop("topic")
        outputs = _bronze_outputs(no_messages)
        records = outputs.records.unionByName(merged, allowMissingColumns=True)
        outputs.records = Q.grade_records(records, Q.code_tables(code_rules))
        B.fan_out(outputs, destination, publish_topics, f"merged-{batch_id}", brokers)

    return write


def _store_messages(topic_records: DataFrame, destination: str, checkpoint: str) -> DataFrame:
    """Ingests, cleans and reassembles topic records (fragment state) up to all
    that is available now; returns the stored messages as a stream.

    Spark's file sink logs which files count, so a repeated batch is never read
    twice."""
    messages = message_facts(assembled_messages_stream(records_to_lines(topic_records)))
    path = os.path.join(destination, "messages")
    _parquet_sink(messages, path, os.path.join(checkpoint, "messages"))
    return topic_records.sparkSession.readStream.schema(messages.schema).parquet(path)


def _bronze_writers(stored: DataFrame, code_rules: DataFrame, destination: str, checkpoint: str,
                    pair_ttl_seconds: int = 300, brokers: str | None = None) -> dict:
    """Two queries over stored messages, by checkpoint: one decodes, grades and
    fans out; one pairs Class B static parts (pair state) and sends the merged
    records through the same sinks."""
    write_records = bronze_stream_batch(code_rules, destination, brokers=brokers)
    # Payloads of static data reports (type 24) start with H.
    static = _bronze_outputs(stored.filter(F.col("payload").startswith("H"))).records
    no_messages = stored.sparkSession.createDataFrame([], stored.schema)
    write_merged = merged_records_batch(code_rules, no_messages, destination, brokers=brokers)
    merges = merge_static_parts_stream(static, pair_ttl_seconds)
    return {
        os.path.join(checkpoint, "records"): stored.writeStream.foreachBatch(write_records),
        os.path.join(checkpoint, "merged"): merges.writeStream.foreachBatch(write_merged),
    }


def advance_bronze(topic_records: DataFrame, code_rules: DataFrame, destination: str, checkpoint: str,
                   pair_ttl_seconds: int = 300, brokers: str | None = None) -> None:
    """The main job over a stream of topic records, from its checkpoint up to
    all that is available now: one query stores the messages, two more read
    them side by side."""
    stored = _store_messages(topic_records, destination, checkpoint)
    run_side_by_side(_bronze_writers(stored, code_rules, destination, checkpoint, pair_ttl_seconds, brokers))


CARRIED = "latitude double, longitude double, sog double, cog double, true_heading int, nav_status int, source_station string, record_quality string, completeness double"


def _kept_for_gold(batch: DataFrame) -> DataFrame:
    """New gold rows from deduplicated records with the rest of each in ``record``."""
    rows = batch.select("*", F.from_json("record", CARRIED).alias("_r")).select("*", "_r.*")
    return C.gold_layout(rows.filter(F.col("completeness") >= C.LEAST_COMPLETE))


def advance_gold(topic_records: DataFrame, code_rules: DataFrame, destination: str, checkpoint: str,
                 brokers: str | None = None) -> DayTable:
    """The whole platform over a stream of topic records: the main job and, side
    by side with its outputs, the gold table under ``gold``, fed by the messages
    that the main job stored."""
    stored = _store_messages(topic_records, destination, checkpoint)
    writers = _bronze_writers(stored, code_rules, destination, checkpoint, brokers=brokers)
    # Repeats share their message type, which a payload's first character tells,
    # so other types can go first.
    positions = stored.filter(F.substring("payload", 1, 1).isin(*[ARMOR_ALPHABET[t] for t in C.POSITION_TYPES]))
    good = C.quality_filter(Q.grade_records(_bronze_outputs(positions).records, Q.code_tables(code_rules)))
    good = good.withColumn("completeness", C.completeness(F.col("message_id")))
    packed = good.withColumn("record", F.to_json(F.struct(*[f.split()[0] for f in CARRIED.split(", ")])))
    table = C.gold_table(os.path.join(destination, "gold"), stored.sparkSession.createDataFrame([], C.GOLD_SCHEMA))
    kept = dedup_reports_stream(packed, also=["record"])
    writers[os.path.join(checkpoint, "gold")] = kept.writeStream.foreachBatch(gold_upsert_batch(table, _kept_for_gold))
    run_side_by_side(writers)
    return table


def run_raw_to_gold(spark: SparkSession, topic_records: DataFrame, code_rules: DataFrame, slices: int = 4) -> DataFrame:
    source, sink, ckpt = _replay(spark, topic_records, "timestamp", "raw-to-gold", slices)
    return advance_gold(read_replay(spark, source, topic_records.schema), code_rules, sink, ckpt).read()


def run_bronze_stream(spark: SparkSession, topic_records: DataFrame, code_rules: DataFrame, slices: int = 4,
                      pair_ttl_seconds: int = 300) -> DataFrame:
    """The main job over a replay of topic records; returns the graded records
    it wrote, merged ones included."""
    source, sink, ckpt = _replay(spark, topic_records, "timestamp", "bronze-stream", slices)
    advance_bronze(read_replay(spark, source, topic_records.schema), code_rules, sink, ckpt, pair_ttl_seconds)
    return spark.read.parquet(os.path.join(sink, "bronze")).drop("batch", *S.HOUR_COLUMNS)


def write_alerts(path: str):
    """A ``foreachBatch`` function that stores each batch of alert updates in a
    folder of its own; a repeated batch replaces what it wrote before.

    The partitions are written as they come: merging them here would put all
    state of the stream into one task."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Each alert as its latest update left it."""
    updates = spark.read.parquet(path)
    latest = F.max_by(F.struct("last_ts", "records", "latitude", "longitude"), "records").alias("latest")
    return updates.groupBy("mmsi", "raised_ts").agg(latest).select("mmsi", "raised_ts", "latest.*")


def run_distress_alerts(spark: SparkSession, reports: DataFrame, slices: int = 4, quiet_seconds: int = 3600) -> DataFrame:
    reports = reports.select(*ALERT_COLUMNS, "message_id", "nav_status")
    source, sink, ckpt = _replay(spark, reports, "arrival_ts", "distress-stream", slices)
    stream = distress_alerts_stream(read_replay(spark, source, reports.schema), quiet_seconds)
    run_available(stream.writeStream.outputMode("update").foreachBatch(write_alerts(sink)), ckpt)
    return current_alerts(spark, sink)
