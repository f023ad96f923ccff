"""Source topics: broker records to raw lines, in batch or as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOPICS = ("ais-terrestrial", "ais-satellite", "ais-roaming")
RAW_LINE_COLUMNS = ["source_topic", "partition", "offset", "arrival_ts", "line"]

# Bytes as Latin-1 characters: runs of ASCII, the valid sequences of two to
# four bytes, or else a single byte that belongs to none.
UTF8_PARTS = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]|"
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}|[\x80-\xFF]"
)


def decoded_utf8(value: Column) -> Column:
    """Bytes as text, with U+FFFD for each byte outside a valid sequence."""
    text = value.cast("string")
    parts = F.regexp_extract_all(F.decode(value, "ISO-8859-1"), F.lit(UTF8_PARTS), F.lit(0))
    stray = lambda part: (F.length(part) == 1) & (part >= "\x80")
    mended = F.transform(parts, lambda part: F.when(stray(part), "\ufffd").otherwise(F.encode(part, "ISO-8859-1").cast("string")))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.array_join(mended, ""))


def records_to_lines(records: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Broker records (``key, value, topic, partition, offset, timestamp``) to
    raw lines: other topics and tombstones (null values) are skipped and the
    value bytes are decoded as UTF-8, each byte outside a valid sequence
    becoming U+FFFD.  Nothing else changes.  Works on batch and streaming frames."""
    kept = records.filter(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
    return kept.select(
        F.col("topic").alias("source_topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
        decoded_utf8(F.col("value")).alias("line"),
    )


def ingest_topics(records: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Batch read of the topics: one row per record coordinate (copies of a
    record, as in overlapping exports, count once)."""
    return records_to_lines(records, topics).dropDuplicates(["source_topic", "partition", "offset"])


def kafka_records(spark, bootstrap_servers: str, topics: Sequence[str] = DEFAULT_TOPICS, **options) -> DataFrame:
    """Stream of broker records from Kafka, resuming from committed offsets
    in the query checkpoint, else from the earliest offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
