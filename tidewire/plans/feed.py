"""The shared front of every job over raw lines: clean, assemble, classify."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.assemble import annotate_lines, assemble_messages
from tidewire.operators.decode import classify_messages
from tidewire.operators.lines import distinct_lines, is_blank, normalize_lines


@dataclass
class Feed:
    """Stages of raw lines, each a lazily planned DataFrame."""

    cleaned: DataFrame
    messages: DataFrame
    leftovers: DataFrame
    classified: DataFrame


def build_feed(
    raw_lines: DataFrame,
    fragment_ttl_seconds: int = 30,
    verify_checksum: bool = True,
    bucket_seconds: int = 3600,
    extra_fragment_keys: list[str] | None = None,
    keep_places: bool = False,
) -> Feed:
    """Raw lines through cleaning, reassembly and classification.

    ``verify_checksum=False`` accepts sentences whose checksum is wrong;
    ``extra_fragment_keys`` widens the reassembly key (for example with
    ``source_station``); ``keep_places`` lets messages tell where each of their
    lines was read.
    """
    cleaned = normalize_lines(distinct_lines(raw_lines))
    annotated = annotate_lines(cleaned, verify_checksum)
    messages, leftovers = assemble_messages(annotated, fragment_ttl_seconds, bucket_seconds, extra_fragment_keys, keep_places)
    return Feed(cleaned, messages, leftovers, classify_messages(messages))


def reconcile_feed(raw_lines: DataFrame, **options) -> DataFrame:
    """What became of every line received, per topic and hour of arrival.

    A line is blank, part of a decoded or of a rejected message, or a fragment
    whose message stayed incomplete.  Reading a row in which these do not add up
    to the lines received raises an error.
    """
    feed = build_feed(raw_lines, keep_places=True, **options)
    hour = F.date_trunc("hour", "arrival_ts").alias("hour_start")
    received = distinct_lines(raw_lines).groupBy("source_topic", hour).agg(
        F.count(F.lit(1)).alias("received"), F.count(F.when(is_blank(F.col("line")), 1)).alias("blank")
    )
    fate = F.when(F.col("error").isNull(), "decoded").otherwise("rejected").alias("fate")
    used = feed.classified.select("source_topic", fate, F.explode("places.arrival_ts").alias("arrival_ts"))
    lost = feed.leftovers.select("source_topic", F.lit("incomplete").alias("fate"), "arrival_ts")
    fates = ["decoded", "rejected", "incomplete"]
    counts = used.unionByName(lost).groupBy("source_topic", hour).agg(*[F.count(F.when(F.col("fate") == name, 1)).alias(name) for name in fates])
    rows = received.join(counts, ["source_topic", "hour_start"], "full").na.fill(0, ["received", "blank", *fates])
    total = sum((F.col(name) for name in fates), F.col("blank"))
    problem = F.concat(F.lit("lines unaccounted for: "), "source_topic", F.lit(" "), F.col("hour_start").cast("string"))
    checked = F.when(F.col("received") == total, F.col("received")).otherwise(F.raise_error(problem).cast("long"))
    return rows.select("source_topic", "hour_start", checked.alias("received"), "blank", *fates)
