"""Pairing of Class B static data parts A and B (message type 24).

Rule, per MMSI (null counts as 0) in arrival order: parts held for the key
are forgotten when its last part arrived ``ttl_seconds`` or more earlier; an
arriving part replaces the held part of its side (part 0 is A, any other
number is B); when both sides are held a pair is emitted and both are
consumed.  So ``A B A B`` gives two pairs, ``A B B`` one and ``A A B`` one.

Batch form.  A row is *linked* to the previous row of its key when the
sides differ and the gap is below the TTL.  Every unlinked row starts a
*run*; inside a run the sides alternate, and the rows at odd offsets
(1, 3, ...) complete a pair with the row just before them.  Two ordered
scans (``scan.py``) compute this without sending a hot MMSI to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.operators.scan import ordered_scan, time_bucket

RECORD_ORDER = ["arrival_ts", "source_topic", "source_partition", "source_offset"]
COORDS = ["source_topic", "source_partition", "source_offset"]
# Fields a merged record takes from its parts.
PART_FIELDS = [
    "source_topic",
    "source_partition",
    "source_offset",
    "mmsi",
    "repeat_indicator",
    "vessel_name",
    "source_station",
    "received_timestamp",
    "ship_type",
    "call_sign",
    "vendor_id",
    "dimension_to_bow",
    "dimension_to_stern",
    "dimension_to_port",
    "dimension_to_starboard",
]


def static_part_runs(records: DataFrame, ttl_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Type 24 parts with their run position and neighbours.

    Adds ``_key`` (MMSI, null as 0), ``_side``, ``_run_pos`` (offset in the
    run), ``_prev`` (the previous part's fields), ``_next_t`` and
    ``_next_linked`` (whether the next part continues the run).
    """
    parts = records.filter((F.col("message_id") == 24) & F.col("part_number").isNotNull())
    parts = parts.withColumns(
        {
            "_key": F.coalesce(F.col("mmsi"), F.lit(0).cast("long")),
            "_side": F.when(F.col("part_number") == 0, "A").otherwise("B"),
            "_t": F.unix_micros("arrival_ts"),
            "_bucket": time_bucket(F.col("arrival_ts"), bucket_seconds),
        }
    )
    ttl = ttl_seconds * 1_000_000
    parts = ordered_scan(
        parts,
        ["_key"],
        RECORD_ORDER,
        "_bucket",
        previous={"_prev_t": F.col("_t"), "_prev_side": F.col("_side"), "_prev": F.struct(*PART_FIELDS)},
        following={"_next_t": F.col("_t"), "_next_side": F.col("_side")},
        running_sum={"_n": F.lit(1)},
    ).withColumn("_pos", F.col("_n") - 1)
    linked = F.col("_prev_t").isNotNull() & (F.col("_prev_side") != F.col("_side")) & (
        F.col("_t") - F.col("_prev_t") < ttl
    )
    next_linked = F.col("_next_t").isNotNull() & (F.col("_next_side") != F.col("_side")) & (
        F.col("_next_t") - F.col("_t") < ttl
    )
    parts = parts.withColumns({"_linked": linked, "_next_linked": next_linked})
    parts = ordered_scan(
        parts, ["_key"], RECORD_ORDER, "_bucket", running_max={"_run_start": F.when(~F.col("_linked"), F.col("_pos"))}
    )
    return parts.withColumn("_run_pos", F.col("_pos") - F.col("_run_start"))


def _completes_pair() -> F.Column:
    return (F.col("_run_pos") % 2) == 1


def pair_static_parts(runs: DataFrame) -> DataFrame:
    """One row per pair, keyed by the completing row, with both parts' coordinates."""
    pairs = runs.filter(_completes_pair())
    this_a = F.col("_side") == "A"
    prev = F.col("_prev")
    return pairs.select(
        *COORDS,
        F.col("_key").alias("mmsi"),
        F.when(this_a, F.col("source_topic")).otherwise(prev["source_topic"]).alias("a_topic"),
        F.when(this_a, F.col("source_partition")).otherwise(prev["source_partition"]).alias("a_partition"),
        F.when(this_a, F.col("source_offset")).otherwise(prev["source_offset"]).alias("a_offset"),
        F.when(this_a, prev["source_topic"]).otherwise(F.col("source_topic")).alias("b_topic"),
        F.when(this_a, prev["source_partition"]).otherwise(F.col("source_partition")).alias("b_partition"),
        F.when(this_a, prev["source_offset"]).otherwise(F.col("source_offset")).alias("b_offset"),
    )


def merged_columns(a: Column, b: Column) -> list[Column]:
    """The columns of a combined record, from the ``PART_FIELDS`` of its parts."""
    return [
        a["source_topic"].alias("topic"),
        F.lit(24).alias("message_id"),
        F.lit(True).alias("type24_joined"),
        F.lit(None).cast("int").alias("part_number"),
        a["mmsi"].alias("mmsi"),
        a["repeat_indicator"].alias("repeat_indicator"),
        a["vessel_name"].alias("vessel_name"),
        F.coalesce(a["source_station"], b["source_station"]).alias("source_station"),
        F.coalesce(a["received_timestamp"], b["received_timestamp"]).alias("received_timestamp"),
        b["ship_type"].alias("ship_type"),
        b["call_sign"].alias("call_sign"),
        b["vendor_id"].alias("vendor_id"),
        b["dimension_to_bow"].alias("dimension_to_bow"),
        b["dimension_to_stern"].alias("dimension_to_stern"),
        b["dimension_to_port"].alias("dimension_to_port"),
        b["dimension_to_starboard"].alias("dimension_to_starboard"),
    ]


def merge_static_parts(runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One combined record per pair: identity from A, dimensions and type from B.

    ``keep`` names more columns to take from the row that completes the pair."""
    pairs = runs.filter(_completes_pair())
    this = F.struct(*PART_FIELDS)
    a = F.when(F.col("_side") == "A", this).otherwise(F.col("_prev"))
    b = F.when(F.col("_side") == "A", F.col("_prev")).otherwise(this)
    pairs = pairs.withColumns({"_a": a, "_b": b})
    return pairs.select(*COORDS, *keep, *merged_columns(F.col("_a"), F.col("_b")))


def unpaired_static_parts(runs: DataFrame, ttl_seconds: int = 300) -> DataFrame:
    """Parts that never join a pair, with why: replaced, expired or open."""
    held_at_end = ((F.col("_run_pos") % 2) == 0) & ~F.col("_next_linked")
    reason = (
        F.when(F.col("_next_t").isNull(), "open")
        .when(F.col("_next_t") - F.col("_t") >= ttl_seconds * 1_000_000, "expired")
        .otherwise("replaced")
    )
    return runs.filter(held_at_end).select(
        *COORDS, F.col("_key").alias("mmsi"), F.col("_side").alias("side"), reason.alias("reason")
    )
