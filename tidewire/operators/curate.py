"""Curation of graded records: routing, enrichment, filtering, dedup, gold.

These stages take records in the decoded-record layout (``source_topic``,
``source_partition``, ``source_offset``, ``arrival_ts``, ``message_id``,
``mmsi``, the typed fields, ``received_timestamp`` ...).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import jtrim
from tidewire.functions.timecols import event_seconds, record_time
from tidewire.operators.quality import grade_records
from tidewire.sources.days import DayTable

COORDS = ["source_topic", "source_partition", "source_offset"]
RECORD_ORDER = ["arrival_ts", "source_topic", "source_partition", "source_offset"]
POSITION_TYPES = [1, 2, 3, 18, 19, 27]


def route(message_id: Column) -> Column:
    """Downstream topic of a record by message type."""
    return (
        F.when(message_id.isin(1, 2, 3), "ais.type1")
        .when(message_id == 5, "ais.type5")
        .when(message_id.isin(18, 19), "ais.type18")
        .when(message_id == 24, "ais.type24")
        .when(message_id == 27, "ais.type27")
        .otherwise("ais.router.dlq")
    )


def route_by_type(records: DataFrame) -> DataFrame:
    return records.withColumn("route", route(F.col("message_id")))


def with_registry_entry(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``_e``, the registry entry valid at each record's time (left join).

    Entries match on MMSI with ``valid_from <= t < valid_to`` (open when
    ``valid_to`` is null); the latest ``valid_from`` wins, then the smallest
    registration id.  The registry is first folded to one row per MMSI with
    its entries as an array, so records join it once on MMSI and pick their entry without another shuffle.
    """
    entry = F.struct(
        F.col("valid_from"),
        (-F.col("registration_id")).alias("neg_id"),
        F.col("registration_id"),
        jtrim(F.col("vessel_name")).alias("registered_name"),
        F.col("imo"),
        F.col("call_sign"),
        F.col("flag_state"),
        F.col("ship_type"),
        F.col("length_m"),
        F.col("beam_m"),
        F.col("owner_name"),
        F.col("valid_to"),
    )
    by_mmsi = (
        registry.filter(F.col("mmsi").isNotNull())
        .groupBy(F.col("mmsi").alias("_r_mmsi"))
        .agg(F.collect_list(entry).alias("_entries"))
    )
    rec = records.withColumn("_t", record_time(F.col("received_timestamp"), F.col("arrival_ts")))
    joined = rec.join(by_mmsi, rec["mmsi"] == by_mmsi["_r_mmsi"], "left")
    valid = F.filter(
        "_entries", lambda e: (e["valid_from"] <= F.col("_t")) & (e["valid_to"].isNull() | (F.col("_t") < e["valid_to"]))
    )
    return joined.withColumn("_e", F.array_max(valid)).drop("_t", "_r_mmsi", "_entries")


def enrich_vessels(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Each record's coordinates with its vessel's registered attributes."""
    e = F.col("_e")
    return with_registry_entry(records, registry).select(
        *COORDS,
        "mmsi",
        *[e[c].alias(c) for c in ["registration_id", "registered_name", "imo", "call_sign", "flag_state",
                                   "ship_type", "length_m", "beam_m", "owner_name"]],
    )


def silver_records(records: DataFrame, codes: DataFrame, registry: DataFrame) -> DataFrame:
    """Records with their grade, route and register entry; also for streams."""
    added = ["registration_id", "registered_name", "flag_state", "length_m", "owner_name"]
    routed = with_registry_entry(route_by_type(grade_records(records, codes)), registry)
    return routed.withColumns({c: F.col("_e")[c] for c in added}).drop("_e")


def quality_filter(graded: DataFrame) -> DataFrame:
    """Records fit for curation: not ERROR and no speed violation."""
    return graded.filter((F.col("record_quality") != "ERROR") & ~F.array_contains("violations", "SOG_RANGE"))


# Fields scored for completeness, per message type (decode layout columns).
CLASS_A = ["nav_status", "rate_of_turn_raw", "sog", "position_accuracy", "longitude", "latitude", "cog",
           "true_heading", "utc_second", "maneuver_indicator", "raim_flag"]
STATIC_VOYAGE = ["imo_number", "call_sign", "vessel_name", "ship_type", "dimension_to_bow", "dimension_to_stern",
                 "dimension_to_port", "dimension_to_starboard", "position_fix_type", "eta_month", "eta_day",
                 "eta_hour", "eta_minute", "draught", "destination", "dte_flag"]
CLASS_B = ["sog", "position_accuracy", "longitude", "latitude", "cog", "true_heading", "utc_second", "cs_unit",
           "display_flag", "dsc_flag", "band_flag", "message22_flag", "assigned_mode", "raim_flag"]
CLASS_B_EXTENDED = ["sog", "position_accuracy", "longitude", "latitude", "cog", "true_heading", "vessel_name",
                    "ship_type"]
NAV_AID = ["type_of_aids_to_nav", "vessel_name", "position_accuracy", "longitude", "latitude", "off_position"]
STATIC_PART_B = ["ship_type", "vendor_id", "call_sign", "dimension_to_bow", "dimension_to_stern",
                 "dimension_to_port", "dimension_to_starboard"]
LONG_RANGE = ["position_accuracy", "raim_flag", "nav_status", "longitude", "latitude", "sog", "cog",
              "gnss_position_status"]
COMPLETENESS_FIELDS = {
    (1, 2, 3): CLASS_A,
    (4,): ["longitude", "latitude"],
    (5,): STATIC_VOYAGE,
    (6, 8): ["asm_dac", "asm_fid", "binary_data"],
    (9,): ["sog", "cog", "longitude", "latitude"],
    (12, 14): ["safety_text"],
    (17,): ["longitude", "latitude"],
    (18,): CLASS_B,
    (19,): CLASS_B_EXTENDED,
    (21,): NAV_AID,
    (27,): LONG_RANGE,
}


def _share(fields: list[str]) -> Column:
    present = sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))
    return present / F.lit(float(len(fields)))


def completeness(message_id: Column) -> Column:
    """Share of the message type's fields that are not null (NaN counts)."""
    expr = F.when(
        message_id == 24,
        F.when(F.col("part_number") == 0, _share(["vessel_name"])).otherwise(_share(STATIC_PART_B)),
    )
    for types, fields in COMPLETENESS_FIELDS.items():
        expr = expr.when(message_id.isin(*types), _share(fields))
    return expr.otherwise(F.lit(1.0))


LEAST_COMPLETE = 0.7


def completeness_score(records: DataFrame, threshold: float = LEAST_COMPLETE) -> DataFrame:
    scored = records.withColumn("completeness", completeness(F.col("message_id")))
    return scored.filter(F.col("completeness") >= threshold)


def _dedup_batches(window_micros: int):
    """Greedy keep rule over rows sorted by (group, arrival order).

    State (the current group and its last kept arrival) is carried across
    Arrow batches, so a group of any size streams through in O(1) memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        last_kept = 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf["mmsi"].tolist(), pdf["message_id"].tolist(), pdf["_event"].tolist()))
            times = pdf["_t"].to_numpy(dtype=np.int64)
            keep = np.zeros(len(pdf), dtype=bool)
            for i, key in enumerate(keys):
                t = int(times[i])
                if key != group:
                    group, last_kept, keep[i] = key, t, True
                elif t - last_kept >= window_micros:
                    last_kept, keep[i] = t, True
            yield pdf.loc[keep].drop(columns=["_event", "_t"])

    return run


def dedup_reports(records: DataFrame, window_seconds: int = 600) -> DataFrame:
    """One record per (MMSI, message type, event second) per arrival window.

    In arrival order a row is kept unless a kept row of its group arrived
    less than ``window_seconds`` before it.  Most groups (the receptions of
    one report) span less than the window, and keep exactly their first
    row: that is a hash aggregation.  Only groups spanning the window or
    more are shuffled by group, sorted, and passed through the keep rule in
    one streaming pass with constant state.
    """
    cols = [*COORDS, "arrival_ts", "message_id", "mmsi", "received_timestamp"]
    group = ["mmsi", "message_id", "_event"]
    rows = records.filter(F.col("mmsi").isNotNull()).select(*cols).withColumns(
        {
            "_event": event_seconds(F.col("received_timestamp"), F.col("arrival_ts")),
            "_t": F.unix_micros("arrival_ts"),
        }
    )
    if window_seconds <= 0:
        return rows.select(*cols)
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    stats = rows.groupBy(*group).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_first"),
        (F.max("_t") - F.min("_t")).alias("_span"),
    )
    short = stats.filter(F.col("_span") < window_seconds * 1_000_000).select(
        *[F.col("_first")[c].alias(c) for c in cols]
    )
    long_groups = stats.filter(F.col("_span") >= window_seconds * 1_000_000).select(*group)
    spread = rows.join(long_groups, group, "left_semi")
    spread = spread.repartition(*group).sortWithinPartitions(*group, *RECORD_ORDER)
    kept = spread.mapInPandas(_dedup_batches(window_seconds * 1_000_000), spread.drop("_event", "_t").schema)
    return short.unionByName(kept)


GOLD_COLUMNS = ["mmsi", "event_ts", "message_id", "latitude", "longitude", "sog", "cog", "true_heading",
                "nav_status", "source_topic", "source_station", "record_quality", "completeness", "updated_at"]
GOLD_SCHEMA = (
    "mmsi long, event_ts timestamp, message_id int, latitude double, longitude double, sog double, cog double, true_heading int, "
    "nav_status int, source_topic string, source_station string, record_quality string, completeness double, updated_at timestamp"
)


def gold_candidates(graded: DataFrame) -> DataFrame:
    """Quality-filtered, complete position reports in the gold layout, with
    their coordinates kept for tie-breaking."""
    return gold_layout(completeness_score(quality_filter(graded)))


def gold_layout(kept: DataFrame) -> DataFrame:
    """The position reports among scored records, in the gold layout."""
    pos = kept.filter(
        F.col("message_id").isin(*POSITION_TYPES) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return pos.select(
        F.col("mmsi"),
        F.timestamp_seconds(event_seconds(F.col("received_timestamp"), F.col("arrival_ts"))).alias("event_ts"),
        *[c for c in GOLD_COLUMNS[2:12]],
        "completeness",
        F.col("arrival_ts").alias("updated_at"),
        F.col("source_partition"),
        F.col("source_offset"),
    )


def upsert_gold(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge new rows into the gold table: per (mmsi, event_ts) the latest
    ``updated_at`` wins; ties prefer new rows, then the largest coordinates.

    A hash aggregation with map-side partial merging, so a hot key is
    reduced before the shuffle.
    """
    old = current.select(*GOLD_COLUMNS).withColumns(
        {"_new": F.lit(0), "source_partition": F.lit(None).cast("int"), "source_offset": F.lit(None).cast("long")}
    )
    new = candidates.select(*GOLD_COLUMNS, "source_partition", "source_offset").withColumn("_new", F.lit(1))
    both = old.unionByName(new)
    rank = F.struct("updated_at", "_new", "source_topic", "source_partition", "source_offset")
    winner = both.groupBy("mmsi", "event_ts").agg(F.max_by(F.struct(*GOLD_COLUMNS[2:]), rank).alias("_w"))
    return winner.select("mmsi", "event_ts", *[F.col("_w")[c].alias(c) for c in GOLD_COLUMNS[2:]])


def gold_changes(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """The new rows that win by the rule of ``upsert_gold``, with ``change``:
    'insert' where the table had no row for the key, else 'update'.
    ``current`` has one row per key."""
    best = upsert_gold(current.limit(0), candidates)
    old = current.select(F.col("mmsi").alias("_mmsi"), F.col("event_ts").alias("_event_ts"), F.col("updated_at").alias("_updated_at"))
    same = F.col("mmsi").eqNullSafe(F.col("_mmsi")) & (F.col("event_ts") == F.col("_event_ts"))
    joined = best.join(old, same, "left").filter(F.col("_updated_at").isNull() | (F.col("updated_at") >= F.col("_updated_at")))
    change = F.when(F.col("_event_ts").isNull(), "insert").otherwise("update")
    return joined.select(*GOLD_COLUMNS, change.alias("change"))


def enter_gold(table: DayTable, candidates: DataFrame, version: str) -> None:
    """Brings the gold table up to date with one batch of new rows."""
    table.apply(candidates, version, gold_changes, ["mmsi", "event_ts"])


def gold_table(root: str, start: DataFrame) -> DayTable:
    """The gold table under ``root``, begun with the rows of ``start``, the
    latest of each key."""
    nothing = start.select(*GOLD_COLUMNS, F.lit(None).cast("int").alias("source_partition"), F.lit(None).cast("long").alias("source_offset")).limit(0)
    return DayTable(root, upsert_gold(start, nothing), "event_ts")
