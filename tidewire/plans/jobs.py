"""Runnable jobs over a folder of feed tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazily planned DataFrame; the
caller decides whether to collect, count or write it.  Jobs that write
files put them in a fresh folder below the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timecols import hour_start, record_time
from tidewire.operators import analytics as A
from tidewire.operators import announcements as AN
from tidewire.operators import asm as M
from tidewire.operators import curate as C
from tidewire.operators import decode as D
from tidewire.operators import pairing as P
from tidewire.operators import ports as PT
from tidewire.operators import quality as Q
from tidewire.operators import deadletters as DL
from tidewire.operators.anchorages import discover_anchorages
from tidewire.operators.identity import vessel_identity_groups as identity_groups
from tidewire.operators.lines import drop_blank_lines as blank_filter
from tidewire.operators.lines import distinct_lines, fragment_headers as headers_of, normalize_lines as normalize
from tidewire.operators.lines import tag_blocks as tags_of
from tidewire.operators.stations import coverage_gaps
from tidewire.operators.shiptype import ship_type_inference as infer_ship_types
from tidewire.plans import bronze as B
from tidewire.plans.feed import build_feed, reconcile_feed
from tidewire.session import checkpoint_root, fresh_subdir, materialize
from tidewire.sources import sinks as S
from tidewire.sources.tables import read_table
from tidewire.sources.topics import DEFAULT_TOPICS, ingest_topics as topics_to_lines
from tidewire.streaming import jobs as SJ

DECODE_KEY = ["source_topic", "partition", "offset"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ais_lines")


def _feed(spark: SparkSession, base_dir: str, **options):
    return build_feed(_lines(spark, base_dir), **options)


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "decoded_reports")


def _codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.code_tables(read_table(spark, base_dir, "code_rules"))


def _graded_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.grade_records(_reports(spark, base_dir), _codes(spark, base_dir))


# ---- sources and line stages -------------------------------------------------


def ingest_topics(spark: SparkSession, base_dir: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Broker records of the source topics as raw lines (tombstones dropped)."""
    return topics_to_lines(read_table(spark, base_dir, "ais_topic_records"), topics)


def drop_blank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines minus null lines and lines of only whitespace and NULs."""
    return blank_filter(distinct_lines(_lines(spark, base_dir)))


def normalize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept lines with vendor formatting repaired and CR LF appended."""
    return normalize(distinct_lines(_lines(spark, base_dir)))


def fragment_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragment header (total, num, sequence id, channel) of each cleaned line."""
    return headers_of(normalize(distinct_lines(_lines(spark, base_dir))))


def tag_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receive time and station of each cleaned line's tag block."""
    return tags_of(normalize(distinct_lines(_lines(spark, base_dir))))


def assemble_fragments(spark: SparkSession, base_dir: str, ttl_seconds: int = 30) -> DataFrame:
    """Messages reassembled from fragments (and single-line messages)."""
    feed = _feed(spark, base_dir, fragment_ttl_seconds=ttl_seconds)
    return feed.messages.select("source_topic", "partition", "offset", "arrival_ts", "lines", "n_lines")


def incomplete_fragments(spark: SparkSession, base_dir: str, ttl_seconds: int = 30) -> DataFrame:
    """Fragment lines that never became part of a message, with why."""
    return _feed(spark, base_dir, fragment_ttl_seconds=ttl_seconds).leftovers


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every line received was blank, decoded, rejected or left incomplete."""
    return reconcile_feed(_lines(spark, base_dir))


# ---- decoding ----------------------------------------------------------------


def decode_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header of every valid message: type, repeat, MMSI, bit length, tags."""
    return D.decode_headers(_feed(spark, base_dir).classified)


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message that cannot be decoded, with a stable reason code."""
    return D.dead_letters(_feed(spark, base_dir).classified)


def _layout(spark: SparkSession, base_dir: str, types: list[int], fields: dict, keep: list[str]) -> DataFrame:
    valid = D.valid_messages(_feed(spark, base_dir).classified)
    return D.decode_layout(valid, types, fields, keep)


def class_a_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [1, 2, 3], D.class_a_fields(), [*DECODE_KEY, "message_id", "mmsi"])


def base_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [4], D.base_station_fields(), [*DECODE_KEY, "mmsi"])


def static_voyage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [5], D.static_voyage_fields(), [*DECODE_KEY, "mmsi"])


def binary_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [6, 8], D.binary_fields(), [*DECODE_KEY, "message_id", "mmsi"])


def sar_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [9], D.sar_fields(), [*DECODE_KEY, "mmsi"])


def safety_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [12, 14], D.safety_text_fields(), [*DECODE_KEY, "message_id", "mmsi"])


def dgnss_positions(spark: SparkSession, base_dir: str, divisor: float = 600000) -> DataFrame:
    return _layout(spark, base_dir, [17], D.dgnss_fields(divisor), [*DECODE_KEY, "mmsi"])


def class_b_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [18], D.class_b_fields(), [*DECODE_KEY, "mmsi"])


def class_b_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [19], D.class_b_extended_fields(), [*DECODE_KEY, "mmsi"])


def nav_aids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [21], D.nav_aid_fields(), [*DECODE_KEY, "mmsi"])


def class_b_static(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [24], D.class_b_static_fields(), [*DECODE_KEY, "mmsi"])


def long_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layout(spark, base_dir, [27], D.long_range_fields(), [*DECODE_KEY, "mmsi"])


def header_only(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = D.valid_messages(_feed(spark, base_dir).classified)
    rows = valid.filter(F.col("message_id").isin(D.HEADER_ONLY_TYPES))
    return rows.select(*DECODE_KEY, "arrival_ts", "message_id", "repeat_indicator", "mmsi", "received_timestamp",
                       "source_station")


# ---- binary application messages --------------------------------------------


def asm_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = M.asm_dispatch(_reports(spark, base_dir))
    return rows.select(*M.ASM_COORDS, "asm_dac", "asm_fid", "asm_type")


def asm_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.asm_weather(_reports(spark, base_dir))


def asm_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.asm_route(_reports(spark, base_dir))


# ---- pairing -----------------------------------------------------------------


def pair_static_parts(spark: SparkSession, base_dir: str, ttl_seconds: int = 300) -> DataFrame:
    return P.pair_static_parts(P.static_part_runs(_reports(spark, base_dir), ttl_seconds))


def merge_static_parts(spark: SparkSession, base_dir: str, ttl_seconds: int = 300) -> DataFrame:
    return P.merge_static_parts(P.static_part_runs(_reports(spark, base_dir), ttl_seconds))


def unpaired_static_parts(spark: SparkSession, base_dir: str, ttl_seconds: int = 300) -> DataFrame:
    return P.unpaired_static_parts(P.static_part_runs(_reports(spark, base_dir), ttl_seconds), ttl_seconds)


# ---- validation --------------------------------------------------------------


def code_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _codes(spark, base_dir)


def _check(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    rows = Q.run_check(_reports(spark, base_dir), _codes(spark, base_dir), name)
    return rows.select(*C.COORDS, "codes")


def check_mmsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_mmsi")


def check_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_position")


def check_motion(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_motion")


def check_class_a(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_class_a")


def check_imo(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_imo")


def check_voyage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_voyage")


def check_class_b(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_class_b")


def check_ship_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_ship_type")


def check_long_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check(spark, base_dir, "check_long_range")


def grade_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _graded_reports(spark, base_dir).select(*C.COORDS, "message_id", "mmsi", "violations", "record_quality")


# ---- curation ----------------------------------------------------------------


def route_by_type(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Write each route's records to its own folder; returns what was written."""
    dest = destination or fresh_subdir(checkpoint_root(spark), "routes")
    C.route_by_type(_reports(spark, base_dir)).write.partitionBy("route").parquet(dest)
    return spark.read.parquet(dest).select(*C.COORDS, "message_id", "route")


def enrich_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.enrich_vessels(_reports(spark, base_dir), read_table(spark, base_dir, "vessel_registry"))


def quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = C.quality_filter(_graded_reports(spark, base_dir))
    return kept.select(*C.COORDS, "message_id", "mmsi", "record_quality", "violations")


def dedup_reports(spark: SparkSession, base_dir: str, window_seconds: int = 600) -> DataFrame:
    return C.dedup_reports(_reports(spark, base_dir), window_seconds)


def completeness_score(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    scored = C.completeness_score(_reports(spark, base_dir), threshold)
    return scored.select(*C.COORDS, "message_id", "mmsi", "completeness")


def upsert_gold(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Merge new positions into the gold table, publish the result as a new
    snapshot and return it."""
    current = read_table(spark, base_dir, "gold_positions")
    merged = C.upsert_gold(current, C.gold_candidates(_graded_reports(spark, base_dir)))
    dest = destination or fresh_subdir(checkpoint_root(spark), "gold")
    S.write_snapshot(merged, dest, datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f"))
    return S.read_snapshot(spark, dest)


def gold_change_feed(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Bring the gold table up to date one arrival day after the other,
    rewriting only the days that change; returns the changes of each."""
    dest = destination or fresh_subdir(checkpoint_root(spark), "gold-days")
    table = C.gold_table(dest, read_table(spark, base_dir, "gold_positions"))
    new = materialize(C.gold_candidates(_graded_reports(spark, base_dir)))
    arrived = F.to_date("updated_at")
    for (day,) in new.select(arrived).distinct().orderBy(arrived).collect():
        C.enter_gold(table, new.filter(arrived == F.lit(day)), day.isoformat())
    return table.changes().select(F.col("version").cast("date").alias("batch_day"), "change", *C.GOLD_COLUMNS)


def hour_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hour_partitions(_reports(spark, base_dir)).select(*C.COORDS, "year", "month", "day", "hour")


def feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in the feed's overall range in which a topic delivered nothing."""
    hours = _reports(spark, base_dir).select(
        "source_topic", hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start")
    ).distinct()
    return A.missing_hours(hours)


def dead_letter_rate(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    classified = _feed(spark, base_dir).classified
    per_hour = classified.groupBy("source_topic", F.date_trunc("hour", "arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("error").alias("dead")
    )
    rate = F.col("dead") / F.col("messages")
    return per_hour.withColumn("rate", rate).withColumn("alert", F.col("rate") > threshold)


# ---- reports -----------------------------------------------------------------


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.position_rows(_graded_reports(spark, base_dir))


def latest_vessel_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.latest_vessel_state(_positions(spark, base_dir))


def track_downsample(spark: SparkSession, base_dir: str, bucket_seconds: int = 300) -> DataFrame:
    return A.track_downsample(_positions(spark, base_dir), bucket_seconds)


def voyage_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return A.voyage_sessions(_positions(spark, base_dir), gap_seconds)


def reporting_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = 21600) -> DataFrame:
    return A.reporting_gaps(_reports(spark, base_dir), threshold_seconds)


def implied_speed_jumps(spark: SparkSession, base_dir: str, threshold_knots: float = 60.0) -> DataFrame:
    positions = _positions(spark, base_dir)
    kept = C.dedup_reports(positions, 600).select(*C.COORDS)
    deduped = positions.join(kept, C.COORDS, "left_semi")
    return A.implied_speed_jumps(deduped, threshold_knots)


def encounter_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.encounter_candidates(_positions(spark, base_dir))


def vessel_static_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.vessel_static_profile(_reports(spark, base_dir))


def identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.identity_conflicts(_reports(spark, base_dir))


def vessel_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_groups(_reports(spark, base_dir), read_table(spark, base_dir, "vessel_registry"))


def violation_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.violation_counts_daily(_graded_reports(spark, base_dir))


def sog_quantiles_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sog_quantiles_by_status(_graded_reports(spark, base_dir))


def reception_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.reception_latency_quantiles(_reports(spark, base_dir))


def distinct_vessels_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.distinct_vessels_hourly(_reports(spark, base_dir))


def chatty_vessels_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return A.chatty_vessels_topk(_reports(spark, base_dir), k)


def density_grid_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.density_grid_hourly(_graded_reports(spark, base_dir))


def weather_hourly_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = _reports(spark, base_dir)
    weather = M.asm_weather(reports)
    times = reports.select(
        *M.ASM_COORDS, hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start")
    )
    return A.weather_hourly_by_sender(weather.join(times, M.ASM_COORDS))


def ship_type_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = _reports(spark, base_dir)
    positions = A.position_rows(Q.grade_records(reports, _codes(spark, base_dir)))
    return infer_ship_types(positions, A.vessel_static_profile(reports))


def duplicate_receptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated receptions of identical sentences per topic and hour."""
    cleaned = normalize(distinct_lines(_lines(spark, base_dir)))
    sentence = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\\[^\\]*\\", ""), "\r\n$", "")
    rows = cleaned.select("source_topic", F.date_trunc("hour", "arrival_ts").alias("hour_start"), sentence.alias("s"))
    per_sentence = rows.groupBy("source_topic", "hour_start", "s").agg(F.count(F.lit(1)).alias("_n"))
    topics = per_sentence.groupBy("hour_start", "s").agg(F.count(F.lit(1)).alias("_topics"))
    joined = per_sentence.join(topics, ["hour_start", "s"])
    return joined.groupBy("source_topic", "hour_start").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_sentences"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("_topics") > 1, 1)).alias("cross_topic"),
    )


# ---- ports, voyages and identities --------------------------------------------


def _ports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "port_areas")


def vessel_port_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stay of a vessel inside a port area."""
    return PT.port_calls(_positions(spark, base_dir), _ports(spark, base_dir))


def port_to_port_voyages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voyages between ports, with times and distance sailed."""
    return PT.port_voyages(_positions(spark, base_dir), _ports(spark, base_dir))


def eta_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far announced arrivals and destinations are from the real ones."""
    voyages = port_to_port_voyages(spark, base_dir)
    return PT.eta_accuracy(voyages, _reports(spark, base_dir), _ports(spark, base_dir))


def port_traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each port's daily arrivals, departures, busiest moment and mean stay."""
    return PT.port_traffic_daily(vessel_port_calls(spark, base_dir))


def arrival_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected arrivals of voyages, learned from earlier ones."""
    return PT.arrival_forecast(port_to_port_voyages(spark, base_dir))


def anchorage_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anchorages and berths, found from where vessels lie still."""
    return discover_anchorages(_positions(spark, base_dir), _ports(spark, base_dir))


def distance_sailed_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance that each vessel sails per day."""
    return PT.distance_sailed_daily(_positions(spark, base_dir))


def static_voyage_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of destination, draught or ETA that a vessel announces."""
    return AN.voyage_changes(_reports(spark, base_dir))


def positions_with_voyage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position with the identity and voyage last announced by then."""
    return AN.positions_with_voyage(_positions(spark, base_dir), _reports(spark, base_dir))


def registry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced identities that are unregistered or differ from the register."""
    return AN.registry_audit(vessel_static_profile(spark, base_dir), read_table(spark, base_dir, "vessel_registry"))


def station_coverage_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Silences of receiving stations during which stations near them heard traffic."""
    return coverage_gaps(_reports(spark, base_dir), read_table(spark, base_dir, "receiving_stations"), threshold_seconds)


def feed_contribution_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feed delivers per day, and what no other feed does."""
    return A.feed_contribution_daily(_positions(spark, base_dir))


# ---- sinks and the main job --------------------------------------------------


def class_a_grades_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class A position reports per source topic, UTC hour and grade, from raw lines."""
    feed = _feed(spark, base_dir)
    valid = D.valid_messages(feed.classified).filter(F.col("message_id").isin(1, 2, 3))
    records = D.to_records(valid)
    checks = ["check_mmsi", "check_position", "check_motion", "check_class_a"]
    graded = Q.grade_records(records, _codes(spark, base_dir), checks)
    hourly = S.hour_partitions(graded)
    return hourly.groupBy("source_topic", "year", "month", "day", "hour", "record_quality").agg(
        F.count(F.lit(1)).alias("records")
    )


def json_records(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish graded records as keyed JSON; returns the published messages."""
    dest = destination or fresh_subdir(checkpoint_root(spark), "ais.ingest")
    return S.publish_json(S.json_records(_graded_reports(spark, base_dir)), dest)


def dead_letter_json(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish dead letters as unkeyed JSON; returns the published messages."""
    dest = destination or fresh_subdir(checkpoint_root(spark), "ais.parse.dlq")
    return S.publish_json(S.dead_letter_json(D.dead_letters(_feed(spark, base_dir).classified)), dest)


def write_bronze_hourly(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Write graded records as hourly Parquet and return them read back."""
    graded = _graded_reports(spark, base_dir)
    dest = destination or fresh_subdir(checkpoint_root(spark), "bronze")
    S.write_hourly_parquet(graded, dest)
    back = S.read_hourly_parquet(spark, dest, graded.schema)
    return back.select(*C.COORDS, "message_id", "mmsi", "record_quality", "violations", "year", "month", "day", "hour")


def dead_letter_error_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published dead letters per topic, day and error, each letter once."""
    return DL.dead_letter_error_mix(read_table(spark, base_dir, "dead_letter_log"))


def replay_dead_letters(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Re-check earlier dead letters with today's parser, send those that
    decode on to the record sinks, and report on each letter."""
    dest = destination or fresh_subdir(checkpoint_root(spark), "replayed")
    records = replayed_records(spark, base_dir)
    B.fan_out(B.BronzeOutputs(records, _no_letters(spark)), dest)
    report, _ = DL.replay_dead_letters(read_table(spark, base_dir, "dead_letter_log"))
    return report


def _no_letters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "source_topic string, partition int, offset long, ts long, topic string, error string, lines array<string>")


def replayed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters that decode now, as graded records ready for the sinks."""
    _, classified = DL.replay_dead_letters(read_table(spark, base_dir, "dead_letter_log"))
    valid = D.valid_messages(classified).withColumn("partition", F.lit(0)).withColumn("offset", F.col("dlq_offset"))
    return Q.grade_records(D.to_records(valid), _codes(spark, base_dir))


def bronze_batch(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Run the main job over the raw lines and return the graded records it
    wrote to hourly Parquet (its JSON and dead-letter outputs sit beside)."""
    outputs = B.bronze(_lines(spark, base_dir), read_table(spark, base_dir, "code_rules"))
    dest = destination or fresh_subdir(checkpoint_root(spark), "bronze-batch")
    paths = B.fan_out(outputs, dest)
    return S.read_hourly_parquet(spark, paths["bronze"], outputs.records.schema)


def fan_out(spark: SparkSession, base_dir: str, destination: str | None = None,
            publish_topics: bool = True) -> DataFrame:
    """Run the main job's fan-out and report rows written per output."""
    outputs = B.bronze(_lines(spark, base_dir), read_table(spark, base_dir, "code_rules"))
    dest = destination or fresh_subdir(checkpoint_root(spark), "fan-out")
    paths = B.fan_out(outputs, dest, publish_topics)
    counts = [(name, spark.read.parquet(p).count() if name == "bronze" else spark.read.text(p).count())
              for name, p in paths.items()]
    return spark.createDataFrame(counts, "output string, rows long")


# ---- streaming jobs, run over a replay of the tables --------------------------


def assemble_fragments_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Fragment reassembly as a stream with checkpointed buffers."""
    return SJ.run_assemble_fragments(spark, _lines(spark, base_dir), slices)


def pair_static_parts_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Class B static parts merged continuously with checkpointed held parts."""
    return SJ.run_merge_static_parts(spark, _reports(spark, base_dir), slices)


def dedup_reports_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Repeated receptions dropped continuously with bounded state."""
    return SJ.run_dedup_reports(spark, _reports(spark, base_dir), slices)


def distress_alerts_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Alerts from distress transmitters, raised at once and kept current."""
    return SJ.run_distress_alerts(spark, _reports(spark, base_dir), slices)


def ingest_topics_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Source topic records read continuously into raw lines, exactly once."""
    return SJ.run_ingest_topics(spark, read_table(spark, base_dir, "ais_topic_records"), slices)


def upsert_gold_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """The gold position table kept current from a stream of decoded records."""
    return SJ.run_upsert_gold(
        spark, _reports(spark, base_dir), read_table(spark, base_dir, "gold_positions"),
        read_table(spark, base_dir, "code_rules"), slices,
    )


def station_hourly_counts_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Records and distinct vessels per station and event hour, kept current."""
    return SJ.run_station_hourly_counts(spark, _reports(spark, base_dir), slices)


def bronze_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """The main job running continuously over the source topics."""
    return SJ.run_bronze_stream(
        spark, read_table(spark, base_dir, "ais_topic_records"), read_table(spark, base_dir, "code_rules"), slices
    )


def silver_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Every decoded record graded, enriched and sent to its route continuously."""
    written = SJ.run_silver(
        spark, _reports(spark, base_dir), read_table(spark, base_dir, "code_rules"), read_table(spark, base_dir, "vessel_registry"), slices
    )
    return written.select(*C.COORDS, "message_id", "mmsi", "violations", "record_quality", "route", "registration_id",
                          "registered_name", "flag_state", "length_m", "owner_name")


def raw_to_gold_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """The whole platform running continuously: raw topic records in, gold positions out."""
    return SJ.run_raw_to_gold(
        spark, read_table(spark, base_dir, "ais_topic_records"), read_table(spark, base_dir, "code_rules"), slices
    )
