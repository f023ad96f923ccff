"""Reports over decoded and graded records.

Every report is a DataFrame plan: per-key results use hash aggregations
(partial aggregation reduces hot vessels before the shuffle) and ordered
per-vessel rules use the bucketed scans of ``scan.py``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.geo import EARTH_RADIUS_NM, haversine_nm
from tidewire.functions.text import clean_name, jtrim, strip_trailing_at
from tidewire.functions.timecols import event_seconds, hour_start, record_time, receive_time_valid
from tidewire.operators.curate import POSITION_TYPES, quality_filter
from tidewire.operators.scan import ordered_scan

COORDS = ["source_topic", "source_partition", "source_offset"]
ARRIVAL_ORDER_COLS = ["arrival_ts", "source_topic", "source_partition", "source_offset"]


def _arrival_order() -> Column:
    return F.struct(*ARRIVAL_ORDER_COLS)


def with_event(records: DataFrame) -> DataFrame:
    return records.withColumn("_event", event_seconds(F.col("received_timestamp"), F.col("arrival_ts")))


def position_rows(graded: DataFrame) -> DataFrame:
    """Quality-filtered position reports with coordinates and ``_event``."""
    rows = quality_filter(graded).filter(
        F.col("message_id").isin(*POSITION_TYPES) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return with_event(rows)


def latest_vessel_state(positions: DataFrame) -> DataFrame:
    """Last known position per MMSI: greatest event second, then latest arrival."""
    cols = ["message_id", "latitude", "longitude", "sog", "cog", "true_heading", "nav_status", "source_topic"]
    order = F.struct(F.col("_event"), _arrival_order())
    agg = positions.groupBy("mmsi").agg(
        F.max_by(F.struct(F.col("_event"), *cols), order).alias("_l"), F.count(F.lit(1)).alias("reports")
    )
    return agg.select(
        "mmsi",
        F.timestamp_seconds(F.col("_l")["_event"]).alias("event_ts"),
        *[F.col("_l")[c].alias(c) for c in cols],
        "reports",
    )


def track_downsample(positions: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    bucket = F.floor(F.col("_event") / bucket_seconds) * bucket_seconds
    rows = positions.withColumn("_bucket", bucket.cast("long"))
    order = F.struct(F.col("_event"), F.struct(*[F.col(c) for c in ARRIVAL_ORDER_COLS]))
    agg = rows.groupBy("mmsi", "_bucket").agg(
        F.min_by(F.struct("_event", "latitude", "longitude", "sog", "cog"), order).alias("_f"),
        F.count(F.lit(1)).alias("reports"),
    )
    f = F.col("_f")
    return agg.select(
        "mmsi",
        F.timestamp_seconds("_bucket").alias("bucket_start"),
        F.timestamp_seconds(f["_event"]).alias("event_ts"),
        f["latitude"].alias("latitude"),
        f["longitude"].alias("longitude"),
        f["sog"].alias("sog"),
        f["cog"].alias("cog"),
        "reports",
    )


def _event_bucket(seconds: int) -> Column:
    return F.floor(F.col("_event") / seconds).cast("long")


def voyage_sessions(positions: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Activity sessions per MMSI separated by silences of ``gap_seconds``."""
    order = ["_event", *ARRIVAL_ORDER_COLS]
    rows = positions.withColumn("_bucket", _event_bucket(bucket_seconds))
    rows = ordered_scan(rows, ["mmsi"], order, "_bucket", previous={"_prev_event": F.col("_event")})
    starts = F.col("_prev_event").isNull() | (F.col("_event") - F.col("_prev_event") >= gap_seconds)
    rows = ordered_scan(rows, ["mmsi"], order, "_bucket", running_max={"_session": F.when(starts, F.col("_event"))})
    key = F.struct(F.col("_event"), _arrival_order())
    pos = F.struct("latitude", "longitude")
    agg = rows.groupBy("mmsi", "_session").agg(
        F.max("_event").alias("_end"),
        F.count(F.lit(1)).alias("reports"),
        F.min_by(pos, key).alias("_first"),
        F.max_by(pos, key).alias("_last"),
    )
    return agg.select(
        "mmsi",
        F.timestamp_seconds("_session").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"),
        "reports",
        F.col("_first")["latitude"].alias("start_latitude"),
        F.col("_first")["longitude"].alias("start_longitude"),
        F.col("_last")["latitude"].alias("end_latitude"),
        F.col("_last")["longitude"].alias("end_longitude"),
    )


def reporting_gaps(records: DataFrame, threshold_seconds: int = 21600, bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive distinct report seconds of one MMSI at least ``threshold`` apart."""
    rows = with_event(records.filter(F.col("mmsi").isNotNull() & F.col("message_id").isin(*POSITION_TYPES)))
    seconds = rows.select("mmsi", "_event").distinct().withColumn("_bucket", _event_bucket(bucket_seconds))
    seconds = ordered_scan(seconds, ["mmsi"], ["_event"], "_bucket", previous={"_prev": F.col("_event")})
    gap = F.col("_event") - F.col("_prev")
    return seconds.filter(gap >= threshold_seconds).select(
        "mmsi",
        F.timestamp_seconds("_prev").alias("gap_start"),
        F.timestamp_seconds("_event").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def implied_speed_jumps(deduped_positions: DataFrame, threshold_knots: float = 60.0,
                        bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive positions of one MMSI implying more than ``threshold_knots``."""
    order = ["_event", *ARRIVAL_ORDER_COLS]
    rows = deduped_positions.withColumn("_bucket", _event_bucket(bucket_seconds))
    rows = ordered_scan(
        rows,
        ["mmsi"],
        order,
        "_bucket",
        previous={"_p": F.struct(F.col("_event").alias("e"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))},
    )
    p = F.col("_p")
    rows = rows.filter(p.isNotNull() & (F.col("_event") > p["e"]))
    rows = rows.withColumns(
        {
            "distance_nm": haversine_nm(p["lat"], p["lon"], F.col("latitude"), F.col("longitude")),
            "seconds": (F.col("_event") - p["e"]).cast("long"),
        }
    ).withColumn("implied_knots", F.col("distance_nm") * 3600 / F.col("seconds"))
    return rows.filter(F.col("implied_knots") > threshold_knots).select(
        *COORDS,
        "mmsi",
        F.timestamp_seconds(p["e"]).alias("prev_event_ts"),
        F.timestamp_seconds("_event").alias("event_ts"),
        "distance_nm",
        "seconds",
        "implied_knots",
    )


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def encounter_candidates(positions: DataFrame, max_nm: float = 0.5, max_seconds: int = 300) -> DataFrame:
    """Pairs of vessels within ``max_nm`` and ``max_seconds`` of each other.

    Rows are placed on a grid over (unit-sphere x, y, z, time) whose cells
    are at least twice the search radius, and each row is also copied to
    the neighbouring cells its search box touches (at most 2 per spatial
    axis, 3 in time).  A pair within range then meets in exactly one cell
    as (home row, copied row), so an equi-join on the cell finds every
    candidate once, and the exact distance and time tests filter them.
    """
    chord = 2 * math.sin(max_nm / EARTH_RADIUS_NM / 2)
    cell = 2 * chord * 1.000001
    x, y, z = _unit_vector(F.col("latitude"), F.col("longitude"))
    rows = positions.select("mmsi", "_event", "latitude", "longitude", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    home = rows.select(
        "*",
        *[F.floor(F.col(f"_{a}") / cell).cast("long").alias(f"_c{a}") for a in "xyz"],
        F.floor(F.col("_event") / max_seconds).cast("long").alias("_ct"),
    )

    def span(v: Column, half: float, size: float) -> Column:
        return F.sequence(F.floor((v - half) / size).cast("long"), F.floor((v + half) / size).cast("long"))

    copies = rows.select(
        F.col("mmsi").alias("_m2"),
        F.col("_event").alias("_e2"),
        F.col("latitude").alias("_lat2"),
        F.col("longitude").alias("_lon2"),
        F.explode(span(F.col("_x"), chord, cell)).alias("_cx"),
        "_y",
        "_z",
    )
    copies = copies.select("*", F.explode(span(F.col("_y"), chord, cell)).alias("_cy"))
    copies = copies.select("*", F.explode(span(F.col("_z"), chord, cell)).alias("_cz"))
    copies = copies.select(
        "*", F.explode(span(F.col("_e2").cast("double"), float(max_seconds), float(max_seconds))).alias("_ct")
    ).drop("_y", "_z")
    keys = ["_cx", "_cy", "_cz", "_ct"]
    pairs = home.join(copies, keys).filter(F.col("mmsi") < F.col("_m2"))
    pairs = pairs.filter(F.abs(F.col("_event") - F.col("_e2")) <= max_seconds)
    pairs = pairs.withColumn("_d", haversine_nm(F.col("latitude"), F.col("longitude"), F.col("_lat2"), F.col("_lon2")))
    pairs = pairs.filter(F.col("_d") <= max_nm)
    earlier = F.least(F.col("_event"), F.col("_e2"))
    pairs = pairs.withColumns({"_first": earlier, "day": F.to_date(F.timestamp_seconds(earlier))})
    agg = pairs.groupBy(F.col("mmsi").alias("mmsi_a"), F.col("_m2").alias("mmsi_b"), "day").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.timestamp_seconds(F.min("_first")).alias("first_ts"),
        F.min("_d").alias("min_distance_nm"),
    )
    return agg


def vessel_static_profile(records: DataFrame) -> DataFrame:
    """Latest non-null value per static field and MMSI, in arrival order."""
    rows = records.filter(F.col("mmsi").isNotNull() & F.col("message_id").isin(5, 19, 24))

    def text(c: str) -> Column:
        cleaned = jtrim(strip_trailing_at(jtrim(F.col(c))))
        return F.when(cleaned != "", cleaned)

    values = {
        "vessel_name": text("vessel_name"),
        "call_sign": text("call_sign"),
        "imo_number": F.col("imo_number"),
        "ship_type": F.col("ship_type"),
        "dimension_to_bow": F.col("dimension_to_bow"),
        "dimension_to_stern": F.col("dimension_to_stern"),
        "dimension_to_port": F.col("dimension_to_port"),
        "dimension_to_starboard": F.col("dimension_to_starboard"),
        "destination": text("destination"),
    }
    rows = rows.select("mmsi", "arrival_ts", _arrival_order().alias("_o"), *[v.alias(k) for k, v in values.items()])
    aggs = [F.max_by(F.col(k), F.when(F.col(k).isNotNull(), F.col("_o"))).alias(k) for k in values]
    return rows.groupBy("mmsi").agg(*aggs, F.max("arrival_ts").alias("last_static_ts"))


def compared_name(name: Column) -> Column:
    """Vessel name for comparison: padding and outer blanks removed, inner
    blank runs collapsed, upper case; empty gives null."""
    cleaned = F.upper(F.regexp_replace(jtrim(strip_trailing_at(name)), r"\s+", " "))
    return F.when(cleaned != "", cleaned)


def identity_conflicts(records: DataFrame) -> DataFrame:
    rows = records.filter(
        F.col("mmsi").isNotNull() & F.col("message_id").isin(5, 19, 24) & F.col("vessel_name").isNotNull()
    ).withColumn("_name", compared_name(F.col("vessel_name")))
    agg = rows.groupBy("mmsi").agg(F.collect_set("_name").alias("_names"), F.count(F.lit(1)).alias("reports"))
    agg = agg.withColumn("names", F.array_sort("_names")).withColumn("name_count", F.size("names").cast("long"))
    return agg.filter(F.col("name_count") >= 2).select("mmsi", "name_count", "names", "reports")


def normalized_call_sign(call_sign: Column) -> Column:
    cleaned = F.upper(clean_name(jtrim(call_sign)))
    return F.when(cleaned != "", cleaned)


def violation_counts_daily(graded: DataFrame) -> DataFrame:
    day = F.to_date(record_time(F.col("received_timestamp"), F.col("arrival_ts")))
    rows = graded.select(*COORDS, "message_id", day.alias("day"), F.explode("violations").alias("code"))
    per_record = rows.groupBy("day", "message_id", "code", *COORDS).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("day", "message_id", "code").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("records")
    )


def sog_quantiles_by_status(graded: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = quality_filter(graded).filter(
        F.col("message_id").isin(1, 2, 3) & F.col("sog").isNotNull() & (F.col("sog") != 102.3)
    )
    agg = rows.groupBy("nav_status").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("sog", [0.5, 0.95], accuracy).alias("_q")
    )
    return agg.select("nav_status", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def reception_latency_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = records.filter(receive_time_valid(F.col("received_timestamp")))
    latency = F.unix_micros("arrival_ts") / F.lit(1e6) - F.col("received_timestamp")
    rows = rows.select("source_topic", F.to_date("arrival_ts").alias("day"), latency.alias("_lat"))
    agg = rows.groupBy("source_topic", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("_lat", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "source_topic", "day", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def distinct_vessels_hourly(records: DataFrame) -> DataFrame:
    """Vessels heard per topic and hour, counted exactly: repeats of a vessel
    within the hour are merged before and after the shuffle."""
    hour = hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts")))
    rows = records.filter(F.col("mmsi").isNotNull()).withColumn("hour_start", hour)
    heard = rows.groupBy("source_topic", "hour_start", "mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return heard.groupBy("source_topic", "hour_start").agg(F.count(F.lit(1)).alias("vessels"))


def chatty_vessels_topk(records: DataFrame, k: int = 10) -> DataFrame:
    day = F.to_date(record_time(F.col("received_timestamp"), F.col("arrival_ts")))
    counts = records.filter(F.col("mmsi").isNotNull()).groupBy(day.alias("day"), "mmsi").agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("day").orderBy(F.col("records").desc(), F.col("mmsi").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "mmsi", "records")


def density_grid_hourly(graded: DataFrame) -> DataFrame:
    rows = quality_filter(graded).filter(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    )
    rows = rows.select(
        hour_start(record_time(F.col("received_timestamp"), F.col("arrival_ts"))).alias("hour_start"),
        (F.floor(F.col("latitude") * 10) / 10.0).alias("cell_lat"),
        (F.floor(F.col("longitude") * 10) / 10.0).alias("cell_lon"),
        "mmsi",
    )
    per_vessel = rows.groupBy("hour_start", "cell_lat", "cell_lon", "mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return per_vessel.groupBy("hour_start", "cell_lat", "cell_lon").agg(
        F.sum("_n").alias("records"), F.count("mmsi").alias("vessels")
    )


def weather_hourly_by_sender(weather: DataFrame) -> DataFrame:
    return weather.groupBy("mmsi", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("air_temp").alias("mean_air_temp"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.avg("air_pressure").alias("mean_air_pressure"),
        F.avg("wave_height").alias("mean_wave_height"),
        F.max("wind_gust").alias("max_wind_gust"),
    )


def missing_hours(hours: DataFrame, step: int = 10_000) -> DataFrame:
    """``source_topic, hour_start`` for every hour of the overall range that a
    topic lacks, from the hours that each topic has.

    One record with a wrong clock can stretch the range over millennia.  The
    range is therefore laid out in steps of ``step`` hours, dealt to tasks,
    before each step becomes single hours.
    """
    number = F.floor(F.unix_seconds("hour_start") / 3600)
    everything = Window.partitionBy()
    # One row per topic, so one small window gives every topic the same range.
    topics = hours.groupBy("source_topic").agg(F.min(number).alias("_lo"), F.max(number).alias("_hi")).select(
        "source_topic", F.min("_lo").over(everything).alias("_lo"), F.max("_hi").over(everything).alias("_hi")
    )
    steps = topics.select("source_topic", "_hi", F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("_from"))
    last = F.least(F.col("_from") + step - 1, F.col("_hi"))
    grid = steps.repartition("source_topic", "_from").select("source_topic", F.explode(F.sequence("_from", last)).alias("_hour"))
    grid = grid.select("source_topic", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"))
    return grid.join(hours, ["source_topic", "hour_start"], "left_anti")


def feed_contribution_daily(positions: DataFrame) -> DataFrame:
    """Vessels and vessel-hours per topic and UTC day, and how many of them no
    other topic delivers."""
    event = F.timestamp_seconds("_event")
    hours = positions.filter("mmsi IS NOT NULL").groupBy("mmsi", F.date_trunc("hour", event).alias("hour")).agg(F.collect_set("source_topic").alias("topics"))
    days = hours.groupBy("mmsi", F.to_date("hour").alias("day")).agg(F.collect_list("topics").alias("hours"))
    days = days.withColumn("topics", F.array_distinct(F.flatten("hours"))).select("day", "hours", F.size("topics").alias("n"), F.explode("topics").alias("source_topic"))
    heard = F.filter("hours", lambda topics: F.array_contains(topics, F.col("source_topic")))
    return days.groupBy("source_topic", "day").agg(
        F.count(F.lit(1)).alias("vessels"),
        F.count(F.when(F.col("n") == 1, 1)).alias("exclusive_vessels"),
        F.sum(F.size(heard)).alias("vessel_hours"),
        F.sum(F.size(F.filter(heard, lambda topics: F.size(topics) == 1))).alias("exclusive_vessel_hours"),
    )
