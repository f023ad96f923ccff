"""Port calls, voyages between ports, port traffic and distances sailed.

Each port area is laid over the cells it may reach into, so a position finds the
ports around it by its own cell, without meeting all others.  Tracks are then
read in order with the bucketed scans of ``scan.py``, which spread a busy
vessel over many tasks.

All functions take positions with ``mmsi``, ``_event`` (epoch seconds),
``latitude`` and ``longitude`` as ``analytics.position_rows`` gives them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.geo import CELL_AXES, covering_cells, haversine_nm, with_cell
from tidewire.functions.text import strip_trailing_at, strip_ws
from tidewire.functions.timecols import event_seconds
from tidewire.operators.scan import ordered_scan

ARRIVAL = ["arrival_ts", "source_topic", "source_partition", "source_offset"]
DAY = 86_400
PRIOR_VOYAGES = 5


def vessel_positions(positions: DataFrame) -> DataFrame:
    """One position per vessel and second: the latest in arrival order."""
    latest = F.max_by(F.struct("latitude", "longitude", "nav_status"), F.struct(*ARRIVAL)).alias("p")
    return positions.filter("mmsi IS NOT NULL").groupBy("mmsi", "_event").agg(latest).select("mmsi", "_event", "p.*")


def _scan(rows: DataFrame, keys: list[str], order: list[str], time: str = "_event", **columns) -> DataFrame:
    bucketed = rows.withColumn("_day", F.floor(F.col(time) / DAY).cast("long"))
    return ordered_scan(bucketed, keys, order, "_day", cut_lineage=True, **columns).drop("_day")


def locate_in_ports(places: DataFrame, ports: DataFrame) -> DataFrame:
    """Adds ``ports``, the ids of all ports a place lies in, and ``port``, the
    one with the nearest centre (of equals the smallest id)."""
    area = F.struct("port_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "radius_nm")
    cells = covering_cells(ports, F.col("radius_nm")).groupBy(*CELL_AXES).agg(F.collect_list(area).alias("_around"))
    distance = lambda a: haversine_nm(F.col("latitude"), F.col("longitude"), a["lat"], a["lon"])
    measured = F.transform("_around", lambda a: F.struct(distance(a).alias("distance"), a["port_id"].alias("port_id"), a["radius_nm"].alias("radius")))
    joined = with_cell(places).join(cells, CELL_AXES, "left").withColumn("_in", F.filter(measured, lambda a: a["distance"] <= a["radius"]))
    found = joined.withColumns({"ports": F.coalesce(F.col("_in")["port_id"], F.array().cast("array<bigint>")), "port": F.array_min("_in")["port_id"]})
    return found.drop("_around", "_in", *CELL_AXES)


def port_calls(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Every longest run of a vessel's positions inside one port."""
    nowhere = F.array().cast("array<bigint>")
    rows = _scan(
        locate_in_ports(vessel_positions(positions), ports), ["mmsi"], ["_event"],
        previous={"_before": F.col("ports")}, following={"_after": F.col("ports")}, running_sum={"_n": F.lit(1)},
    )
    # Only the first and the last position of a stay matter from here on.
    begun = F.array_except("ports", F.coalesce("_before", nowhere))
    ended = F.array_except("ports", F.coalesce("_after", nowhere))
    borders = rows.select("mmsi", "_event", "_n", F.col("_after").isNotNull().alias("departed"), begun.alias("begun"), ended.alias("ended"))
    borders = borders.select("*", F.explode(F.array_union("begun", "ended")).alias("port_id")).select(
        "mmsi", "port_id", "_event", "_n", "departed",
        F.array_contains("begun", F.col("port_id")).alias("begins"), F.array_contains("ended", F.col("port_id")).alias("ends"),
    )
    here = F.struct("_event", "_n")
    paired = _scan(borders, ["mmsi", "port_id"], ["_event"], previous={"_start": here}).filter("ends")
    start = F.when(F.col("begins"), here).otherwise(F.col("_start"))
    calls = paired.select("mmsi", "port_id", start.alias("start"), "_event", "_n", "departed")
    return calls.join(ports.select("port_id", "port_name"), "port_id").select(
        "mmsi", "port_id", "port_name",
        F.timestamp_seconds("start._event").alias("arrived"), F.timestamp_seconds("_event").alias("last_seen"),
        (F.col("_n") - F.col("start._n") + 1).alias("positions"), "departed",
    )


def _with_legs(positions: DataFrame) -> DataFrame:
    """Adds ``leg_nm`` and ``leg_seconds`` since the vessel's position before."""
    rows = _scan(positions, ["mmsi"], ["_event"], previous={"_from": F.struct("_event", "latitude", "longitude")})
    distance = haversine_nm(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude"))
    return rows.withColumns({"leg_nm": F.when(F.col("_from").isNotNull(), distance), "leg_seconds": F.col("_event") - F.col("_from._event")}).drop("_from")


def port_voyages(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Voyages from one position in a port to the next in another, where no
    port holds both."""
    legs = _with_legs(locate_in_ports(vessel_positions(positions), ports))
    sailed = _scan(legs, ["mmsi"], ["_event"], running_sum={"_sailed": F.coalesce("leg_nm", F.lit(0.0))})
    in_port = sailed.filter("port IS NOT NULL").select("mmsi", "_event", "ports", "port", "_sailed")
    rows = _scan(in_port, ["mmsi"], ["_event"], previous={"_from": F.struct("_event", "ports", "port", "_sailed")})
    return rows.filter(~F.arrays_overlap("ports", "_from.ports")).select(
        "mmsi", F.col("_from.port").alias("from_port_id"), F.col("port").alias("to_port_id"),
        F.timestamp_seconds("_from._event").alias("departed"), F.timestamp_seconds("_event").alias("arrived"),
        (F.col("_sailed") - F.col("_from._sailed")).alias("distance_nm"),
    )


def distance_sailed_daily(positions: DataFrame, most_knots: float = 60.0) -> DataFrame:
    """Distance per vessel and UTC day; legs faster than ``most_knots`` are
    counted as bad and add nothing."""
    legs = _with_legs(vessel_positions(positions))
    bad = F.coalesce(F.col("leg_nm") * 3600 / F.col("leg_seconds") > most_knots, F.lit(False))
    return legs.groupBy("mmsi", F.to_date(F.timestamp_seconds("_event")).alias("day")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(F.when(~bad, F.col("leg_nm"))), F.lit(0.0)).alias("distance_nm"),
        F.count(F.when(bad, 1)).alias("bad_legs"),
    )


def port_traffic_daily(calls: DataFrame) -> DataFrame:
    """Arrivals, departures, most vessels at one moment and mean stay per port
    and UTC day, from ``port_calls``."""
    start, end = F.unix_seconds("arrived"), F.unix_seconds("last_seen")
    days = F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY)))
    stays = calls.select("port_id", "port_name", "departed", start.alias("start"), end.alias("end"), days.alias("day"))
    first, last = F.col("day") * DAY, F.col("day") * DAY + DAY - 1
    # A stay covers its last second too, so it is taken off after that.
    steps = F.array(
        F.struct(F.greatest("start", first).alias("at"), F.lit(1).alias("step")),
        F.struct((F.least("end", last) + 1).alias("at"), F.lit(-1).alias("step")),
    )
    changes = stays.select("port_id", "day", F.inline(steps)).groupBy("port_id", "day", "at").agg(F.sum("step").alias("step"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / 3600))
    present = ordered_scan(changes, ["port_id", "day"], ["at"], "hour", running_sum={"present": F.col("step")}, cut_lineage=True)
    peaks = present.groupBy("port_id", "day").agg(F.max("present").alias("peak_vessels"))
    left = F.col("departed") & (F.floor(F.col("end") / DAY) == F.col("day"))
    totals = stays.groupBy("port_id", "port_name", "day").agg(
        F.count(F.when(F.floor(F.col("start") / DAY) == F.col("day"), 1)).alias("arrivals"),
        F.count(F.when(left, 1)).alias("departures"),
        F.avg(F.when(left, (F.col("end") - F.col("start")) / 3600)).alias("mean_stay_hours"),
    )
    return totals.join(peaks, ["port_id", "day"]).select(
        "port_id", "port_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "arrivals", "departures",
        F.col("peak_vessels").cast("long").alias("peak_vessels"), "mean_stay_hours",
    )


# Days of each month, with 29 February.
MONTH_DAYS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
# Leap years are at most eight years apart.
YEARS_AROUND = 8


def _announced_arrival(seconds: Column, eta: Column) -> Column:
    """The time with ``eta``'s month, day, hour and minute nearest to a moment,
    of two equally near ones the earlier."""
    year = F.year(F.timestamp_seconds(seconds))
    date = lambda back: F.try_make_timestamp(year + back, eta["eta_month"], eta["eta_day"], eta["eta_hour"], eta["eta_minute"], F.lit(0))
    dates = F.array_compact(F.transform(F.sequence(F.lit(-YEARS_AROUND), F.lit(YEARS_AROUND)), date))
    return F.array_min(F.transform(dates, lambda t: F.struct(F.abs(F.unix_seconds(t) - seconds).alias("off"), t.alias("eta"))))["eta"]


def _compared(text: Column) -> Column:
    return F.upper(strip_ws(strip_trailing_at(strip_ws(text))))


def eta_accuracy(voyages: DataFrame, reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Each voyage's last announced arrival against the real one.

    Voyages and reports are read in one ordered scan: a voyage stands at its
    arrival, before reports of that second, and looks at the row before it.
    As voyages of a vessel do not overlap, another voyage there means that no
    report came in between.
    """
    valid = (
        F.col("eta_month").between(1, 12) & F.col("eta_hour").between(0, 23) & F.col("eta_minute").between(0, 59)
        & F.col("eta_day").between(1, F.try_element_at(F.array(*map(F.lit, MONTH_DAYS)), F.col("eta_month")))
    )
    event = event_seconds(F.col("received_timestamp"), F.col("arrival_ts"))
    said = reports.filter((F.col("message_id") == 5) & F.col("mmsi").isNotNull() & valid).select(
        "mmsi", event.alias("_event"), F.lit(1).alias("_kind"), *ARRIVAL,
        F.struct(event.alias("_event"), "eta_month", "eta_day", "eta_hour", "eta_minute", "destination").alias("report"),
    )
    marks = voyages.select("mmsi", F.unix_seconds("arrived").alias("_event"), F.lit(0).alias("_kind"), "departed", "to_port_id")
    rows = said.unionByName(marks, allowMissingColumns=True)
    rows = _scan(rows, ["mmsi"], ["_event", "_kind", *ARRIVAL], previous={"last": F.col("report")})
    found = rows.filter((F.col("_kind") == 0) & (F.col("last._event") >= F.unix_seconds("departed")))
    eta = _announced_arrival(F.col("last._event"), F.col("last"))
    found = found.withColumn("eta", eta).join(ports.select(F.col("port_id").alias("to_port_id"), "port_name"), "to_port_id")
    return found.select(
        "mmsi", "departed", F.timestamp_seconds("_event").alias("arrived"), "to_port_id", F.timestamp_seconds("last._event").alias("reported_ts"), "eta",
        ((F.col("_event") - F.unix_seconds("eta")) / 60).alias("error_minutes"),
        F.coalesce(_compared(F.col("last.destination")) == _compared(F.col("port_name")), F.lit(False)).alias("destination_matches"),
    )


def arrival_forecast(voyages: DataFrame, split: datetime = datetime(2024, 5, 6, tzinfo=timezone.utc)) -> DataFrame:
    """Expected arrival of each voyage that departs from ``split`` on.

    Learned from the voyages that arrived before: the median duration between
    the same two ports counts as much as the number of voyages behind it, next
    to ``PRIOR_VOYAGES`` of the median of all.
    """
    minutes = (F.unix_seconds("arrived") - F.unix_seconds("departed")) / 60
    learned = voyages.filter(F.col("arrived") < F.lit(split)).select("from_port_id", "to_port_id", minutes.alias("minutes"))
    pairs = learned.groupBy("from_port_id", "to_port_id").agg(F.percentile_approx("minutes", 0.5).alias("usual"), F.count(F.lit(1)).alias("n"))
    overall = learned.agg(F.percentile_approx("minutes", 0.5)).scalar()
    ahead = voyages.filter(F.col("departed") >= F.lit(split)).join(pairs, ["from_port_id", "to_port_id"], "left").withColumn("overall", overall)
    expected = (F.coalesce(F.col("usual") * F.col("n"), F.lit(0)) + F.col("overall") * PRIOR_VOYAGES) / (F.coalesce("n", F.lit(0)) + PRIOR_VOYAGES)
    return ahead.filter("overall IS NOT NULL").select(
        "mmsi", "departed", "from_port_id", "to_port_id",
        F.timestamp_seconds(F.unix_seconds("departed") + F.greatest(F.round(expected * 60), F.lit(1))).alias("predicted_arrival"),
    )
