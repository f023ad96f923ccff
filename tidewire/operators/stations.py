"""Receiving stations that fall silent while others near them hear traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.geo import CELL_AXES, covering_cells, haversine_nm, with_cell
from tidewire.functions.timecols import event_seconds
from tidewire.operators.scan import ordered_scan

DAY = 86_400


def neighbouring_stations(stations: DataFrame, within_nm: float = 50.0) -> DataFrame:
    """``station, neighbour`` for stations at most ``within_nm`` apart."""
    placed = stations.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    around = covering_cells(placed, F.lit(within_nm)).select("station", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *CELL_AXES)
    others = with_cell(placed.withColumnRenamed("station", "neighbour"))
    near = haversine_nm(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")) <= within_nm
    return around.join(others, CELL_AXES).filter(near & (F.col("station") != F.col("neighbour"))).select("station", "neighbour")


def coverage_gaps(records: DataFrame, stations: DataFrame, least_seconds: int = 3600, within_nm: float = 50.0) -> DataFrame:
    """Silences of a station during which a neighbour has records.

    The first and last time of all records count as times of every station.
    How many records a neighbour has inside a silence is the difference of its
    running counts at both ends, read in one ordered scan of records and ends.
    """
    event = event_seconds(F.col("received_timestamp"), F.col("arrival_ts"))
    heard = records.filter("source_station IS NOT NULL").groupBy(F.col("source_station").alias("station"), event.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    heard = heard.withColumn("day", F.floor(F.col("at") / DAY)).checkpoint()
    borders = F.explode(F.array(heard.agg(F.min("at")).scalar(), heard.agg(F.max("at")).scalar()))
    edges = stations.select("station").union(heard.select("station")).distinct().select("station", borders.alias("at"))
    times = heard.select("station", "at").union(edges.filter("at IS NOT NULL")).distinct().withColumn("day", F.floor(F.col("at") / DAY))
    times = ordered_scan(times, ["station"], ["at"], "day", previous={"since": F.col("at")}, cut_lineage=True)
    gaps = times.filter(F.col("at") - F.col("since") >= least_seconds).select("station", "since", "at")

    # A silence starts after the records of its first second and ends before
    # those of its last.
    sides = F.array(F.struct(F.col("since").alias("time"), F.lit(2).alias("kind")), F.struct(F.col("at").alias("time"), F.lit(0).alias("kind")))
    ends = gaps.join(neighbouring_stations(stations, within_nm), "station").select("neighbour", "station", "since", "at", F.inline(sides))
    rows = heard.select(F.col("station").alias("neighbour"), F.col("at").alias("time"), F.lit(1).alias("kind"), "n").unionByName(ends, allowMissingColumns=True)
    rows = rows.withColumn("day", F.floor(F.col("time") / DAY))
    counted = ordered_scan(rows, ["neighbour"], ["time", "kind", "station", "since"], "day", running_sum={"total": F.coalesce("n", F.lit(0))}, cut_lineage=True)
    inside = counted.filter("kind <> 1").groupBy("station", "since", "at", "neighbour").agg((F.max("total") - F.min("total")).alias("records"))
    return inside.filter("records > 0").groupBy("station", "since", "at").agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("records").alias("neighbour_records")
    ).select(
        "station", F.timestamp_seconds("since").alias("gap_start"), F.timestamp_seconds("at").alias("gap_end"),
        (F.col("at") - F.col("since")).alias("gap_seconds"), "neighbours", "neighbour_records",
    )
