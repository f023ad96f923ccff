"""Anchorages and berths, found from where vessels lie still.

Density clustering (Ester et al., "A Density-Based Algorithm for Discovering
Clusters", 1996) by cells so small that any two places in one are within reach
of each other.  A cell with enough positions is dense as a whole, and cells, not
positions, are linked.  Whether two cells are linked is decided by one place of
each of their parts, then of ever smaller parts where that leaves it open, so a
crowded anchorage never meets itself position by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.geo import CELL_AXES, EARTH_RADIUS_NM, covering_cells, haversine_nm, with_cell
from tidewire.operators.components import connected_components
from tidewire.operators.ports import locate_in_ports, vessel_positions
from tidewire.session import materialize

AT_ANCHOR, MOORED = 1, 5
PLACE = ["latitude", "longitude"]
# How many parts a cell's edge has at each step; the last step takes each place by itself.
PARTS = [8, 64, 512]


def _cell_edge(reach_nm: float) -> float:
    """Edge of cells whose diagonal is just below the reach, on the unit sphere."""
    return 0.999 * reach_nm / EARTH_RADIUS_NM / 3**0.5


def _distance(a: str, b: str) -> Column:
    return haversine_nm(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"), F.col(f"{b}.latitude"), F.col(f"{b}.longitude"))


def dense_places(places: DataFrame, reach_nm: float, least: int) -> DataFrame:
    """The places, given with their number of positions ``n``, that have at
    least ``least`` positions within reach; ``cell`` tells their cell."""
    edge = _cell_edge(reach_nm)
    located = with_cell(places, edge)
    totals = located.groupBy(*CELL_AXES).agg(F.sum("n").alias("in_cell"))
    located = materialize(located.join(totals, CELL_AXES))
    crowded = located.filter(F.col("in_cell") >= least)
    # Fewer than ``least`` places of each cell look around.
    lone = covering_cells(located.filter(F.col("in_cell") < least).select(F.struct(*PLACE).alias("here"), *PLACE), F.lit(reach_nm), edge)
    around = located.select(*CELL_AXES, "n", F.struct(*PLACE).alias("there"))
    near = lone.select("here", *CELL_AXES).join(around, CELL_AXES).filter(_distance("here", "there") <= reach_nm)
    surrounded = near.groupBy("here").agg(F.sum("n").alias("near")).filter(F.col("near") >= least).select("here.*")
    return with_cell(crowded.select(*PLACE).unionByName(surrounded), edge).select(*PLACE, F.struct(*CELL_AXES).alias("cell"))


def linked_cells(dense: DataFrame, reach_nm: float) -> DataFrame:
    """``left, right``: cells with a dense place each that are within reach."""
    edge = _cell_edge(reach_nm)
    around = covering_cells(dense.groupBy("cell").agg(F.min(F.struct(*PLACE)).alias("place")).select("cell", "place.*"), F.lit(2 * reach_nm), edge)
    # Any place of a cell is within reach of its one place here, so twice the reach finds all.
    open_pairs = around.select(F.col("cell").alias("left"), F.struct(*CELL_AXES).alias("right")).filter("left < right")
    open_pairs = open_pairs.withColumns({"left_part": F.col("left"), "right_part": F.col("right")})
    parts = dense.withColumn("part", F.col("cell"))
    links = None
    for count in [*PARTS, None]:
        if count:
            smaller = with_cell(parts, edge / count).withColumn("smaller", F.struct(*CELL_AXES)).drop(*CELL_AXES)
        else:
            smaller = parts.withColumn("smaller", F.struct(*PLACE))
        one_each = smaller.groupBy("cell", "part", "smaller").agg(F.min(F.struct(*PLACE)).alias("place"))
        side = lambda name: one_each.select(
            F.col("cell").alias(name), F.col("part").alias(f"{name}_part"), F.col("smaller").alias(f"{name}_smaller"), F.col("place").alias(f"{name}_place")
        )
        met = open_pairs.join(side("left"), ["left", "left_part"]).join(side("right"), ["right", "right_part"])
        distance = _distance("left_place", "right_place")
        # A part's places lie within its diagonal of the one that stands for it.
        slack = 2 * reach_nm / count if count else 0.0
        met = met.withColumn("distance", distance).filter(F.col("distance") <= reach_nm + slack)
        per_pair = met.groupBy("left", "right").agg(F.min("distance").alias("least"))
        per_pair = materialize(per_pair)
        found = per_pair.filter(F.col("least") <= reach_nm).select("left", "right")
        links = found if links is None else links.unionByName(found)
        undecided = per_pair.filter(F.col("least") > reach_nm).select("left", "right")
        if undecided.isEmpty():
            break
        open_pairs = met.join(undecided, ["left", "right"], "left_semi").select(
            "left", "right", F.col("left_smaller").alias("left_part"), F.col("right_smaller").alias("right_part")
        )
        open_pairs = materialize(open_pairs)
        parts = smaller.withColumn("part", F.col("smaller")).drop("smaller")
    return links


def discover_anchorages(positions: DataFrame, ports: DataFrame, reach_nm: float = 2.0, least: int = 4) -> DataFrame:
    """One row per anchorage: dense positions of vessels at anchor or moored that
    hang together by steps within reach.

    A position is dense when ``least`` of them, itself included and of any
    vessel, lie within reach.  Repeated rows of a vessel and second count once;
    no positions give no anchorages.
    """
    still = vessel_positions(positions).filter(F.col("nav_status").isin(AT_ANCHOR, MOORED))
    still = materialize(still.select("mmsi", "_event", *PLACE))
    dense = materialize(dense_places(still.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n")), reach_nm, least))
    groups = connected_components(linked_cells(dense, reach_nm)).withColumnRenamed("node", "cell")
    located = locate_in_ports(dense, ports).join(groups, "cell", "left").select(
        *PLACE, F.coalesce("component", "cell").alias("anchorage"), (F.size("ports") > 0).alias("in_port")
    )
    per_vessel = still.join(located, PLACE).groupBy("anchorage", "mmsi").agg(
        F.min(F.struct("_event", "mmsi", *PLACE)).alias("first"), F.count(F.lit(1)).alias("positions"), F.max("in_port").alias("in_port")
    )
    return per_vessel.groupBy("anchorage").agg(
        F.min("first").alias("first"), F.sum("positions").alias("positions"), F.count(F.lit(1)).alias("vessels"), F.max("in_port").alias("in_port")
    ).select(
        F.col("first.mmsi").alias("first_mmsi"), F.timestamp_seconds("first._event").alias("first_ts"),
        F.col("first.latitude").alias("latitude"), F.col("first.longitude").alias("longitude"), "positions", "vessels", "in_port",
    )
