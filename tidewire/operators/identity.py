"""Vessel identity resolution: MMSIs linked by shared IMO numbers or call signs.

Vessels that share an identity token (``I:<imo>``, ``C:<call sign>``) belong
together, and groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.analytics import normalized_call_sign
from tidewire.operators.components import connected_components
from tidewire.operators.quality import imo_valid


def identity_tokens(records: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every MMSI of a qualifying row) and (mmsi, token) edges."""
    static = records.filter(
        F.col("mmsi").isNotNull()
        & ((F.col("message_id") == 5) | ((F.col("message_id") == 24) & F.col("call_sign").isNotNull()))
    ).select("mmsi", F.col("imo_number").alias("imo"), "call_sign")
    reg = registry.filter(F.col("mmsi").isNotNull()).select("mmsi", "imo", "call_sign")
    rows = static.unionByName(reg)
    imo_token = F.when((F.col("imo") > 0) & imo_valid(F.col("imo")), F.concat(F.lit("I:"), F.col("imo").cast("string")))
    cs = normalized_call_sign(F.col("call_sign"))
    cs_token = F.when(cs.isNotNull(), F.concat(F.lit("C:"), cs))
    nodes = rows.select("mmsi").distinct()
    edges = rows.select("mmsi", F.explode(F.array_compact(F.array(imo_token, cs_token))).alias("token")).distinct()
    return nodes, edges


def vessel_identity_groups(records: DataFrame, registry: DataFrame) -> DataFrame:
    """``mmsi, group_id, group_size``; ``group_id`` is the smallest MMSI that
    shared tokens lead to, through any number of links."""
    nodes, edges = identity_tokens(records, registry)
    # Linking each MMSI to the smallest one with the same token connects the
    # same vessels as the tokens do.
    least = edges.groupBy("token").agg(F.min("mmsi").alias("least"))
    linked = connected_components(edges.join(least, "token").select("mmsi", "least"), "mmsi", "least")
    groups = nodes.join(linked, nodes["mmsi"] == linked["node"], "left").select("mmsi", F.coalesce("component", "mmsi").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("mmsi", "group_id", "group_size")
