"""Connected components of a graph given as links, however long its chains.

Alternates two steps until nothing changes (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  The large-star step points every
larger neighbour of a node at the node's smallest neighbour; the small-star
step does the same with the smaller ones.  Chains halve in every round, and a
node with very many links costs no more than its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import checkpoint_root, fresh_subdir


def _written(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = fresh_subdir(checkpoint_root(spark), "components")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """``links`` (node > parent) after one large-star or small-star step."""
    if large:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        seen = both
    else:
        seen = links
    least = seen.groupBy("node").agg(F.min("parent").alias("least"))
    least = least.select(F.col("node").alias("center"), F.least("node", "least").alias("least"))
    joined = seen.join(least, seen["node"] == least["center"])
    if large:
        moved = joined.filter(F.col("parent") > F.col("node")).select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    else:
        moved = joined.select(F.col("parent").alias("node"), F.col("least").alias("parent")).unionByName(
            least.select(F.col("center").alias("node"), F.col("least").alias("parent"))
        )
    return moved.filter(F.col("node") != F.col("parent")).distinct()


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node, component``: each linked node with the smallest node that it
    can reach.  Nodes without a link to another node are left out; null ends,
    repeated links and links to oneself are ignored."""
    a, b = F.col(left), F.col(right)
    current = _written(
        links.filter(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    )
    state = None
    while True:
        current = _written(_star(_star(current, large=True), large=False))
        # All nodes point at roots, and no node has two parents, exactly when
        # the links no longer change.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select("node", F.col("parent").alias("component")).unionByName(
                current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
        state = now
