"""Ordered per-key scans that stay parallel when one key is very hot.

Sequential rules of the feed ("the previous line of this key", "the running
count of session starts") are prefix scans over each key in a total order.
A plain window partitioned by the key sends a whole key to one task, and a
single vessel or fragment key can carry a large share of the feed.

Each key is therefore cut into time buckets, a column that is monotone in
the scan order.  The scan runs inside each (key, bucket) with a window, one
summary row per (key, bucket) carries the bucket's last value and totals,
a window over those small summaries gives each bucket its carry-in from all
earlier buckets, and a join on (key, bucket) combines the two.  The big
side is already partitioned on (key, bucket) by the first window, so the
join only moves the summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import materialize

_TMP = "__scan_"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` periods since the epoch."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("long")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
    running_max: Mapping[str, Column] | None = None,
    last_known: Mapping[str, Column] | None = None,
    cut_lineage: bool = False,
) -> DataFrame:
    """Add scan columns computed over each key in ``order``.

    * ``previous``: ``name -> expr``; ``name`` is the value of ``expr`` on the
      row just before this one in its key (null for the key's first row).
    * ``following``: the same for the row just after this one.
    * ``running_sum`` / ``running_max``: ``name`` is the sum / max of
      ``expr`` over this row and every earlier row of its key.
    * ``last_known``: the value of ``expr`` on the latest earlier row of the
      key on which it is not null.

    ``keys`` must be non-null and ``bucket`` non-decreasing along ``order``.

    The input is read twice (window and summaries), so it is persisted
    (memory, spilling to disk); with ``cut_lineage`` it is instead written
    once to the checkpoint folder (``session.materialize``), which also
    keeps the plans of long scan chains small.
    """
    previous = dict(previous or {})
    following = dict(following or {})
    running_sum = dict(running_sum or {})
    running_max = dict(running_max or {})
    last_known = dict(last_known or {})
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    value_cols = {f"{_TMP}v_{n}": e for n, e in {**running_sum, **running_max, **last_known}.items()}
    if previous:
        value_cols[f"{_TMP}vals"] = F.struct(*[e.alias(n) for n, e in previous.items()])
    if following:
        value_cols[f"{_TMP}fvals"] = F.struct(*[e.alias(n) for n, e in following.items()])
    base = df.withColumns(value_cols) if value_cols else df
    base = materialize(base) if cut_lineage else base.persist(StorageLevel.MEMORY_AND_DISK)
    out = base
    if previous:
        out = out.withColumn(f"{_TMP}lag", F.lag(f"{_TMP}vals").over(w))
    if following:
        out = out.withColumn(f"{_TMP}lead", F.lead(f"{_TMP}fvals").over(w))
    for n in running_sum:
        out = out.withColumn(f"{_TMP}in_{n}", F.sum(f"{_TMP}v_{n}").over(upto))
    for n in running_max:
        out = out.withColumn(f"{_TMP}in_{n}", F.max(f"{_TMP}v_{n}").over(upto))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    for n in last_known:
        out = out.withColumn(f"{_TMP}in_{n}", F.last(f"{_TMP}v_{n}", ignorenulls=True).over(earlier))

    aggs = []
    if previous:
        aggs.append(F.max_by(f"{_TMP}vals", F.struct(*order)).alias(f"{_TMP}last"))
    if following:
        aggs.append(F.min_by(f"{_TMP}fvals", F.struct(*order)).alias(f"{_TMP}first"))
    aggs += [F.sum(f"{_TMP}v_{n}").alias(f"{_TMP}tot_{n}") for n in running_sum]
    aggs += [F.max(f"{_TMP}v_{n}").alias(f"{_TMP}tot_{n}") for n in running_max]
    known = {n: F.col(f"{_TMP}v_{n}") for n in last_known}
    aggs += [F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"{_TMP}tot_{n}") for n, v in known.items()]
    summary = base.groupBy(*part).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(bucket)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    if previous:
        carries.append(F.lag(f"{_TMP}last").over(ws).alias(f"{_TMP}carry"))
    if following:
        carries.append(F.lead(f"{_TMP}first").over(ws).alias(f"{_TMP}fcarry"))
    carries += [F.sum(f"{_TMP}tot_{n}").over(before).alias(f"{_TMP}c_{n}") for n in running_sum]
    carries += [F.max(f"{_TMP}tot_{n}").over(before).alias(f"{_TMP}c_{n}") for n in running_max]
    carries += [F.last(f"{_TMP}tot_{n}", ignorenulls=True).over(before).alias(f"{_TMP}c_{n}") for n in last_known]
    summary = summary.select(*part, *carries)

    out = out.join(summary, part, "left")
    new_cols: dict[str, Column] = {}
    if previous:
        new_cols[f"{_TMP}prev"] = F.coalesce(F.col(f"{_TMP}lag"), F.col(f"{_TMP}carry"))
    if following:
        new_cols[f"{_TMP}next"] = F.coalesce(F.col(f"{_TMP}lead"), F.col(f"{_TMP}fcarry"))
    for n in running_sum:
        new_cols[n] = F.col(f"{_TMP}in_{n}") + F.coalesce(F.col(f"{_TMP}c_{n}"), F.lit(0))
    for n in running_max:
        new_cols[n] = F.greatest(F.col(f"{_TMP}in_{n}"), F.col(f"{_TMP}c_{n}"))
    for n in last_known:
        new_cols[n] = F.coalesce(F.col(f"{_TMP}in_{n}"), F.col(f"{_TMP}c_{n}"))
    out = out.withColumns(new_cols)
    if previous:
        out = out.withColumns({n: F.col(f"{_TMP}prev")[n] for n in previous})
    if following:
        out = out.withColumns({n: F.col(f"{_TMP}next")[n] for n in following})
    return out.drop(*[c for c in out.columns if c.startswith(_TMP)])
