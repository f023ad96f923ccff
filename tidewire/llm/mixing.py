"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order.  A document's virtual
finish time is the number of words its source has sent up to and including
it, divided by the source's target.  Taking documents in the order of finish
time serves all sources in proportion to their targets; the mix ends where the
total budget is reached.  A source may be sent up to ``max_repeats`` times.

Running sums over a source, which may hold most of the corpus, are taken in
two levels: within slices of the shuffled order, and over slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.common import WORD_PATTERN, stored

ROWS_PER_SLICE = 250
MAX_SLICES = 65_536
# Ranges of finish time: so many per unit, up to so many units.
RANGES_PER_UNIT = 4096
UNITS = 4


def word_count(text: Column) -> Column:
    """Words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` of all words by weight.  A target stops at ``max_repeats`` times
    its source's size, and the others share the excess by weight.  That is the
    level ``L`` at which the targets ``min(limit, L * weight)`` add up to the
    budget: with sources ordered by ``limit / weight``, it is the largest of
    (budget less the limits before) / (weights from here on).
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    budget = share * F.sum("source_size").over(everything)
    limits_before = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    weights_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", (budget - limits_before) / weights_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def queue_documents(docs: DataFrame, targets: DataFrame | None = None, seed: int = 1, **shares) -> DataFrame:
    """Each document's place in its source's shuffled queue.

    Returns ``doc_id, source, size, place, sent, source_size, target``:
    ``place`` is a hash of id, source and text that gives the shuffled order,
    ``sent`` the words sent up to and including the document.  Rows that are
    equal in id, source and text share one place.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "mix-sizes")
    targets = source_targets(sizes, **shares) if targets is None else targets
    slices = max(1, min(MAX_SLICES, sizes.count() // ROWS_PER_SLICE))
    sliced = sizes.withColumn("slice", F.floor((F.col("place") / 2.0**64 + 0.5) * slices))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        .select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("sent_before"))
    )
    same = lambda a, b, *keys: [a[k].eqNullSafe(b[k]) for k in keys]
    within = Window.partitionBy("source", "slice").orderBy("place")
    running = sliced.withColumn("sent_within", F.sum("size").over(within))
    queued = running.join(totals, same(running, totals, "source", "slice")).drop(totals["source"]).drop(totals["slice"])
    return queued.join(targets, same(queued, targets, "source")).select(
        "doc_id", queued["source"], "size", "place",
        (F.col("sent_before") + F.col("sent_within")).alias("sent"), "source_size", "target",
    )


def finish_time(sending: int | Column) -> Column:
    """Virtual finish time of a document the ``sending``-th time (from 0) its
    source is sent; null where the source has no target."""
    sent = F.col("sent") + F.lit(sending) * F.col("source_size")
    return F.when(F.col("target") > 0, sent / F.col("target"))


def last_finish_time(queue: DataFrame, max_repeats: int = 3) -> float:
    """The finish time at which the mix reaches its budget, the sum of targets.

    Documents are dealt into ranges of finish time.  Range totals show in
    which range the budget is reached; only that range is sorted.
    """
    sendings = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("sending")
    times = (
        queue.filter("size > 0").select("size", "sent", "source_size", "target", sendings)
        .select("size", finish_time(F.col("sending")).alias("finish"))
        .withColumn("range", F.floor(F.least("finish", F.lit(float(UNITS))) * RANGES_PER_UNIT))
    )
    budget = queue.groupBy("source").agg(F.max("target").alias("target")).agg(F.sum("target")).first()[0] or 0.0
    # Targets are floating-point shares of whole words; do not lose the last
    # document to rounding.
    budget += 1e-6 * budget
    order = Window.orderBy("range")
    crossing = (
        times.groupBy("range").agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
        .select("range", "last", (F.sum("words").over(order) - F.col("words")).alias("before"), F.sum("words").over(order).alias("total"))
    )
    full = crossing.filter(F.col("total") <= budget).agg(F.max("last")).first()[0] or 0.0
    partial = crossing.filter(F.col("total") > budget).orderBy("range").select("range", "before").first()
    if partial is None:
        return full
    inside = times.filter(F.col("range") == partial["range"])
    taken = inside.select("finish", (F.sum("size").over(Window.orderBy("finish")) + partial["before"]).alias("total"))
    return taken.filter(F.col("total") <= budget).agg(F.max("finish")).first()[0] or full


def mix_sources(docs: DataFrame, max_repeats: int = 3, **options) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken, place``
    with one row per input row; ``taken`` is ``copies * size``.  Null texts
    have size 0, null sources form one source, ties in the shuffled order are
    taken together, an empty table gives an empty result.
    """
    queue = stored(queue_documents(docs, max_repeats=max_repeats, **options), "mix-queue")
    last = last_finish_time(queue, max_repeats)
    copies = sum(F.when(finish_time(sending) <= last, 1).otherwise(0) for sending in range(max_repeats))
    return queue.withColumn("copies", copies.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "place"
    )


def draw_mix(docs: DataFrame, seed: int = 1, max_repeats: int = 3, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``.

    Finish times rise with the place in a source's queue, so what the mix takes
    of a source ends at one place for each time that it is sent.  These places
    are all that documents are compared with; no text is shuffled for it.
    Nulls, ties, repeated rows and empty tables are as in ``mix_sources``.
    """
    plan = mix_sources(docs, max_repeats=max_repeats, seed=seed, **options)
    ends = [F.max(F.when(F.col("copies") >= times, F.col("place"))).alias(f"_end_{times}") for times in range(1, max_repeats + 1)]
    last = stored(plan.groupBy(F.col("source").alias("_of")).agg(*ends), "mix-ends")
    place = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    taken = F.filter(F.array(*[f"_end_{times}" for times in range(1, max_repeats + 1)]), lambda end: place <= end)
    return docs.join(last, docs["source"].eqNullSafe(last["_of"])).withColumn("_taken", F.explode(taken)).select(*docs.columns)
