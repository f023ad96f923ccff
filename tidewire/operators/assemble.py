"""Reassembly of multi-sentence messages from their fragments.

Rule, per key (source topic, radio channel, sequence id) in arrival order:
a line with no parsable header, or a total of 1, is a message by itself;
any other line is appended to the key's buffer after discarding a buffer
whose last line arrived ``ttl_seconds`` or more earlier; once the buffer
holds at least the arriving line's total, it is emitted sorted by fragment
number and cleared.  Lines left in a buffer never form a message.

Batch form.  A gap of ``ttl_seconds`` or more starts a new *session*: the
buffer is always empty at a session start.  In a session whose lines share
one total ``T`` the buffer simply fills in consecutive chunks of
``max(T, 1)`` lines, so a line's message is ``index_in_session // T``: a
closed form over two ordered scans (see ``scan.py``) that stays parallel
for hot keys.  Sessions mixing totals, as those of busy keys do, are worked
through in chunks (see ``mixed_totals.py``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.fence import fence
from tidewire.operators.lines import ARRIVAL_ORDER, tag_columns, with_header, with_sentence, with_sentence_facts
from tidewire.operators.mixed_totals import number_mixed_messages
from tidewire.operators.scan import ordered_scan, time_bucket
from tidewire.session import materialize

FRAGMENT_KEY = ["source_topic", "channel", "seq_id"]
MESSAGE_COORDS = ["source_topic", "partition", "offset", "arrival_ts"]


def annotate_lines(cleaned: DataFrame, verify_checksum: bool = True) -> DataFrame:
    """Cleaned lines with header, tag and sentence facts used downstream.

    The result feeds both the single-line and the fragment branch, so it is
    persisted (memory, spilling to disk) to parse every line once.
    """
    out = with_header(with_sentence(cleaned))
    out = out.withColumns(tag_columns(F.col("line"), F.col("arrival_ts")))
    facts = fence(with_sentence_facts(out, verify_checksum=verify_checksum).drop("_sentence"))
    return facts if facts.isStreaming else facts.persist(StorageLevel.MEMORY_AND_DISK)


def line_struct() -> Column:
    return F.struct(
        F.col("num"),
        F.col("_pos"),
        F.col("line"),
        F.col("total"),
        F.col("well_formed"),
        F.col("checksum_ok"),
        F.col("payload"),
        F.col("fill"),
        F.col("received_timestamp"),
        F.col("source_station"),
    )


def message_columns(lines: str) -> list[Column]:
    """Message-level columns from an array of line structs in message order
    (fields as built by ``line_struct``)."""
    n = F.size(lines)
    nums_ok = F.transform(lines, lambda x: x["num"]) == F.sequence(F.lit(1), n)
    totals_ok = F.forall(lines, lambda x: x["total"] == n)
    return [
        F.transform(lines, lambda x: x["line"]).alias("lines"),
        n.alias("n_lines"),
        F.exists(lines, lambda x: ~x["well_formed"]).alias("bad_sentence"),
        F.exists(lines, lambda x: ~x["checksum_ok"]).alias("bad_checksum"),
        (~(nums_ok & totals_ok)).alias("bad_fragments"),
        F.array_join(F.transform(lines, lambda x: x["payload"]), "").alias("payload"),
        F.element_at(lines, -1)["fill"].alias("fill"),
        F.element_at(lines, 1)["received_timestamp"].alias("received_timestamp"),
        F.element_at(lines, 1)["source_station"].alias("source_station"),
    ]


def fragment_sessions(frags: DataFrame, ttl_seconds: int, bucket_seconds: int,
                      key: list[str] | None = None) -> DataFrame:
    """Fragments with ``_pos`` (arrival index in key), ``_sess`` and ``_idx``."""
    key = key or FRAGMENT_KEY
    frags = frags.withColumn("_bucket", time_bucket(F.col("arrival_ts"), bucket_seconds)).withColumn(
        "_t", F.unix_micros("arrival_ts")
    )
    frags = ordered_scan(
        frags,
        key,
        ARRIVAL_ORDER,
        "_bucket",
        previous={"_prev_t": F.col("_t")},
        running_sum={"_n": F.lit(1)},
    ).withColumn("_pos", F.col("_n") - 1)
    starts = F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= ttl_seconds * 1_000_000)
    frags = ordered_scan(
        frags, key, ARRIVAL_ORDER, "_bucket", running_max={"_sess": F.when(starts, F.col("_pos"))}
    )
    return materialize(frags.withColumn("_idx", F.col("_pos") - F.col("_sess")))


def _assign_messages(frags: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Adds ``_msg`` (session index of the message's first line, null where it
    never completes) and ``_open`` (the line's session is its key's last)."""
    key = key or FRAGMENT_KEY
    skey = [*key, "_sess"]
    sessions = frags.groupBy(*skey).agg(
        F.count(F.lit(1)).alias("_sn"), F.min("total").alias("_tmin"), F.max("total").alias("_tmax")
    )
    last = sessions.groupBy(*key).agg(F.max("_sess").alias("_last_sess"))
    sessions = sessions.join(last, key).withColumn("_open", F.col("_sess") == F.col("_last_sess"))
    frags = frags.join(sessions.drop("_last_sess"), skey)

    uniform = frags.filter(F.col("_tmin") == F.col("_tmax"))
    size = F.greatest(F.col("_tmin"), F.lit(1)).cast("long")
    chunk = F.floor(F.col("_idx") / size)
    uniform = uniform.withColumn(
        "_msg", F.when((chunk + 1) * size <= F.col("_sn"), chunk * size).cast("long")
    )
    # When no session mixes totals the plan stays free of Python.  The check
    # reads the small session table.
    if sessions.filter(F.col("_tmin") != F.col("_tmax")).limit(1).count() == 0:
        return uniform
    return uniform.unionByName(number_mixed_messages(frags.filter(F.col("_tmin") != F.col("_tmax")), skey))


def assemble_messages(
    annotated: DataFrame, ttl_seconds: int = 30, bucket_seconds: int = 3600, extra_keys: list[str] | None = None,
    keep_places: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Assembled messages and the fragment lines that never joined one.

    Messages carry the completing line's coordinates, ``lines`` (cleaned, in
    emitted order), ``n_lines`` and the facts the decoder needs.  Leftover
    lines carry ``reason`` 'expired' (discarded after an idle gap) or 'open'
    (still buffered at the end of the input).

    ``extra_keys`` adds columns to the fragment key (for example
    ``source_station``, so that copies of one message heard by two stations
    with the same sequence id are not mixed); null values form their own key.
    With ``keep_places`` messages also carry ``places``: where each of their
    lines was read and when it arrived.
    """
    place = F.struct("partition", "offset", "arrival_ts")
    extra = list(extra_keys or [])
    key = [*FRAGMENT_KEY, *[f"_k_{c}" for c in extra]]
    annotated = annotated.withColumns({f"_k_{c}": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in extra})
    alone_cond = F.col("total").isNull() | (F.col("total") == 1)
    alone = annotated.filter(alone_cond).select(
        *MESSAGE_COORDS,
        F.array("line").alias("lines"),
        F.lit(1).alias("n_lines"),
        (~F.col("well_formed")).alias("bad_sentence"),
        (~F.col("checksum_ok")).alias("bad_checksum"),
        (~F.coalesce((F.col("total") == 1) & (F.col("num") == 1), F.lit(False))).alias("bad_fragments"),
        F.col("payload"),
        F.col("fill"),
        F.col("received_timestamp"),
        F.col("source_station"),
        *([F.array(place).alias("places")] if keep_places else []),
    )

    frags = fragment_sessions(annotated.filter(~alone_cond), ttl_seconds, bucket_seconds, key)
    frags = _assign_messages(frags, key)
    grouped = frags.filter(F.col("_msg").isNotNull()).groupBy(*key, "_sess", "_msg")
    msgs = grouped.agg(
        F.array_sort(F.collect_list(line_struct())).alias("_ls"),
        F.max_by(F.struct(*MESSAGE_COORDS), F.col("_pos")).alias("_c"),
        *([F.collect_list(place).alias("places")] if keep_places else []),
    )
    assembled = msgs.select(
        *[F.col("_c")[c].alias(c) for c in MESSAGE_COORDS], *message_columns("_ls"), *(["places"] if keep_places else [])
    )
    leftovers = frags.filter(F.col("_msg").isNull()).select(
        "source_topic",
        "partition",
        "offset",
        "arrival_ts",
        "channel",
        "seq_id",
        "num",
        "total",
        F.when(F.col("_open"), "open").otherwise("expired").alias("reason"),
    )
    return alone.unionByName(assembled), leftovers
