"""Drop lines that many documents share.

Lines are compared without outer white space and without regard to the case of
A-Z.  Every document sends each of its lines once, as a digest; digests are
counted over all documents, and the lines of those that too many documents hold
are dropped by their position.  One document, that with the largest id, keeps
them.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import WHITE_SPACE, join_counted, stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normalised(line: Column) -> Column:
    """A line without outer white space, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # Only for pure ASCII does ``lower`` change nothing but A-Z.
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without(lines: Column, dropped: Column) -> Column:
    """An array without the places in ``dropped``, ascending from 0: the
    stretches between them, joined."""

    def stretch(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_shared_lines(docs: DataFrame, least_documents: int = 3, least_chars: int = 20) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: each text without the lines that
    ``least_documents`` documents or more hold.

    Lines of fewer than ``least_chars`` code points always stay.  ``n_lines``
    counts lines before dropping; a null or empty text is one empty line.  Rows
    that repeat an id count as documents of their own, and all rows of the
    largest id keep a line; so do rows without an id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    keys = F.transform(F.transform(_lines(F.col("text")), normalised), lambda key: F.when(F.length(key) >= least_chars, F.md5(key)))
    keyed = stored(rows.select("doc_id", "version", keys.alias("keys")), "line-keys")
    held = keyed.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    shared = stored(shared.filter(F.col("documents") >= least_documents), "shared-lines")
    lines = keyed.select("doc_id", "version", F.posexplode("keys").alias("place", "key")).filter("key IS NOT NULL")
    surplus = join_counted(lines, shared, "key", "documents").filter("doc_id < keeper")
    dropped = surplus.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    # Hashing the short lists of places spares sorting the texts.
    found = rows.join(dropped.hint("shuffle_hash"), ["doc_id", "version"], "left")
    kept = _with(_lines(F.col("text")), lambda lines: F.array_join(_without(lines, F.col("dropped")), "\n"))
    return found.select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"),
    )
