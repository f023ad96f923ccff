"""SimHash near-duplicates by tiled exact comparison.

Equal fingerprints are one node.  Two fingerprints that differ in at most
``radius`` bits agree in at least one of ``radius + 1`` blocks of bits, so
only those sharing a block value need comparing.  Within such a bucket they
are sorted by population count and compared tile against tile, by exclusive-or
and bit count; tile pairs whose population counts lie further apart than the
radius are skipped.  Buckets with very many fingerprints are cut into chunks,
and every pair of chunks becomes a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import TEXTS_AT_ONCE, map_rows, stored
from tidewire.operators.components import connected_components

TILE = 256
LEAST_CHUNK = 1024


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are lower-cased in A-Z.  A text with fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: each text's fingerprint as a signed long."""

    def run(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            prints = np.array([fingerprint(text or "", shingle_words) for text in texts], dtype=np.uint64)
            yield [ids, prints.view(np.int64).tolist()]

    return map_rows(docs, ["doc_id", "text"], "doc_id long, bits long", run, most=TEXTS_AT_ONCE)


def _join(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked members; ``labels`` holds each one's least member."""
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        for side in (left, right):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        labels[:] = labels[labels]
        if np.array_equal(before, labels):
            return


def link_within(bits: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the least index it is linked to through pairs at
    most ``radius`` bits apart, all within this array."""
    counts = np.bitwise_count(bits)
    order = np.argsort(counts, kind="stable")
    bits, counts = bits[order], counts[order].astype(np.int64)
    labels = np.arange(len(bits))
    for a in range(0, len(bits), TILE):
        for b in range(a, len(bits), TILE):
            if counts[b] - counts[min(a + TILE, len(bits)) - 1] > radius:
                break  # later tiles have still more bits set
            apart = np.bitwise_count(bits[a : a + TILE, None] ^ bits[None, b : b + TILE])
            left, right = np.nonzero(apart <= radius)
            left, right = left + a, right + b
            new = labels[left] != labels[right]
            if new.any():
                _join(labels, left[new], right[new])
    least = np.empty(len(bits), np.int64)
    least[order] = order[labels]
    return least


def near_links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """``left, right``: links that join all nodes (``node, bits``, each
    fingerprint once) at most ``radius`` bits apart, directly or through
    others; at most one per node and tile of comparison."""
    blocks = radius + 1
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    rows = nodes.select("node", "bits", F.explode(F.array(*parts)).alias("bucket")).select("node", "bits", "bucket.*")
    # Only buckets far above the average are cut; few can be.
    sizes = rows.groupBy("block", "value").count()
    mean = sizes.agg(F.avg("count")).first()[0] or 0
    chunk = max(LEAST_CHUNK, int(8 * mean))
    large = sizes.filter(F.col("count") > chunk).select("block", "value", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    rows = rows.join(large, ["block", "value"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    rows = rows.withColumn("pair", F.explode(pairs)).select("block", "value", "pair.a", "pair.b", "node", "bits")
    keys = ["block", "value", "a", "b"]
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[list]) -> Iterator[list]:
        held = np.empty((0, 6), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.array(batch, np.int64).T])
            # The last bucket may go on in the next batch.
            last = np.flatnonzero((held[:, :4] != held[-1, :4]).any(axis=1))
            whole = last[-1] + 1 if len(last) else 0
            yield links(held[:whole])
            held = held[whole:]
        yield links(held)

    def links(rows: np.ndarray) -> list:
        left, right = [], []
        if len(rows):
            borders = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            starts = np.concatenate(([0], borders))
            ends = np.concatenate((borders, [len(rows)]))
            several = ends - starts > 1
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                members = rows[start:end]
                least = link_within(members[:, 5].view(np.uint64) if members.flags.c_contiguous else members[:, 5].astype(np.uint64), radius)
                linked = np.flatnonzero(least != np.arange(len(least)))
                left.extend(members[linked, 4].tolist())
                right.extend(members[least[linked], 4].tolist())
        return [left, right]

    return map_rows(dealt, [*keys, "node", "bits"], "left long, right long", run)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` the smallest id
    reachable through fingerprints at most ``radius`` bits apart, the
    document's own included.  Null and empty texts share fingerprint 0; other
    columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(near_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the
    smallest id stays.  Rows that repeat an id count as one document."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    spare = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(stored(spare, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
