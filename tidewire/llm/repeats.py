"""Remove long passages that occur more than once anywhere in the corpus.

Strings are sorted into buckets of equal content the way suffix sorting by
bucket-pointer refinement does it: positions start in buckets of short grams,
and the bucket of a longer string follows from the buckets found before at the
position and at a later offset.  Bucket identifiers are hashes, so tasks agree
on them without a common sort, and Spark groups them; buckets with a single
member are settled and drop out before the next refinement.  Those that decide
what is removed have 128 bits, so that different strings don't meet by chance
in trillions; the others, of 64 bits, only say where to look closer:

1. Every string of the wanted length has a marker, the least gram hash in its
   middle.  Equal strings have equal markers with equal surroundings, so only
   markers whose surroundings repeat are followed.
2. Around those, short runs of string starts are compared as a whole: if all
   the text they cover repeats, all repeat; if the text common to them does
   not, none does.
3. What is left, at the borders of repeated passages, is compared one by one;
   of equal surroundings one copy stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import join_counted, map_rows, stored

GRAM = 8
CHUNK_BYTES = 1_000_000
FILTER_WORDS = 1 << 18
SEEDS = np.uint64(0), np.uint64(0xA0761D6478BD642F)  # one for each half of a 128-bit identifier


def _refine(here: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers from those at a position and at a later offset."""
    mixed = here * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += later
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def buckets(data: np.ndarray, length: int, seed: np.uint64 = SEEDS[0]) -> np.ndarray:
    """Bucket identifiers of the ``length`` bytes from every position on."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    if length == GRAM:
        grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)).view("<u8").ravel()
        return _refine(grams ^ seed, grams >> np.uint64(31))
    half = max(GRAM, (length + 1) // 2)
    shorter = buckets(data, half, seed)
    return _refine(shorter[: len(data) - length + 1], shorter[length - half :])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


class Passages:
    """Positions and buckets for strings of one length (at least 40, a
    multiple of 8)."""

    def __init__(self, length: int):
        if length < 40 or length % 8:
            raise ValueError("the length must be a multiple of 8 and at least 40")
        self.length = length
        self.quarter = length // 4
        self.run = length // 8  # string starts compared as a whole

    def markers(self, data: np.ndarray) -> np.ndarray:
        """The marker position of the string at every position."""
        if len(data) < self.length:
            return np.empty(0, np.int64)
        grams = buckets(data, GRAM)
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        least = _window_minimum(order[self.quarter :], 2 * self.quarter)[: len(data) - self.length + 1]
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def surroundings(self, data: np.ndarray, markers: np.ndarray) -> np.ndarray:
        """Buckets of the text around markers that all their strings share."""
        return buckets(data, 2 * self.quarter)[markers - self.quarter]

    def runs(self, data: np.ndarray, followed: np.ndarray) -> np.ndarray:
        """First positions of the runs that hold the strings of the markers
        ``followed``; may lie before the text."""
        markers = self.markers(data)
        starts = np.flatnonzero(np.isin(markers, followed))
        first = markers[starts] - 3 * self.quarter + 1
        return np.unique(first + (starts - first) // self.run * self.run)

    def run_buckets(self, data: np.ndarray, runs: np.ndarray, unique: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run the buckets of the text common to its strings and of
        all the text they cover, the latter in two halves.  Where it leaves the
        text, ``unique`` stands in for it."""
        length, run = self.length, self.run
        halves = [buckets(data, length // 2, seed) for seed in SEEDS]
        half = halves[0]
        common = _refine(half[runs + run - 1], half[runs + length // 2])
        inside = (runs >= 0) & (runs + length + run - 1 <= len(data))
        whole = unique.copy()
        at = runs[inside]
        for k, half in enumerate(halves):
            whole[inside, k] = _refine(_refine(half[at], half[at + length // 2]), half[at + length // 2 + run - 1])
        return common, whole

    def strings(self, data: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All string starts in runs, and their buckets in two halves."""
        starts = np.unique((runs[:, None] + np.arange(self.run)).ravel())
        starts = starts[(starts >= 0) & (starts + self.length <= len(data))]
        return starts, np.stack([buckets(data, self.length, seed)[starts] for seed in SEEDS], axis=1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _signed(values: np.ndarray) -> list[int]:
    return values.astype(np.uint64).view(np.int64).tolist()


def _joined(halves: np.ndarray) -> list[bytes]:
    """128-bit identifiers from rows of two halves."""
    return np.ascontiguousarray(halves).view("V16").ravel().tolist()


def _marked(docs: DataFrame, passages: Passages) -> DataFrame:
    """``doc_id, at, bucket``: each marker with the bucket of its surroundings."""

    def chunks(ids: list, texts: list) -> Iterator[tuple[list, list[bytes]]]:
        held, size = ([], []), 0
        for doc_id, text in zip(ids, texts):
            data = (text or "").encode("utf-8")
            if len(data) >= passages.length:
                held[0].append(doc_id)
                held[1].append(data)
                size += len(data)
            if size >= CHUNK_BYTES:
                yield held
                held, size = ([], []), 0
        if size:
            yield held

    def run(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            for doc_ids, parts in chunks(ids, texts):
                data = np.frombuffer(b"".join(parts), np.uint8)
                sizes = np.array([len(part) for part in parts])
                firsts = np.cumsum(sizes) - sizes
                of = np.repeat(np.arange(len(parts)), sizes)[: len(data) - passages.length + 1]
                inside = np.arange(len(of)) + passages.length <= (firsts + sizes)[of]  # strings end with their text
                markers = np.unique(passages.markers(data)[inside])
                owner = np.searchsorted(firsts, markers, side="right") - 1
                found = passages.surroundings(data, markers)
                yield [np.array(doc_ids)[owner].tolist(), (markers - firsts[owner]).tolist(), _signed(found)]

    return map_rows(docs, ["doc_id", "text"], "doc_id long, at int, bucket long", run)


def _repeated(rows: DataFrame, bucket: str) -> DataFrame:
    """The rows whose bucket has other members, with their number in ``members``."""
    counted = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    return join_counted(rows, stored(counted, "repeated-buckets", "zstd"), bucket, "members")


def _id_bit() -> tuple[Column, Column]:
    """Word and mask of an id's bit in a bitmap over hashed ids."""
    place = F.xxhash64("doc_id")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(place, 32), F.lit(63)).cast("int"))
    return F.pmod(place, F.lit(FILTER_WORDS)), mask


def _with_flag(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text, _listed``: false only for documents not among ``ids``,
    so that those need no join.  The bitmap has at most ``FILTER_WORDS`` rows
    whatever the input, and so it can go to every task."""
    word, mask = _id_bit()
    bitmap = ids.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    rows = docs.select("doc_id", "text", word.alias("_word"), mask.alias("_mask"))
    joined = rows.join(F.broadcast(stored(bitmap, "id-filter")), "_word", "left")
    return joined.select("doc_id", "text", (F.coalesce("_bits", F.lit(0)).bitwiseAND(F.col("_mask")) != 0).alias("_listed"))


def _places(rows: DataFrame, at: str) -> DataFrame:
    return stored(rows.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(at).alias("places")), "places")


def _with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, text, places`` for the documents that have places."""
    listed = _with_flag(docs, places.select(F.col("_id").alias("doc_id"))).filter("_listed")
    return listed.join(places, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "places")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, start, end``: stretches of bytes, which may overlap, made of
    strings of ``length`` bytes that also start elsewhere."""
    passages = Passages(length)
    markers = stored(_marked(docs, passages), "markers", "zstd")
    followed = _places(_repeated(markers, "bucket"), "at")

    def compare_runs(batches: Iterator[list]) -> Iterator[list]:
        for batch in batches:
            for doc_id, text, places in zip(*batch):
                data = _bytes(text)
                runs = passages.runs(data, np.array(places))
                # A name for text that no other run can cover.
                name = np.frombuffer(hashlib.blake2b(str(doc_id).encode(), digest_size=16).digest(), np.uint64)
                unique = _refine(np.stack([runs.astype(np.uint64)] * 2, axis=1), name)
                common, whole = passages.run_buckets(data, runs, unique)
                yield [[doc_id] * len(runs), runs.tolist(), _signed(common), _joined(whole)]

    def compare_strings(batches: Iterator[list]) -> Iterator[list]:
        for batch in batches:
            for doc_id, text, places in zip(*batch):
                starts, found = passages.strings(_bytes(text), np.array(places))
                yield [[doc_id] * len(starts), starts.tolist(), _joined(found)]

    columns = ["doc_id", "text", "places"]
    runs = stored(map_rows(_with_places(docs, followed), columns, "doc_id long, at int, common long, whole binary", compare_runs), "runs", "zstd")
    # Copies are counted before anything is sorted by what they have in common.
    alike = stored(runs.groupBy("common", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "at")).alias("one")), "runs-alike")
    repeated = alike.filter("copies > 1").select("whole", "copies")
    settled = join_counted(runs.select("doc_id", "at", "whole"), repeated, "whole", "copies")
    settled = settled.select("doc_id", F.col("at").alias("start"), (F.col("at") + length + passages.run - 1).alias("end"))
    kinds = alike.groupBy("common").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    borders = _places(join_counted(alike.select("common", "one"), kinds, "common", "kinds").select("one.*"), "at")
    strings = stored(map_rows(_with_places(docs, borders), columns, "doc_id long, at int, bucket binary", compare_strings), "strings", "zstd")
    single = _repeated(strings, "bucket").select("doc_id", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return settled.unionByName(single)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal stretches covered by the given ones; touching ones are joined."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return list(zip(starts[np.concatenate(([0], new))].tolist(), reach[np.concatenate((new - 1, [len(reach) - 1]))].tolist()))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, starts, ends, kept``: each text as UTF-8 bytes without
    every byte that a repeated string of ``length`` bytes covers, and where the
    removed stretches were.

    ``kept`` may break a character where a repeated string does.  Strings are
    judged on the input; texts shorter than ``length`` and null texts stay as
    they are.  Ids must be unique; other columns are ignored.
    """
    spans = repeated_spans(docs, length)
    spans = stored(spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("places")), "repeats")
    flagged = _with_flag(docs, spans.select(F.col("_id").alias("doc_id")))
    listed = flagged.filter("_listed").join(spans, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "text", F.col("places.start").alias("starts"), F.col("places.end").alias("ends")
    )
    nothing = F.lit(None).cast("array<int>")
    rest = flagged.filter("NOT _listed").select("doc_id", "text", nothing.alias("starts"), nothing.alias("ends"))

    def run(batches: Iterator[list]) -> Iterator[list]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(*batch):
                data, kept, at = (text or "").encode("utf-8"), [], 0
                removed = merged(np.array(starts or [], np.int64), np.array(ends or [], np.int64))
                for start, end in removed:
                    kept.append(data[at:start])
                    at = end
                rows.append((doc_id, len(data), [a for a, _ in removed], [b for _, b in removed], b"".join([*kept, data[at:]])))
            if rows:
                yield list(zip(*rows))

    schema = "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary"
    return map_rows(listed.unionByName(rest), ["doc_id", "text", "starts", "ends"], schema, run)
