"""Mine phrases whose words stand together more often than chance explains.

Frequent phrases are found by partitioning.  The corpus is cut into ``SHARDS``
shards.  A phrase found ``support`` times in the corpus is found ``support /
SHARDS`` times in at least one of them, so the phrases that reach this lower
support in some shard are all that can be frequent.  These candidates are then
counted exactly over the whole corpus.  The number of shards is fixed, since
with more of them the lower support would fall to one; each is mined by as many
tasks as read it.

Until the exact count, phrases travel as 64-bit hashes.  A longer phrase can
only be frequent where the shorter ones inside it are.  Tasks test that with a
bitmap of fixed size, which may let phrases pass that are not frequent but never
holds back one that is.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.common import map_rows, stored

SHARDS = 8
CHUNK_BYTES = 2_000_000
HASHES_AT_ONCE = 4_000_000
PHRASES_AT_ONCE = 500_000
# The bitmap: this many words of 64 bits, chosen by the first bits of a hash.
WORD_BITS = 20
SPACE, PIECE_END = b" ."
_ENDS = ".,;:!?\n\x0b\x0c\r"
_TO_TWO = bytes.maketrans(f"\t{_ENDS}".encode(), bytes([SPACE] + [PIECE_END] * len(_ENDS)))
# Multipliers of two independent hashes; odd, so that they have inverses.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
RANK_SLICES = 64
# Decimals of 38 digits hold these products of counts exactly.
SCORE = "(CAST(1000 * a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its beginning and its last word."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed = (mixed + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


class Powers:
    """Powers of a multiplier and of its inverse, as many as asked for."""

    def __init__(self, multiplier: int):
        self.factors = multiplier, pow(multiplier, -1, 2**64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def __call__(self, size: int) -> list[np.ndarray]:
        while len(self.tables[0]) < size:
            steps = [np.uint64(pow(f, len(self.tables[0]), 2**64)) for f in self.factors]
            self.tables = [np.concatenate([t, t * step]) for t, step in zip(self.tables, steps)]
        return self.tables


_powers = [Powers(multiplier) for multiplier in MULTIPLIERS]


class Words:
    """The words of some texts: where they start and end in ``data``, which has
    A-Z in lower case, and in which piece each stands."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts).encode("utf-8")
        self.data = joined.lower().translate(_TO_TWO)
        self.codes = np.frombuffer(self.data, np.uint8)
        ends = self.codes == PIECE_END
        inside = np.concatenate([[False], ~(ends | (self.codes == SPACE)), [False]])
        self.starts, self.ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
        self.piece = np.cumsum(ends, dtype=np.int32)[self.starts]

    def hashes(self, which: int = 0) -> np.ndarray:
        """One of two hashes of every word: its bytes as a polynomial."""
        powers, inverses = _powers[which](len(self.codes))
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum((self.codes + np.uint64(1)) * powers[: len(self.codes)], out=sums[1:])
        found = (sums[self.ends] - sums[self.starts]) * inverses[self.starts]
        return _mix(found, found)

    def phrase(self, first: int, length: int) -> str:
        return b" ".join(self.data[self.starts[first] : self.ends[first + length - 1]].split()).decode()


def distinct(*hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index and the count of each distinct pair of two hashes."""
    first, second = hashes
    firsts, totals, left = [], [], np.arange(len(first))
    while len(left):  # once, unless different members share the first hash
        _, index, which = np.unique(first[left], return_index=True, return_inverse=True)
        same = second[left] == second[left[index]][which]
        firsts.append(left[index])
        totals.append(np.bincount(which[same], minlength=len(index)))
        left = left[~same]
    return np.concatenate([np.empty(0, np.int64), *firsts]), np.concatenate([np.empty(0, np.int64), *totals])


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bitmap[(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    return (words >> ((hashes >> np.uint64(58 - WORD_BITS)) & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrases_in(words: Words, bitmap: np.ndarray, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, first, hashes`` of the phrases of 2 to ``longest`` words, by the
    index of their first word, without those that hold one of up to ``known``
    words without a bit in ``bitmap``."""
    word = words.hashes()
    first = np.flatnonzero(_passes(bitmap, word))
    hashes = word[first]
    for length in range(2, longest + 1):
        # A phrase needs both the phrase without its last word and the next one.
        pairs = np.flatnonzero((first[1:] == first[:-1] + 1) & (words.piece[first[1:]] == words.piece[first[:-1]]))
        first = first[pairs]
        hashes = _mix(hashes[pairs], word[first + length - 1])
        if length <= known:
            keep = _passes(bitmap, hashes)
            first, hashes = first[keep], hashes[keep]
        yield length, first, hashes


def _chunks(batches: Iterator[list]) -> Iterator[tuple[str, Words]]:
    """Languages with the words of many texts at a time, in bounded memory."""
    held: dict[str, list[str]] = defaultdict(list)
    size = 0
    for langs, texts in batches:
        for lang, text in zip(langs, texts):
            held[lang].append(text or "")
            size += len(text or "") + 1
            if size >= CHUNK_BYTES:
                yield from ((lang, Words(part)) for lang, part in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, Words(part)) for lang, part in held.items())


def _counted(texts: DataFrame, count: Callable[[Words], Iterator[tuple[str, int]]]) -> DataFrame:
    """``lang, phrase, count``: the counts that ``count`` gives, summed."""

    def run(batches: Iterator[list]) -> Iterator[list]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[list]:
            for lang, counts in held.items():
                yield [[lang] * len(counts), list(counts), list(counts.values())]
            held.clear()

        for lang, words in _chunks(batches):
            counts = held[lang]
            for phrase, times in count(words):
                counts[phrase] += times
            if sum(map(len, held.values())) >= PHRASES_AT_ONCE:
                yield from flush()
        yield from flush()

    counted = map_rows(texts, ["lang", "text"], "lang string, phrase string, count long", run)
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, phrase, count`` of every single word."""

    def count(words: Words) -> Iterator[tuple[str, int]]:
        first, counts = distinct(words.hashes(0), words.hashes(1))
        spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), counts.tolist())
        return ((words.data[start:end].decode(), times) for start, end, times in spans)

    return _counted(texts, count)


def count_phrases(texts: DataFrame, bitmap: np.ndarray, longest: int) -> DataFrame:
    """``lang, phrase, count`` of the phrases of 2 to ``longest`` words that
    have a bit in ``bitmap``, as all phrases inside them have."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(words: Words) -> Iterator[tuple[str, int]]:
        other = words.hashes(1)
        for length, first, hashes in phrases_in(words, shared.value, longest, longest):
            second = other[first]
            for further in range(1, length):
                second = _mix(second, other[first + further])
            found, counts = distinct(hashes, second)
            for at, times in zip(first[found].tolist(), counts.tolist()):
                yield words.phrase(at, length), times

    return _counted(texts, count)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``hash`` values; at most 2**WORD_BITS rows
    reach the driver, whatever the input."""
    place = F.shiftrightunsigned("hash", 64 - WORD_BITS)
    bit = F.shiftrightunsigned("hash", 58 - WORD_BITS).bitwiseAND(F.lit(63)).cast("int")
    bits = hashes.groupBy(place.alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    bitmap = np.zeros(1 << WORD_BITS, np.uint64)
    rows = bits.toArrow()
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _hashed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[list]) -> Iterator[list]:
        for (found,) in batches:
            yield [Words(found).hashes().view(np.int64)]

    return map_rows(words, ["phrase"], "hash long", run)


def mine_shards(texts: DataFrame, bitmap: np.ndarray, shortest: int, longest: int, support: int, ranges: int) -> DataFrame:
    """``hash`` of the phrases of ``shortest`` to ``longest`` words that reach
    their share of ``support`` in a shard.  ``bitmap`` covers shorter phrases.

    Tasks count hashes in sorted arrays, cut into ``ranges`` of hash values;
    each range of a shard is then added up on its own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[list]) -> Iterator[list]:
        shard = TaskContext.get().partitionId() % SHARDS
        held: dict[str, list[np.ndarray]] = defaultdict(list)

        def flush() -> Iterator[list]:
            for lang, hashes in held.items():
                values, counts = np.unique(np.concatenate(hashes), return_counts=True)
                cuts = np.searchsorted(values, np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges))
                parts = [(i, v.tobytes(), c.tobytes()) for i, (v, c) in enumerate(zip(np.split(values, cuts), np.split(counts, cuts))) if len(v)]
                if parts:
                    yield [[lang] * len(parts), [shard] * len(parts), *zip(*parts)]
            held.clear()

        size = 0
        for lang, words in _chunks(batches):
            for length, _, hashes in phrases_in(words, shared.value, shortest - 1, longest):
                if length >= shortest:
                    held[lang].append(hashes)
                    size += len(hashes)
            if size >= HASHES_AT_ONCE:
                yield from flush()
                size = 0
        yield from flush()

    def add_up(batches: Iterator[list]) -> Iterator[list]:
        rows = (row for batch in batches for row in zip(*batch))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            values, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
            for *_, more, times in group:
                both = np.concatenate([values, np.frombuffer(more, np.uint64)])
                values, which = np.unique(both, return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, np.frombuffer(times, np.int64)])).astype(np.int64)
            yield [values[counts * SHARDS >= support].view(np.int64)]

    keys = ["range", "lang", "shard"]
    counted = map_rows(texts, ["lang", "text"], "lang string, shard int, range int, hashes binary, counts binary", count)
    dealt = counted.repartition(*keys).sortWithinPartitions(*keys)
    return map_rows(dealt, [*keys, "hashes", "counts"], "hash long", add_up)


def frequent_phrases(docs: DataFrame, longest: int = 5, support: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, count`` of all phrases of 1 to ``longest`` words found
    ``support`` times or more, and ``lang, n``: the words of each language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    ranges = max(1, (words.agg(F.sum("count")).first()[0] or 0) // HASHES_AT_ONCE)
    words = words.filter(F.col("count") >= support)
    bitmap = _bitmap(_hashed(words))
    # Pairs first: few are frequent, which leaves little to do for longer ones.
    for shortest, upto in [(2, 2), (3, longest)]:
        if shortest <= upto:
            bitmap |= _bitmap(mine_shards(texts, bitmap, shortest, upto, support, ranges))
    phrases = count_phrases(texts, bitmap, longest).filter(F.col("count") >= support)
    return stored(words.unionByName(phrases), "frequent-phrases"), totals


def _without_contained(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases less those inside a longer one that has ``share`` percent of
    their count.  If any longer one has, so has one with a single word more."""
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))
    around = phrases.select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    joined = phrases.join(around, ["lang", "phrase"], "left")
    return joined.filter(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("count"))).drop("longer")


def collocations(docs: DataFrame, longest: int = 5, support: int = 100, share: int = 100, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most``
    strongest phrases of 2 to ``longest`` words found ``support`` times or more.

    A phrase cut in two has the score ``1000 * a * n / (l * r)``, rounded down:
    ``a``, ``l`` and ``r`` count the phrase and its parts, ``n`` all words.  The
    weakest cut counts, of equals the earliest.  Equal scores are ranked by
    ``a``, then by phrase.  Phrases that mostly stand inside one longer frequent
    phrase are left out.

    Texts without a language form the language ``und``; null and empty texts
    have no words; repeated rows count each; other columns are ignored.
    """
    frequent, totals = frequent_phrases(docs, longest, support)
    phrases = _without_contained(frequent.filter("phrase LIKE '% %'"), share)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size(words)).alias("right"))
    side = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    counted = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    weakest = counted.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    # Ranked in slices first, so that no task sorts a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    sliced = weakest.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES)))
    leading = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
