"""Align the tokens of two tokenizers by the bytes they stand for.

Both id lists of a text cover the same bytes.  Wherever a token of each ends at
the same offset, the text is cut; the tokens between two cuts form a group and
are linked, each of one list with each of the other.  How many documents link a
pair of ids shows how reliably the two ids stand for each other.

Both vocabularies cut a text before every single space between two words, so
words are encoded and aligned by themselves, and usual ones only once a task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import join_counted, map_rows

AT_ONCE = 200
# A space after which a new part begins that both vocabularies encode by itself.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
# Parts up to this length are remembered, up to about this many at once.
USUAL_LENGTH = 40
REMEMBERED = 500_000
SHIFT = 32  # a pair of ids is one number: the first id above this bit
NONE = np.empty(0, np.int64)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


# How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level vocabulary, ids in the order of merging, from its JSON file;
    special tokens inside texts are plain text."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as stored:
            content = json.load(stored)
        special = {token["content"] for token in content["added_tokens"]}
        byte_of = _byte_of_character()
        vocabulary = {token: i for token, i in content["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.bytes[i] = spelled

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece vocabulary with byte pieces that puts a space in front."""

    def __init__(self, file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{file} has pieces that reach from one word into the next")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


NAMES = [str(i) for i in range(1 << 16)]


def align(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> tuple[list[str], list[int], Counter | None]:
    """The groups as ``a1,a2|b1``, the pairs of linked ids, each as often as it
    is linked, and those of long groups, counted."""
    groups, pairs, counted = [], [], None
    # How many tokens of ``b`` lie before each of their ends.  Ends ascend, so
    # those of ``a`` that are found here do too.
    before = dict(zip(accumulate(map(sizes_b.__getitem__, b)), count(1)))
    i = j = 0
    for m, n in enumerate(map(before.get, accumulate(map(sizes_a.__getitem__, a))), 1):
        if n is None:
            continue
        if m - i == 1 == n - j:
            x, y = a[i], b[j]
            groups.append(NAMES[x] + "|" + NAMES[y])
            pairs.append(x << SHIFT | y)
        else:
            left, right = a[i:m], b[j:n]
            groups.append(",".join([NAMES[x] for x in left]) + "|" + ",".join([NAMES[y] for y in right]))
            if len(left) * len(right) <= USUAL_LENGTH**2:
                pairs += [x << SHIFT | y for x in left for y in right]
            else:  # count equal ids first: a group may be long
                counted = counted or Counter()
                right_counts = Counter(right).items()
                for x, times in Counter(left).items():
                    for y, more in right_counts:
                        counted[x << SHIFT | y] += times * more
        i, j = m, n
    return groups, pairs, counted


class Aligner:
    """Aligns texts part by part with two vocabularies."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.tokens = ByteTokens(byte_tokenizer), PieceTokens(piece_model)
        self.sizes = [list(map(len, t.bytes)) for t in self.tokens]
        self.spelled = self.tokens[1].bytes.__getitem__
        self.known: dict[str, tuple | None] = {}

    def _aligned(self, part: str, a: list[int], b: list[int]) -> tuple | None:
        """``n_a, n_b, n_groups, groups, pairs, counted`` of one part, the pairs
        as bytes; None where the tokens do not spell it."""
        # Byte-level tokens spell any text; pieces may not.
        if b"".join(map(self.spelled, b)) != b" " + part.encode("utf-8"):
            return None
        groups, pairs, counted = align(a, b, *self.sizes)
        return len(a), len(b), len(groups), ";".join(groups), array("q", pairs).tobytes(), counted

    def documents(self, texts: list[str]) -> Iterator[tuple]:
        """``n_a, n_b, n_groups, groups, pairs, times`` of each text."""
        split = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(new, map(self._aligned, new, *(t.encode(new) for t in self.tokens))))
        for parts in split:
            entries = list(map(self.known.__getitem__, parts))
            if not entries or None in entries:
                yield 0, 0, 0, "", NONE, NONE
                continue
            n_a, n_b, n_groups, groups, pairs, counted = zip(*entries)
            linked, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
            if any(counted):
                links = Counter(dict(zip(linked.tolist(), times.tolist())))
                for more in filter(None, counted):
                    links.update(more)
                linked, times = (np.fromiter(x, np.int64, len(links)) for x in (links.keys(), links.values()))
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), linked, times
        for part in new:
            if len(part) > USUAL_LENGTH:
                del self.known[part]


_loaded: dict[tuple[str, str], Aligner] = {}


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, pairs, times`` for each text.

    ``groups`` joins the groups ``a1,a2|b1`` by semicolons; ``pairs`` holds the
    linked pairs of ids, each as one number, and ``times`` how often each is
    linked.  A text that is null or empty, or that the tokens of either list do
    not spell exactly, has no tokens.  Repeated rows are aligned each; other
    columns are ignored.
    """
    files = byte_tokenizer, piece_model

    def run(batches: Iterator[list]) -> Iterator[list]:
        if files not in _loaded:
            _loaded[files] = Aligner(*files)
        for ids, texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                found = _loaded[files].documents(texts[start : start + AT_ONCE])
                yield list(zip(*((doc_id, *row) for doc_id, row in zip(ids[start:], found))))

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    return map_rows(docs, ["doc_id", "text"], schema, run)


def pair_strength(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents link each pair of ids, and
    whether no other pair with the same first id has more."""
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    first = F.shiftright("pair", SHIFT)
    # One row per id of the vocabulary.
    most = pairs.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return pairs.join(F.broadcast(most), first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, strength: DataFrame, row: str) -> DataFrame:
    """``row, n_links, n_best, count_sum`` for each row of ``aligned`` with
    links: how many there are, how many join an id to its best partner, and the
    sum of their documents.  ``row`` names a column that tells rows apart."""
    links = aligned.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(row, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return join_counted(links, strength, "pair", "documents").groupBy(row).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
