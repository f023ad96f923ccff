"""I-Match document fingerprints with randomised lexicons.

Terms that are neither common nor rare identify a text.  Of these, the sorted
distinct terms that fall into a random subset of the lexicon are hashed; a
small edit changes some of these hashes and leaves others.  The subsets are
thinned for longer texts, so that each holds about one term of a text and
edits of a given share weigh the same at every length.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import map_rows

TERM = re.compile(r"\w+")
LEXICONS = 32
STEPS = 16
DIGITS = 8
TERMS_AT_ONCE = 1_000_000


def terms_of(text: str | None) -> set[str]:
    return set(TERM.findall((text or "").lower()))


def build_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1, least_documents: int = 2) -> list[str]:
    """The terms that occur in a share of documents between ``rarest`` and
    ``commonest``, that is, within a band of inverse document frequency.

    Frequencies are counted over all documents.  However large the corpus, the
    lexicon holds at most the mean number of distinct terms in a document,
    divided by ``rarest``.
    """

    def count(batches: Iterator[list]) -> Iterator[list]:
        counts: Counter = Counter()
        for (texts,) in batches:
            for text in texts:
                counts.update(terms_of(text))
                if len(counts) >= TERMS_AT_ONCE:
                    yield [list(counts), list(counts.values())]
                    counts.clear()
        yield [list(counts), list(counts.values())]

    total = docs.count()
    frequencies = map_rows(docs, ["text"], "term string, documents long", count).groupBy("term").agg(F.sum("documents").alias("documents"))
    band = F.col("documents").between(max(least_documents, rarest * total), max(least_documents, commonest * total))
    return sorted(row["term"] for row in frequencies.filter(band).select("term").toLocalIterator())


def thinning(term: str) -> np.ndarray:
    """How far each random lexicon can be thinned before it loses the term:
    every step halves a lexicon."""
    draws = np.frombuffer(hashlib.blake2b(term.encode("utf-8"), digest_size=2 * LEXICONS).digest(), np.uint16)
    return (16 - np.ceil(np.log2(draws.astype(np.float64) + 1))).astype(np.int8)


class Fingerprinter:
    """Computes fingerprints with one lexicon."""

    def __init__(self, lexicon: Sequence[str]):
        self.lexicon = lexicon
        self.place = {term: i for i, term in enumerate(lexicon)}
        self.steps = np.array([thinning(term) for term in lexicon]).reshape(-1, LEXICONS)

    def __call__(self, text: str | None) -> str:
        """``step:hashes``: the step of thinning that suits the text, and for
        each random lexicon its hashes at this and all further steps.

        A hash is followed by the last step at which it holds, as a letter or
        digit; the hashes of a lexicon stand in the order of these steps, those
        of different lexicons are comma-joined.  A text without terms of the
        lexicon is judged by all its terms; one without any has the
        fingerprint ``-``.
        """
        terms = terms_of(text)
        places = sorted(map(self.place.__getitem__, self.place.keys() & terms))
        if places:
            chosen, steps = [self.lexicon[i] for i in places], self.steps[places]
        elif terms:
            chosen = sorted(terms)
            steps = np.array([thinning(term) for term in chosen])
        else:
            return "-"
        step = min(len(chosen).bit_length(), STEPS)
        return f"{step}:" + ",".join(self._hashes(chosen, steps, step))

    @staticmethod
    def _hashes(terms: list[str], steps: np.ndarray, least: int) -> list[str]:
        held: list[list[tuple[int, str]]] = [[] for _ in range(LEXICONS)]
        rows, lexicons = np.nonzero(steps >= least)
        for i, lexicon, last in zip(rows.tolist(), lexicons.tolist(), steps[rows, lexicons].tolist()):
            held[lexicon].append((last, terms[i]))
        return ["".join(_hash_until(last, part) for last in sorted({last for last, _ in part})) for part in held]


def _hash_until(last: int, held: list[tuple[int, str]]) -> str:
    return xxhash.xxh32_hexdigest(" ".join(term for step, term in held if step >= last)) + np.base_repr(last, 36)


def _hash_at(step: int, hashes: str) -> str:
    """The hash of one lexicon at a step; empty if no term is left there."""
    for end in range(DIGITS, len(hashes), DIGITS + 1):
        if int(hashes[end], 36) >= step:
            return hashes[end - DIGITS : end]
    return ""


def likeness(left: str | None, right: str | None) -> float:
    """Share of equal hashes, from 0 to 1, of those that either text has.

    Both are compared at the step of the text with more terms.
    """
    if left is None or right is None:
        return 0.0
    if left == right:
        return 1.0
    if "-" in (left, right):
        return 0.0
    (a, left), (b, right) = (x.split(":") for x in (left, right))
    step = max(int(a), int(b))
    pairs = [(_hash_at(step, x), _hash_at(step, y)) for x, y in zip(left.split(","), right.split(","))]
    present = [pair for pair in pairs if pair != ("", "")]
    return sum(x == y for x, y in present) / len(present) if present else 0.0


def fingerprint_texts(rows: DataFrame, columns: Sequence[str], lexicon: Sequence[str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, for each text column, its fingerprint as
    ``<column>_fingerprint``.  Null texts count as empty; other columns are
    left out."""
    shared = rows.sparkSession.sparkContext.broadcast(list(lexicon))
    made: list[Fingerprinter] = []

    def run(batches: Iterator[list]) -> Iterator[list]:
        if not made:
            made.append(Fingerprinter(shared.value))
        for batch in batches:
            # Texts that a batch holds more than once are fingerprinted once.
            prints = {text: made[0](text) for text in set().union(*batch[len(keep) :])}
            yield batch[: len(keep)] + [[prints[text] for text in texts] for texts in batch[len(keep) :]]

    kept = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep)
    prints = ", ".join(f"`{name}_fingerprint` string" for name in columns)
    return map_rows(rows, [*keep, *columns], f"{kept}, {prints}", run)


def likeness_of(left: Column, right: Column) -> Column:
    """``likeness`` as a column."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return compare(left, right)
