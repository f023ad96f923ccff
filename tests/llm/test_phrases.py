"""Phrases against a plain recount.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewire.llm import phrases
from tidewire.llm.phrases import collocations

DOCS = "text string, lang string, phrase string, count int, rank string"


def expected(rows, longest, support, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for length in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 100 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def corpus(n=400):
    rng = random.Random(5)
    words = "The the river RIVER bank of old mill é É 中文   a\x00b x-y \x1c".split(" ")
    mark = lambda: rng.choice(["", "", "", "", ",", ".", "\n", "\t", "!\r\n", "\x0b", " . "])
    text = lambda: " ".join(rng.choice(words) + mark() for _ in range(rng.randint(0, 60)))
    rows = [(text() + " once upon a time there was" * rng.randint(0, 2), rng.choice(["en", "en", "en", "und", None, "fr"])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), ("...", "de"), ("a a a a a a a a", "aa")] * 2


@pytest.mark.parametrize("support, most", [(100, 2000), (4, 50), (1, 2000)])
def test_equals_a_plain_recount(spark, support, most):
    rows = corpus() if support > 1 else corpus(30)
    docs = spark.createDataFrame([(t, lang, "x", 1, "y") for t, lang in rows], DOCS).repartition(5)
    found = collocations(docs, support=support, most=most).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, support, most)
    assert support > 1 or len(found) > 100


def test_members_that_share_a_hash_are_counted_apart():
    first, second = np.array([5, 5, 7, 5, 5], np.uint64), np.array([1, 2, 1, 2, 3], np.uint64)
    found = {(int(first[i]), int(second[i])): int(n) for i, n in zip(*phrases.distinct(first, second))}
    assert found == {(5, 1): 1, (5, 2): 2, (5, 3): 1, (7, 1): 1}


def test_large_counts_stay_exact(spark):
    rng = random.Random(1)
    rows = [[rng.randint(10**9, 10**13) for _ in range(2)] + [rng.randint(100, 10**7) for _ in range(2)] for _ in range(500)]
    df = spark.createDataFrame(rows, "a long, n long, l long, r long")
    rows = [r for r in df.selectExpr("a", "n", "l", "r", phrases.SCORE + " AS score").collect() if 1000 * r.a * r.n // (r.l * r.r) < 2**63]
    assert len(rows) > 100 and all(r.score == 1000 * r.a * r.n // (r.l * r.r) for r in rows)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
