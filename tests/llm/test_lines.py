"""Shared lines against a plain recount.  All texts are made up for the tests."""

import random
from collections import defaultdict

from tidewire.llm.lines import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    holders = defaultdict(dict)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for at, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)][at] = doc_id
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = lambda line: len(holders.get(key(line), {})) < 3 or doc_id is None or doc_id == max(x for x in holders[key(line)].values() if x is not None)
        kept = [line for line in lines if stays(line)]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def test_equals_a_plain_recount(spark):
    rng = random.Random(3)
    pool = [f"a line that many made-up pages share, number {i}" for i in range(12)]
    pool += ["short line", "", "  ", "É was never lower case in THIS line", "é was never lower case in this line", "𝔘" * 20, "exactly twenty chars", "only nineteen chars"]
    dress = [str.upper, str.title, lambda x: f"\t {x}\r", lambda x: x + "\x0b", str]
    rows = [(i, "\n".join(rng.choice(dress)(rng.choice(pool)) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, pool[0]), (63, pool[0]), (63, pool[1] + "\n" + pool[0]), (None, pool[0]), (5, "other text\n" + pool[2])]
    rows.append((64, "\n".join(pool[0] for _ in range(3000)) + "\n" + "\n".join(f"unique line number {i}, long enough" for i in range(3000))))
    docs = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], "doc_id long, text string, key string, documents int, version string")
    found = [tuple(r) for r in drop_shared_lines(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
