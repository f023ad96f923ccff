"""The drawn mix holds each document as often as the plan of the mix says.

All texts are made up for the tests.
"""

import random
from collections import Counter

from tidewire.llm.mixing import draw_mix, mix_sources


def test_mix_follows_its_plan(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 5, 40])) or None, rng.choice(["a", "a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, source string, copies int")
    plan = Counter()
    for r in mix_sources(docs).collect():
        plan[r.doc_id] += r.copies
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and Counter(r.doc_id for r in drawn.collect()) == +plan
    assert set(plan.values()) >= {1, 3}
