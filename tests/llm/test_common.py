from types import SimpleNamespace

import pyarrow as pa

from tidewire.llm.common import map_rows
from tidewire.llm.quality import keep_good_documents


def test_batches_can_be_kept_small(spark):
    def sizes(batches):
        for ids, texts in batches:
            yield [ids, [len(texts)] * len(texts)]

    docs = spark.range(0, 50, 1, 2).selectExpr("id", "if(id % 2 = 0, 'x', null) AS text")
    found = map_rows(docs, ["id", "text"], "id long, size int", sizes, most=10).collect()
    assert sorted(r.id for r in found) == list(range(50))
    assert {r["size"] for r in found} == {10, 5}


def test_quality_rules_hold_few_texts_at_a_time():
    docs = SimpleNamespace(schema=None, columns=["text"], mapInArrow=lambda run, fields: run)
    text = " ".join(f"word{i}" for i in range(55)) + "."
    batch = pa.RecordBatch.from_pydict({"text": [text] * 1200})
    found = list(keep_good_documents(docs)(iter([batch])))
    assert [part.num_rows for part in found] == [500, 500, 200]
    assert pa.Table.from_batches(found).equals(pa.Table.from_batches([batch]))
