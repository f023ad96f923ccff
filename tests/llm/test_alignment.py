"""Token alignment against a plain recount.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tidewire.llm import alignment, jobs


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.ByteTokens(os.path.join(folder, "byte_bpe_50k.json")), alignment.PieceTokens(os.path.join(folder, "piece_bpe_32k.model"))


def texts():
    rng = random.Random(2)
    letters = "ab  the\n\t▁é中𝔘 .ing_²1234"
    odd = [None, "", " ", "a", "<|endoftext|> and </s> as text", "has ▁ inside", "a" * 3000, " " * 50, "\x00\r\n", "中文字符" * 200, "ﬁ ＡＢ"]
    return odd + ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(200)] + ["the mill by the river"] * 3


def test_byte_tokens_equal_the_library(tokens):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng = random.Random(9)
    anything = ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD000), rng.randrange(0x10000, 0x1F900)])) for _ in range(60)) for _ in range(500)]
    for text in [*filter(None, texts()), *anything]:
        assert tokens[0].encode([text])[0] == library.encode(" " + text, add_special_tokens=False).ids


def plain(tokens, text):
    """Groups as lists of ids, found by walking along both lists."""
    if not text:
        return []
    ids = [t.encode([text])[0] for t in tokens]
    spelled = [[t.bytes[i] for i in x] for t, x in zip(tokens, ids)]
    if any(b"".join(x) != b" " + text.encode() for x in spelled):
        return []
    groups, part, at, reach = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = 0 if reach[0] <= reach[1] and at[0] < len(ids[0]) else 1
        part[side].append(ids[side][at[side]])
        reach[side] += len(spelled[side][at[side]])
        at[side] += 1
        if reach[0] == reach[1]:
            groups.append(part)
            part = ([], [])
    return groups


def test_equals_a_plain_recount(spark, tokens, tmp_path):
    rows = [(i // 2, text) for i, text in enumerate(texts())]  # every id twice
    schema = "doc_id long, text string, row string, pair int, times string"
    spark.createDataFrame([(*r, "x", 1, "y") for r in rows], schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    groups = [plain(tokens, text) for _, text in rows]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    documents = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = []
    for (doc_id, _), found, linked in zip(rows, groups, links):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        expected.append((
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(linked.values()),
            sum(n for (a, b), n in linked.items() if documents[a, b] == most[a]), sum(n * documents[pair] for pair, n in linked.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    assert sorted(map(tuple, jobs.aligned_tokens(spark, str(tmp_path)).collect())) == sorted(expected)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.aligned_tokens(spark, str(tmp_path)).count() == 0
