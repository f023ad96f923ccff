"""Pack tokenised documents into rows of fixed length for training.

Documents longer than a row are cut into full rows and a remainder, so no
token is lost.  The parts are packed longest first, each into the open row
with the least room that still holds it (best fit decreasing).  A segment tree
over the possible amounts of room finds that row in logarithmic time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from tidewire.llm.common import map_rows

# Splits a text into the stretches that byte-pair merging stays within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACK_SCHEMA = (
    "pack string, doc_ids array<long>, parts array<int>, cumulative_lengths array<int>, "
    "position_resets array<int>, n_tokens int, token_ids binary"
)


@cache
def byte_encoder(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class RoomTree:
    """Open rows by remaining room; finds the least room of at least ``n``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, n: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the best fit, if any."""
        node = n + self.leaves
        counts = self.counts
        if not counts[node]:
            # Climb until a right-hand neighbour holds rows, then go down left.
            while node & 1 or not counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``capacity``) by row."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return rows


def pack_parts(parts: list[tuple[int, int, np.ndarray]], capacity: int, padding: int) -> list[tuple]:
    """Rows of ``PACK_SCHEMA`` from parts (document id, part number, ids)."""
    packs = []
    for row in best_fit([len(ids) for _, _, ids in parts], capacity):
        chosen = [parts[i] for i in row]
        ends = np.cumsum([0] + [len(ids) for _, _, ids in chosen]).tolist()
        matrix_row = np.full(capacity, padding, dtype="<u2")
        for start, (_, _, ids) in zip(ends, chosen):
            matrix_row[start : start + len(ids)] = ids
        name = f"{chosen[0][0]}:{chosen[0][1]}"
        packs.append((name, [x[0] for x in chosen], [x[1] for x in chosen], ends, ends[:-1], ends[-1], matrix_row.tobytes()))
    return packs


def pack_documents(
    docs: DataFrame, rank_file: str, capacity: int = 2048, tokens_at_once: int = 2_000_000
) -> DataFrame:
    """Tokenise whole texts and pack them into rows of ``capacity`` ids.

    One output row is one row of the id matrix: ``token_ids`` holds
    ``capacity`` little-endian 16-bit ids (``unpack_ids`` reads them),
    ``cumulative_lengths`` the borders of its segments from 0 to ``n_tokens``,
    ``position_resets`` where positions start again at 0.  ``doc_ids`` and
    ``parts`` say which document, and which part of it, each segment is;
    ``pack`` names the row by its first segment.

    Every task packs its own documents, ``tokens_at_once`` at a time, so
    nothing is shuffled and memory stays bounded.  Each text ends with the
    first free id, which also fills what is left of a row; a null or empty
    text is that id alone.  Rows with the same id are
    packed each; other columns are ignored.
    """

    def run(batches: Iterator[list]) -> Iterator[list]:
        encoder = byte_encoder(rank_file)
        end = encoder.max_token_value + 1
        if end >= 1 << 16:
            raise ValueError("ids must fit 16 bits")
        parts: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for doc_ids, texts in batches:
            for doc_id, text in zip(doc_ids, texts):
                ids = np.append(encoder.encode_to_numpy(text or "", disallowed_special=()), end).astype("<u2")
                parts.extend((doc_id, k, ids[at : at + capacity]) for k, at in enumerate(range(0, len(ids), capacity)))
                held += len(ids)
                if held >= tokens_at_once:
                    yield list(zip(*pack_parts(parts, capacity, end)))
                    parts, held = [], 0
        if parts:
            yield list(zip(*pack_parts(parts, capacity, end)))

    return map_rows(docs, ["doc_id", "text"], PACK_SCHEMA, run)


def unpack_ids(token_ids: bytes) -> np.ndarray:
    """The ids of one packed row."""
    return np.frombuffer(token_ids, dtype="<u2")


def write_packs(packs: DataFrame, path: str) -> None:
    """Write packed rows as Parquet with the id matrix as fixed-size binary
    rows; a second run into the same folder fails instead of mixing."""
    packs.write.mode("error").parquet(path)
