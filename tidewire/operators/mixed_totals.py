"""Messages in busy fragment sessions whose lines state different totals.

The buffer rule is sequential: a line completes a message once the buffer holds
as many lines as its total asks for.  All that one stretch of lines hands to the
next is the number of lines still buffered, so a session is cut into chunks of
bounded length:

1. each chunk is summarised as a map from the number of lines buffered before
   it to the number buffered after it;
2. the maps of a session are applied one after the other, which gives each
   chunk its starting number (a few rows per chunk, never the lines);
3. each chunk is worked through once from its known start.

A key that never falls idle is thereby spread over as many tasks as it has
chunks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_LINES = 20_000


def buffer_map(totals: Sequence[int]) -> tuple[list[int], list[int], int]:
    """How many lines are buffered after a chunk, by how many were before it.

    Returns ``least, after, rest``: with at least ``least[i]`` lines before
    (the first ``i`` that applies), ``after[i]`` are left; with fewer than all
    of these no message completes and ``rest`` lines join the buffer.
    """
    n = len(totals)
    least, first_start, open_below = [], [], None
    starts, moved = deque(), {}  # buffers begun inside the chunk, oldest first
    for i, total in enumerate(totals):
        completed = False
        needed = max(total - i - 1, 0)
        if open_below is None or needed < open_below:
            least.append(needed)
            first_start.append(i + 1)
            open_below, completed = needed, True
        while starts and i + 1 - starts[0] >= total:
            moved[starts.popleft()] = i + 1
            completed = True
        if completed:
            starts.append(i + 1)
    left = {start: n - start for start in starts}
    for start in reversed(moved):
        left[start] = left[moved[start]]
    return least, [left[start] for start in first_start], n


def apply_map(before: int, least: Sequence[int], after: Sequence[int], rest: int) -> int:
    """Lines buffered after a chunk that starts with ``before`` buffered."""
    return next((int(a) for low, a in zip(least, after) if low <= before), before + rest)


def _summaries(keys: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def summarise(lines: pd.DataFrame) -> pd.DataFrame:
        least, after, rest = buffer_map(lines.sort_values("_idx")["total"].tolist())
        return lines[keys].head(1).assign(least=[least], after=[after], rest=rest)

    return summarise


def _starts(keys: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def chain(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("_chunk")
        before, held = [], 0
        for least, after, rest in zip(chunks["least"], chunks["after"], chunks["rest"]):
            before.append(held)
            held = apply_map(held, least, after, rest)
        return chunks[keys].assign(_before=before, _unfinished=held)

    return chain


def _number_messages(lines: pd.DataFrame) -> pd.DataFrame:
    """Sets ``_msg``, the session index of the first line of each line's message."""
    lines = lines.sort_values("_idx")
    start = int(lines["_idx"].iloc[0] - lines["_before"].iloc[0])
    unfinished_from = int(lines["_sn"].iloc[0] - lines["_unfinished"].iloc[0])
    messages = []
    for at, total in zip(lines["_idx"].tolist(), lines["total"].tolist()):
        messages.append(start if start < unfinished_from else None)
        if at + 1 - start >= total:
            start = at + 1
    return lines.assign(_msg=pd.array(messages, dtype="Int64"))


def number_mixed_messages(lines: DataFrame, session: list[str], chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``lines`` with ``_msg``: the session index of the first line of the
    message that a line belongs to, null where the message never completes.

    ``session`` names the (non-null) columns of a session, ``_idx`` is a line's
    index in it, ``_sn`` the session's number of lines and ``total`` the number
    of lines that a line's message should have.
    """
    keys = [*session, "_chunk"]
    lines = lines.withColumn("_chunk", F.floor(F.col("_idx") / chunk_lines).cast("long"))
    types = ", ".join(f"`{k}` {lines.schema[k].dataType.simpleString()}" for k in keys)
    maps = lines.select(*keys, "_idx", "total").groupBy(*keys).applyInPandas(
        _summaries(keys), f"{types}, least array<long>, after array<long>, rest long"
    )
    starts = maps.groupBy(*session).applyInPandas(_starts(keys), f"{types}, _before long, _unfinished long")
    started = lines.join(starts, keys).withColumn("_msg", F.lit(None).cast("long"))
    return started.groupBy(*keys).applyInPandas(_number_messages, started.schema).drop("_chunk", "_before", "_unfinished")
