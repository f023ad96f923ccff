"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidewire.session import checkpoint_root, fresh_subdir

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.  ``bytes.split()`` splits on exactly these.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Arrow batches may hold 10,000 rows.  Steps that take each text on its own turn
# so many into Python objects at a time: worker processes keep most of the
# memory they once needed, also for later steps.
TEXTS_AT_ONCE = 500


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read
    back, so that later branches neither repeat its work nor depend on the
    executors that did it."""
    spark = df.sparkSession
    path = fresh_subdir(checkpoint_root(spark), name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str, most: int = 100_000) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, one row per key that says in
    ``count`` how many rows the key has.

    Keys with more than one in ``most`` of all rows could each keep a task
    busy.  There are fewer than ``most`` of them, so they are sent to every
    task, and only the rows of other keys are shuffled.
    """
    share = (counted.agg(F.sum(count)).first()[0] or 0) / most
    frequent = F.broadcast(counted.filter(F.col(count) > share))
    others = rows.join(frequent.select(key), key, "left_anti").join(counted.filter(F.col(count) <= share), key)
    return rows.join(frequent, key).unionByName(others)


def small_batches(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``most`` at the most; None leaves them whole."""
    for batch in batches:
        for at in range(0, batch.num_rows, most or max(batch.num_rows, 1)):
            yield batch.slice(at, most)


def map_rows(
    df: DataFrame, columns: list[str], schema: str, convert: Callable[[Iterator[list]], Iterator[list]], most: int | None = None
) -> DataFrame:
    """Run ``convert`` over the named columns of every partition.

    ``convert`` takes an iterator of batches and yields batches, both lists of
    columns (Python lists); the results get ``schema``.  With ``most``, no batch
    has more rows than that, so that few long texts are in memory at once.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    out = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = ([column.to_pylist() for column in part.columns] for part in small_batches(batches, most))
        for result in convert(lists):
            arrays = [pa.array(values, type=field.type) for values, field in zip(result, out)]
            yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return df.select(*[F.col(c) for c in columns]).mapInArrow(run, fields)
