"""An optimizer fence for wide per-row parse stages.

Catalyst pushes a filter below the projections that define the columns it
tests, substituting each column by its defining expression.  After a deep
chain of string parsing that multiplies the parse expressions inside the
filter (and can overflow generated code).  Producing the parsed columns
through a generator stops that: a filter on generator output stays above
it, and each parse expression is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a barrier to predicate pushdown."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
