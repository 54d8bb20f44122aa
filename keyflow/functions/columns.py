"""Keeping computed columns computed once.

When a filter tests a computed column, the optimizer rewrites the filter in terms of
the column's expression and pushes it toward the scan; if the column is built from
other computed columns (a parse in stages), the rewritten filter repeats every stage
it depends on. Passing the columns through a one-row ``inline`` generator makes them
outputs of that generator: later filters are evaluated on the computed values, and
each stage still runs once per row, inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``names`` evaluated once per row, before any later filter."""
    keep = [c for c in df.columns if c not in set(names)]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))
