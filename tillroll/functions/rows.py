"""Putting one-row results side by side.

Reports such as row counts or a validation summary are several global
aggregates shown as one row.  The one-row frames are stacked with a union
(each frame fills only its own columns) and folded into one row by a global
aggregate: no join, and all parts stay in one plan, so Spark reuses any
exchange the parts share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames, in order."""
    frames = (first, *others)
    cols = [c for f in frames for c in f.columns]
    if len(set(cols)) != len(cols):
        raise ValueError(f"column names repeat across frames: {cols}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    # Each column is non-null in at most one stacked row, so max picks it.
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
