"""Filtering on columns that are expensive to compute.

A filter on a computed column (say a decoder's ``reason``) is pushed by the optimiser
below the projection that computes it, and below a repartition, so the expression is
evaluated again where the filter lands, often in a scan task before the work was
spread.  ``keep_where`` applies the condition to each row packed in a one-element
array and unpacks the survivors: the condition reads the computed values in place and
nothing is pushed down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` for which ``condition(row)`` is true; ``row`` is a struct column
    with every column of ``df`` as a field."""
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(F.filter(packed, condition)))


def accepted(df: DataFrame) -> DataFrame:
    """Rows whose ``reason`` is NULL."""
    return keep_where(df, lambda r: r["reason"].isNull())
