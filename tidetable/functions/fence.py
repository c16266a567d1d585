"""An optimizer fence for expensive projections.

Catalyst pushes filters down through projections by inlining the projected
expressions into the filter. Below a filter on a decoded field, that means
running the whole decode once in the filter and again in the projection.
Filters on grouping keys also move below aggregates. A column wrapped in
:func:`fence` keeps its value but makes its projection nondeterministic, and
Catalyst never moves a filter below a nondeterministic projection: filters
stop right above it, so each record is decoded exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fence(col: Column) -> Column:
    """``col`` unchanged (partition ids are never negative), marked
    nondeterministic. ``spark_partition_id`` is used because the optimizer
    folds range tests on ``rand`` away."""
    return F.when(F.spark_partition_id() >= 0, col)
