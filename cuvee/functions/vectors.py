"""Vector arithmetic over scalar feature columns.

Features stay as separate double columns inside the hot path, so distances and
projections compile into whole-stage code with the model's numbers as literals.
Arrays are only built for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened(cols: Sequence[str]) -> list[Column]:
    """The columns cast to double, as read from their stored type."""
    return [F.col(c).cast("double") for c in cols]


def feature_array(cols: Sequence[str]) -> Column:
    return F.array(*widened(cols))


def squared_distance(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row's features to a fixed point."""
    total = None
    for x, c in zip(xs, centre, strict=True):
        diff = x - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def dot(xs: Sequence[Column], weights: Sequence[float]) -> Column:
    total = None
    for x, w in zip(xs, weights, strict=True):
        term = x * F.lit(float(w))
        total = term if total is None else total + term
    return total


def nearest(xs: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster) of the nearest centre; ties go to the lower id.

    ``least`` over (distance, id) structs compares lexicographically, so an
    exact distance tie is broken by the smaller cluster id.
    """
    candidates = [
        F.struct(squared_distance(xs, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)
