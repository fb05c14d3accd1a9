"""Vector arithmetic on ``array<double>`` columns, as native Spark expressions.

Sums run left to right, so every engine that sums in order gets the same bits.
Divisions are guarded, since ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_sum(terms: Sequence[Column]) -> Column:
    """``((t0 + t1) + t2) + ...``: a flat, codegen-friendly sum in fixed order."""
    return reduce(lambda acc, t: acc + t, terms)


def array_sum(arr) -> Column:
    return F.aggregate(_col(arr), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(arr) -> Column:
    return F.aggregate(_col(arr), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(arr) -> Column:
    return F.sqrt(squared_norm(arr))


def dot(a, b) -> Column:
    return array_sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def squared_distance(a, b) -> Column:
    """Sum of squared differences (the k-means distance)."""
    return array_sum(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)))


def euclidean_distance(a, b) -> Column:
    return F.sqrt(squared_distance(a, b))


def mean_squared_difference(a, b) -> Column:
    """Mean over positions of the squared difference (the metadata distance)."""
    a = _col(a)
    return squared_distance(a, b) / F.size(a)


def cosine_similarity(a, b) -> Column:
    """dot(a, b) / (|a| |b|); 0 when either vector has zero length."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def cosine_distance(a, b) -> Column:
    return F.lit(1.0) - cosine_similarity(a, b)


def unit_length(arr) -> Column:
    """Scale a vector to length one; a zero vector stays zero."""
    n = norm(arr)
    return F.when(n == 0, _col(arr)).otherwise(F.transform(_col(arr), lambda x: x / n))


def literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def all_finite(arr) -> Column:
    """True when every element is non-null, not NaN and not infinite."""
    return F.forall(
        _col(arr),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )


def finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# Expressions against one fixed vector, expanded into flat arithmetic so the whole
# projection stays inside whole-stage codegen.

def squared_distance_to(arr, point: Sequence[float]) -> Column:
    a = _col(arr)
    return ordered_sum([(a[i] - F.lit(float(v))) * (a[i] - F.lit(float(v))) for i, v in enumerate(point)])


def mean_squared_difference_to(arr, point: Sequence[float]) -> Column:
    return squared_distance_to(arr, point) / F.lit(float(len(point)))


def dot_with(arr, point: Sequence[float]) -> Column:
    a = _col(arr)
    return ordered_sum([a[i] * F.lit(float(v)) for i, v in enumerate(point)])


def norm_of(arr, width: int) -> Column:
    a = _col(arr)
    return F.sqrt(ordered_sum([a[i] * a[i] for i in range(width)]))


def cosine_similarity_to(arr, point: Sequence[float]) -> Column:
    import math

    point_norm = math.sqrt(sum(float(v) * float(v) for v in point))
    n = norm_of(arr, len(point))
    if point_norm == 0.0:
        return F.lit(0.0)
    return F.when(n == 0, F.lit(0.0)).otherwise(dot_with(arr, point) / (n * F.lit(point_norm)))
