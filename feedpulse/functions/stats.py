"""Statistical tail probabilities used by experiment reports.

Spark has no Student t distribution, so the two-sided p-value of a t statistic is
computed here from the regularized incomplete beta function, evaluated with its
continued fraction (modified Lentz method). It runs as an Arrow-batched pandas UDF over
result rows - one per compared pair - never over events.

The module is pickled by value, so the UDF's code travels with each task and executors
need only ``math`` and ``pandas``, not this package.
"""

from __future__ import annotations

import math

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-15
_MAX_TERMS = 500


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function, by the modified Lentz method."""
    c = 1.0
    d = 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_TERMS + 1):
        for numerator in (
            m * (b - m) * x / ((a + 2 * m - 1.0) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1.0)),
        ):
            d = 1.0 + numerator * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + numerator / c
            c = c if abs(c) > _TINY else _TINY
            step = c * d
            h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom (None if undefined)."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return min(1.0, max(0.0, regularized_beta(dof / (dof + t * t), dof / 2.0, 0.5)))


@pandas_udf(DoubleType())
def _two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    values = [
        student_t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
        for a, b in zip(t, dof)
    ]
    return pd.Series(values, dtype="float64")


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Column of two-sided Student t p-values; NULL where t or dof is NULL."""
    return _two_sided_p(t, dof)
