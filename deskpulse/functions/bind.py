"""Intermediate values inside column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    An expression used inside a lambda runs again for every array element; a lambda's own
    variable doesn't.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
