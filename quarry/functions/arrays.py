"""Helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row.

    A column named inside an element-wise function is otherwise computed anew for each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
