"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters do not recompute it. Use only as a top-level column.

    Catalyst inlines an expression into every predicate it pushes below a projection, which would
    reparse a document for each field tested. A generator blocks this predicate pushdown.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
