"""Column expressions for small numeric array literals and array arithmetic."""

from __future__ import annotations

import json

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.functions.statistics import clamp


def constant_array(values: ArrayLike) -> Column:
    """Build a vector or matrix of doubles from one JSON literal, avoiding a ``lit`` per element."""
    array = np.asarray(values, dtype=float)
    data_type = "array<" * array.ndim + "double" + ">" * array.ndim
    return F.from_json(F.lit(json.dumps(array.tolist())), data_type)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def index_of_max(values: Column) -> Column:
    """Return the zero-based index of the first maximum (argmax)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def interpolate(values: ArrayLike, position: Column) -> Column:
    """Linearly interpolate two or more evenly spaced values at a fractional index."""
    table = np.asarray(values, dtype=float)
    index = clamp(F.floor(position), 0, len(table) - 2).cast("int")
    delta = F.get(constant_array(np.diff(table)), index)
    return F.get(constant_array(table), index) + delta * (position - index)
