"""Helpers that avoid re-evaluating expensive column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once however often `func` references it."""
    return F.transform(F.array(expr), lambda bound: func(bound))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for a select so downstream filters reuse its result instead of inlining it."""
    return F.explode(F.array(expr))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending `_` until no column of `df` starts with it."""
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal sent to the JVM as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)
