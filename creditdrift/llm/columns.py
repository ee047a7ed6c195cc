"""Keeping a caller's columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, Column]]:
    """`docs` with every column but `used` under a name that no operator uses.

    Also returns, for each column of `docs`, the expression that gives it its
    own name back.
    """
    names = {c: c if c in used else f"column {k}" for k, c in enumerate(docs.columns)}
    rows = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    return rows, {c: F.col(f"`{name}`").alias(c) for c, name in names.items()}
