"""Column expressions that turn stored values into attribute text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_text(c: str | Column) -> Column:
    """A numeric code as integer text: ``37024.0`` gives ``'37024'``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint").cast("string")
