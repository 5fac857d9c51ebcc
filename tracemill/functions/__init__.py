"""Scalar column expressions shared by the operators."""

from tracemill.functions.text import integer_text
from tracemill.functions.time import (
    elapsed_minutes,
    elapsed_seconds,
    pad_date_only,
    parse_time_text,
    shift_seconds,
    time_shape,
)

__all__ = [
    "elapsed_minutes",
    "elapsed_seconds",
    "integer_text",
    "pad_date_only",
    "parse_time_text",
    "shift_seconds",
    "time_shape",
]
