"""Column functions: every helper returns a ``pyspark.sql.Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from daybook.functions.parse import (
    WHITESPACE,
    blank_to_null,
    comma_decimal,
    comma_double,
    is_plain_decimal,
    normalize_code,
    strict_integer,
    trim_text,
)
from daybook.functions.keys import SURROGATE_NULL, surrogate_key
from daybook.functions.dates import (
    date_to_timestamp,
    day_spine,
    month_spine,
    month_start,
    snapshot_address,
)

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "comma_decimal",
    "comma_double",
    "is_plain_decimal",
    "normalize_code",
    "strict_integer",
    "trim_text",
    "SURROGATE_NULL",
    "surrogate_key",
    "date_to_timestamp",
    "day_spine",
    "month_spine",
    "month_start",
    "snapshot_address",
]
