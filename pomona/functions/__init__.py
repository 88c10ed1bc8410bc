"""Column expressions: exact measures, month keys, revenue and rounding."""

from pomona.functions.measures import (
    MEASURE_LIMIT,
    MEASURE_TYPE,
    NUMBER_PATTERN,
    is_number_text,
    is_unreadable_measure,
    measure_of,
    parse_measure,
    stripped_text,
    typed_measure,
)
from pomona.functions.scalars import (
    bucket_month_text,
    line_revenue,
    month_bucket,
    month_key,
    round_total,
    total,
)

__all__ = [
    "MEASURE_LIMIT",
    "MEASURE_TYPE",
    "NUMBER_PATTERN",
    "bucket_month_text",
    "is_number_text",
    "is_unreadable_measure",
    "line_revenue",
    "measure_of",
    "month_bucket",
    "month_key",
    "parse_measure",
    "round_total",
    "stripped_text",
    "total",
    "typed_measure",
]
