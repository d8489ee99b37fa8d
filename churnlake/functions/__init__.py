"""Column expressions: text cleaning, flags, rounding, money and rates."""

from churnlake.functions.numeric import MONEY, MONEY_SUM, rate_pct, round2, text_to_money, to_int, to_money
from churnlake.functions.text import (
    SPACES,
    flatten_lines,
    is_blank,
    is_padded,
    normalize_text,
    parse_flag,
    trim_text,
)

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "SPACES",
    "flatten_lines",
    "is_blank",
    "is_padded",
    "normalize_text",
    "parse_flag",
    "rate_pct",
    "round2",
    "text_to_money",
    "to_int",
    "to_money",
    "trim_text",
]
