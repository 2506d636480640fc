"""Column expressions: missing-value tests, number and date parsing, masking, exact money sums."""

from finloom.functions.columns import (
    classify_text, col, half_up, is_missing, is_numeric_type, mask_half, money, money_sum,
    number_of, parse_number, parse_time_text, parse_ymd_date, quote,
)

__all__ = [
    "classify_text", "col", "half_up", "is_missing", "is_numeric_type", "mask_half", "money",
    "money_sum", "number_of", "parse_number", "parse_time_text", "parse_ymd_date", "quote",
]
