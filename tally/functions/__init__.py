"""Column expressions shared by the reports."""

from tally.functions.numbers import amount, exact_sum, line_value, truncate_to_long, weighted_mean
from tally.functions.text import collapse_spaces, normalized_name, utc_day

__all__ = [
    "amount", "exact_sum", "line_value", "truncate_to_long", "weighted_mean",
    "collapse_spaces", "normalized_name", "utc_day",
]
