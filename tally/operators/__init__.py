"""Generic DataFrame operators, parameterised by column names."""

from tally.operators.approx import approx_distinct_with_total, approx_quantiles, heavy_hitters
from tally.operators.joins import join_checked, join_null_safe
from tally.operators.positions import ordered_positions, positional_percentiles, range_slices
from tally.operators.ranking import (
    first_in_order, leading_rows, rank_all, top_n_with_ties,
)

__all__ = [
    "approx_distinct_with_total", "approx_quantiles", "heavy_hitters",
    "join_checked", "join_null_safe",
    "ordered_positions", "positional_percentiles", "range_slices",
    "first_in_order", "leading_rows", "rank_all", "top_n_with_ties",
]
