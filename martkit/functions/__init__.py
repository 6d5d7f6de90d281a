"""Column expressions shared by the jobs; all are built-in Spark functions."""

from martkit.functions.text import full_name, joined_name, norm, norm_equals, norm_in, norm_startswith, norm_endswith
from martkit.functions.dates import day_suffix, fiscal_week, yyyymmdd

__all__ = [
    "full_name", "joined_name", "norm", "norm_equals", "norm_in", "norm_startswith",
    "norm_endswith", "day_suffix", "fiscal_week", "yyyymmdd",
]
