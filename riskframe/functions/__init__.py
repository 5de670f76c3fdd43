"""Column expressions shared by every job."""

from riskframe.functions.numeric import (
    clip_at_zero, finite_or_null, flag, ieee_divide, null_if, safe_divide,
)
from riskframe.functions.rowwise import (
    age_band, row_excess_kurtosis, row_nan_stats, row_sum_present,
)

__all__ = [
    "ieee_divide", "safe_divide", "finite_or_null", "flag", "clip_at_zero", "null_if",
    "row_sum_present", "row_excess_kurtosis", "row_nan_stats", "age_band",
]
