"""Column expressions and helpers shared across operators."""

from loadcurve.functions.hashing import normal, uniform
from loadcurve.functions.ranking import rank_rows
from loadcurve.functions.scores import error_scores, guarded_ratio, round2, safe_scale
from loadcurve.functions.timeparts import calendar_columns, fiscal_month, fiscal_week

__all__ = [
    "calendar_columns",
    "error_scores",
    "fiscal_month",
    "fiscal_week",
    "guarded_ratio",
    "normal",
    "rank_rows",
    "round2",
    "safe_scale",
    "uniform",
]
