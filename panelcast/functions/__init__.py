"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from panelcast.functions.columns import (
    clip_lower,
    day_first_date,
    normalize_lower,
    normalize_upper,
    num,
    num_to_int,
    pad_code,
    py_round,
    safe_corr,
    school_type,
    strip_ws,
)

__all__ = [
    "clip_lower",
    "day_first_date",
    "normalize_lower",
    "normalize_upper",
    "num",
    "num_to_int",
    "pad_code",
    "py_round",
    "safe_corr",
    "school_type",
    "strip_ws",
]
