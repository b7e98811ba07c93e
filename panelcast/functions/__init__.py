"""Column-level helpers shared by the operators.

Each helper returns a ``Column`` built from built-in Spark SQL functions, so it
stays inside whole-stage code generation.
"""

from panelcast.functions.months import (
    key_to_ym,
    midmonth_date,
    month_key,
    next_ym,
    ym_to_key,
    key_year,
    key_month,
)
from panelcast.functions.numeric import (
    clamp_scale,
    clean_value,
    round_half_even,
    safe_corr,
    safe_div,
)
from panelcast.functions.calendar import month_cos, month_sin
from panelcast.functions.buckets import bucket_name

__all__ = [
    "bucket_name",
    "clamp_scale",
    "clean_value",
    "key_month",
    "key_to_ym",
    "key_year",
    "midmonth_date",
    "month_cos",
    "month_key",
    "month_sin",
    "next_ym",
    "round_half_even",
    "safe_corr",
    "safe_div",
    "ym_to_key",
]
