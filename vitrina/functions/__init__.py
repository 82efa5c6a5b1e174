"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from vitrina.functions.columns import (
    as_flag,
    date_key,
    int_mean,
    member,
    money,
    pct_half_up,
    ratio_half_up,
    ratio_pct,
    upper_keep,
    utc_date,
)

__all__ = [
    "as_flag",
    "date_key",
    "int_mean",
    "member",
    "money",
    "pct_half_up",
    "ratio_half_up",
    "ratio_pct",
    "upper_keep", "utc_date",
]
