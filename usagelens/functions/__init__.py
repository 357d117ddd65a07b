"""Column expressions shared by the operators.  All run inside the JVM."""

from usagelens.functions.numeric import half_up_ratio, logistic_score
from usagelens.functions.text import extract_feature, lower_trim, tokens, trim_spaces
from usagelens.functions.timestamps import (
    hours_between,
    parse_event_time,
    parse_iso_utc,
    utc_date,
    whole_days_between,
)

__all__ = [
    "extract_feature",
    "half_up_ratio",
    "hours_between",
    "logistic_score",
    "lower_trim",
    "parse_event_time",
    "parse_iso_utc",
    "tokens",
    "trim_spaces",
    "utc_date",
    "whole_days_between",
]
