"""Column builders shared by the operators."""

from feedpulse.functions.columns import (
    as_date,
    day_after,
    day_range,
    days_of,
    event_day,
    flag,
    format_ratio,
    is_like,
    is_view,
    likes,
    on_day,
    ratio,
    round_half_even,
    views,
    within_days,
    yesterday,
)
